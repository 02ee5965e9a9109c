"""Format conversations as training examples with loss masks and attachment references."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, call_function, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentrail.llm.arrays import CHUNK_BYTES, Batches, lengths_to_offsets
from tokentrail.llm.chat_template import (
    TokenExpansion,
    ConversationFlattener,
    ContentPart,
)
from tokentrail.llm.runtime import map_batches
from tokentrail.llm.tokenizing import Encoder, encoder_for, broadcast_tokenizer

EXAMPLE_SCHEMA = """
    conv_id long, section long, example long, n_turns long, n_tokens long, formatted string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<type string, uri string, position long, n_tokens long>>
"""
LAST_SECTION = 2**63 - 1

type _Example = tuple[tuple, ConversationFlattener]


def _build_examples(
    turns: Iterable[dict], expansion: TokenExpansion, max_chars: int
) -> Iterator[_Example]:
    for key, rows in groupby(turns, itemgetter("conv_id", "section")):
        example_index = 0
        flattener = ConversationFlattener(expansion)
        for row in rows:
            if flattener.turns and flattener.length >= max_chars:
                yield (*key, example_index), flattener
                example_index = example_index + 1
                flattener = ConversationFlattener(expansion)
            parts = (
                ContentPart(*map(part.get, ContentPart._fields))
                for part in row["parts"] or ()
                if part
            )
            flattener.add_turn(row["role"], parts)
        yield (*key, example_index), flattener


def _chunk_examples(examples: Iterable[_Example]) -> Iterator[list[_Example]]:
    chunk, length = [], 0
    for example in examples:
        chunk.append(example)
        length += example[1].length
        if length >= CHUNK_BYTES:
            yield chunk
            chunk, length = [], 0
    if chunk:
        yield chunk


def _examples_to_rows(examples: list[_Example], encoder: Encoder) -> Iterator[tuple]:
    texts = pa.array(
        [text for _, flattener in examples for text in flattener.texts],
        pa.large_string(),
    )
    example_offsets = lengths_to_offsets(
        [len(flattener.texts) for _, flattener in examples]
    )
    text_token_counts = np.diff(encoder.encode(texts)[1][example_offsets]).tolist()
    for (key, flattener), n_text_tokens in zip(
        examples, text_token_counts, strict=True
    ):
        counts = flattener.turns, n_text_tokens + flattener.fixed_tokens
        yield *key, *counts, flattener.formatted(), flattener.loss_spans, flattener.attachments


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    parts_column: str | None = None,
    expansion: TokenExpansion | None = None,
    max_turns: int = 256,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Build one training example per conversation from (`conv_id`, `turn`, `role`, `text`) rows.

    If set, `parts_column` holds each turn's content as an array of structs with any `ContentPart`
    fields. `loss_spans` cover only assistant text, as code point offsets into `formatted`.
    `n_tokens` includes text tokens, one token per marker, and each attachment's expansion.

    Nothing is truncated. Long conversations are split into examples ordered by `section` and
    `example`. Each section covers `max_turns` turn numbers and can be formatted by a separate task.
    Within a section, a new example starts after the turn that reaches `max_chars`.

    Null texts, parts and roles are treated as empty. Rows with a null `turn` sort last, and rows
    with a null `conv_id` form one conversation. Rows with the same turn number are all kept,
    ordered by role and content. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA)))

    def format_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in _chunk_examples(
            _build_examples(rows, expansion or TokenExpansion(), max_chars)
        ):
            output_rows = list(
                _examples_to_rows(chunk, encoder_for(tokenizer_broadcast.value))
            )
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    parts = col(parts_column) if parts_column else array(struct(text.alias("text")))
    section = call_function("div", col("turn").cast("long"), lit(max_turns))
    sorted_df = (
        turns_df.select(
            col("conv_id").cast("long"),
            coalesce(section, lit(LAST_SECTION)).alias("section"),
            "turn",
            role.alias("role"),
            parts.alias("parts"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )
    return map_batches(sorted_df, format_partition, EXAMPLE_SCHEMA)
