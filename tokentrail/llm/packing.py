"""Pack tokenized documents into training sequences with little padding.

Spark computes a histogram of piece lengths, `packing_plan` converts it into layouts, and each piece
is assigned a position based on its rank by length. No task holds all pieces of one length, and the
token ids are never stored in two shuffles at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    lit,
    row_number,
    rpad,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tokentrail.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tokentrail.llm.packing_plan import Layout, plan_windows
from tokentrail.llm.runtime import (
    map_batches,
    pack_other_columns,
    prepare_workers,
    store,
)
from tokentrail.llm.tokenizing import ID_DTYPE, encoder_for, broadcast_tokenizer

WINDOW = 4096
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"

# Number of leading hash bits used to bucket pieces of the same length for ranking.
BUCKET_BITS = 7


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize documents into pieces of (`doc_id`, `start`, `length`, `ids`, `doc_tokens`).

    Each text is encoded in full and followed by `end_id`; a null or empty text yields only that id.
    Documents are split only if they exceed the window. Every row is treated as a document, even if
    its `doc_id` is null or duplicated. Other columns are ignored. `ids` holds little-endian 32-bit
    integers.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                    texts, end_id
                )
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // window)
                doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
                )
                bounds = np.append(offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "start": starts,
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds * ID_DTYPE.itemsize).cast(
                            pa.binary()
                        ),
                        "doc_tokens": doc_lengths[doc_indices],
                    }
                )
                row_offset += len(texts)

    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_batches(texts_df, tokenize_and_split, PIECES_SCHEMA)


def _compute_placements(layouts: list[Layout]) -> tuple[np.ndarray, ...]:
    """Return the first rank, piece length, first sequence, offset and copies of each rank range."""
    placements, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            placements.append(
                (length, sequence_id, offset, copies, copies * layout.repeats)
            )
            offset += length * copies
        sequence_id += layout.repeats
    *columns, piece_counts = np.array(sorted(placements), np.int64).reshape(-1, 5).T
    return lengths_to_offsets(piece_counts), *columns


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add or replace `sequence_id` and `offset` for pieces with a `length` of 1 to `window`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties in length are broken
    by content, so the result is deterministic. Duplicate rows each get their own position, and
    empty input returns no rows. Sequences with the same layout have consecutive ids, so shuffle
    them before training.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed_df = pieces.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("piece")
    )
    length = when(col("length").between(1, window), col("length").cast("long"))
    bucket = (
        shiftleft(length, BUCKET_BITS)
        + shiftright("draw", 64 - BUCKET_BITS)
        + (1 << BUCKET_BITS - 1)
    )
    rank_in_bucket = row_number().over(Window.partitionBy("lot").orderBy("draw")) - 1
    pieces = store(
        hashed_df.withColumn("lot", bucket).select(
            "lot", rank_in_bucket.alias("turn"), "piece"
        )
    )

    # Safe to collect: the bucket count is bounded by the window size, regardless of input size.
    buckets, bucket_sizes = pieces.groupBy("lot").count().toArrow().columns
    if buckets.null_count:
        raise ValueError(f"Pieces must have 1 to {window} ids")
    counts = np.zeros((window + 1, 1 << BUCKET_BITS), np.int64)
    counts.flat[buckets.to_numpy()] = bucket_sizes.to_numpy()
    histogram = {
        size: count for size, count in enumerate(counts.sum(axis=1).tolist()) if count
    }
    spark = pieces.sparkSession
    prepare_workers(spark)
    plan_broadcast = spark.sparkContext.broadcast(
        (
            lengths_to_offsets(counts.ravel()),
            *_compute_placements(plan_windows(histogram, window)),
        )
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(bucket_ids: pa.Array, ranks_in_bucket: pa.Array) -> pa.Array:
        bucket_offsets, first_ranks, lengths, sequence_ids, offsets, copies = (
            plan_broadcast.value
        )
        ranks = bucket_offsets[bucket_ids.to_numpy()] + ranks_in_bucket.to_numpy()
        idx = np.searchsorted(first_ranks, ranks, "right") - 1
        repeat_idx, copy_idx = np.divmod(ranks - first_ranks[idx], copies[idx])
        positions = [
            sequence_ids[idx] + repeat_idx,
            offsets[idx] + copy_idx * lengths[idx],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return pieces.select("piece.*", inline(array(assign_positions("lot", "turn"))))


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Group packed pieces into sequences: (`sequence_id`, `doc_ids`, `offsets`, `n_tokens`, `ids`).

    `ids` is padded to the window size with `pad_id`, unless `n_tokens` is a power of two. `offsets`
    holds the start of each piece, for masking attention between pieces. An additional `pieces`
    column holds the input rows without their token ids.
    """
    piece = struct(
        "offset", "doc_id", "ids", pack_other_columns(packed_df, "ids").alias("row")
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(
            concatenated_ids, (padded_length * ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        col("pieces.row").alias("pieces"),
    )


def index_sequences(sequences: DataFrame) -> DataFrame:
    """Explode `pieces` and add `ids_crc32`, the checksum of each piece's slice of the sequence."""

    def with_checksum(piece: Column) -> Column:
        start, size = (
            (piece[name] * ID_DTYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField("ids_crc32", crc32(substring("ids", start + 1, size)))

    return sequences.select(inline(transform("pieces", with_checksum)))
