"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by `doc_id`.

A folder holds one `.s8b` file per `doc_id` range and a Parquet `manifest` with one row per frame.
Each file is a sequence of frames containing whole documents. Frame layout (little-endian):

    header          "S8B1", then the counts of documents, words, block offsets and escapes (u32)
    doc_ids         i64 per document          ends            i64 per document, counted in ids
    words           u64 per word              word_offsets    u32 per block offset
    escape_offsets  u32 per block offset      escapes         u32 per escape
    has_id          u8 per document

Each task attempt writes to a unique file name, and a file is only part of the corpus if it is in
the manifest that Spark commits. A lost executor can therefore leave only orphaned files behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokentrail.llm import simple8b
from tokentrail.llm.arrays import (
    Batches,
    to_binary_array,
    find_run_offsets,
    iter_text_chunks,
)
from tokentrail.llm.rows import compute_id_boundaries, range_partition_index
from tokentrail.llm.runtime import map_batches, shuffle_partitions
from tokentrail.llm.tokenizing import (
    ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from tokentrail.sources.folders import Folder

MAGIC = b"S8B1"
HEADER = struct.Struct("<4s4I4x")
SECTION_DTYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4", "?")
MANIFEST_SCHEMA = (
    "part int, file string, position long, size long, ids_before long, n_tokens long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. `ends` holds the end offset of each document's ids."""

    doc_ids: pa.Array
    ends: np.ndarray
    ids: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        ids = self.ids
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        encoded = (ids.words, ids.word_offsets, ids.escape_offsets, ids.escapes)
        header = HEADER.pack(
            MAGIC, *map(len, (doc_ids, ids.words, ids.word_offsets, ids.escapes))
        )
        sections = zip(
            (doc_ids, self.ends, *encoded, has_id), SECTION_DTYPES, strict=True
        )
        return b"".join(
            [header, *(values.astype(dtype).tobytes() for values, dtype in sections)]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Frame:
        magic, num_docs, words, num_offsets, escapes = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("Not a frame of token ids")
        sections, offset = [], HEADER.size
        counts = (
            num_docs,
            num_docs,
            words,
            num_offsets,
            num_offsets,
            escapes,
            num_docs,
        )
        for dtype, count in zip(SECTION_DTYPES, counts, strict=True):
            sections.append(np.frombuffer(content, dtype, count, offset))
            offset += sections[-1].nbytes
        doc_ids, ends, words, word_offsets, escape_offsets, escapes, has_id = sections
        encoded = simple8b.EncodedIds(words, escapes, word_offsets, escape_offsets)
        return cls(pa.array(doc_ids, mask=~has_id), ends, encoded)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI so PyArrow and Spark use the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


def _iter_frames(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[int, Frame]]:
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for start, end in pairwise(find_run_offsets(partition_ids)):
            for texts in iter_text_chunks(batch["text"][start:end]):
                ids, offsets = encoder.encode(texts, end_id)
                doc_ids = batch["doc_id"].slice(start, len(texts))
                yield int(partition_ids[start]), Frame(
                    doc_ids, offsets[1:], simple8b.encode(ids)
                )
                start += len(texts)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id` and write the corpus to a new `folder`.

    Null or empty texts produce only `end_id`. Rows with duplicate `doc_id` values are all written,
    ordered by text, and rows with a null `doc_id` come last. Other columns are ignored. Empty input
    produces an empty manifest. Executors must be able to open `folder` with PyArrow.
    """
    spark = docs.sparkSession
    Folder(spark, folder).create()
    uri = _qualify_path(spark, folder)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        keyed_frames = _iter_frames(
            batches, encoder_for(tokenizer_broadcast.value), end_id
        )
        for part, frames in groupby(keyed_frames, itemgetter(0)):
            file_name = f"tokens-{part:06}-{uuid.uuid4().hex}.s8b"
            entries = []
            ids_before = 0
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                for _, frame in frames:
                    position, num_tokens = stream.tell(), int(frame.ends[-1])
                    size = stream.write(frame.to_bytes())
                    entries.append(
                        (
                            np.int32(part),
                            file_name,
                            position,
                            size,
                            ids_before,
                            num_tokens,
                        )
                    )
                    ids_before += num_tokens
            column_names = [
                "part",
                "file",
                "position",
                "size",
                "ids_before",
                "n_tokens",
            ]
            yield pa.record_batch(
                [*map(pa.array, zip(*entries, strict=True))], column_names
            )

    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    boundaries = compute_id_boundaries(docs)
    sorted_docs = (
        docs.withColumn("part", range_partition_index(col("doc_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "part")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (`doc_id`, `start`, `n_tokens`, `ids`) for each document in `folder`.

    `start` is the document's token offset in the corpus; `ids` are little-endian 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    uri = _qualify_path(spark, folder)
    # Safe to collect: one row per file, and the writer creates one file per shuffle partition.
    token_counts = dict(sorted(manifest.groupBy("part").sum("n_tokens").collect()))
    file_starts = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0), strict=False)
    )

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                frame = Frame.from_bytes(file.read_at(entry["size"], entry["position"]))
            offsets = np.concatenate([[0], frame.ends])
            ids = to_binary_array(
                frame.ids.decode().astype(ID_DTYPE, copy=False),
                offsets * ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": frame.doc_ids,
                    "start": file_starts[entry["part"]]
                    + entry["ids_before"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )

    partitioned_manifest = manifest.repartition(
        shuffle_partitions(manifest), "part", "position"
    )
    return map_batches(partitioned_manifest, read_partition, DOCUMENTS_SCHEMA)
