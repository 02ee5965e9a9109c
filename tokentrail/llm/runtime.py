"""Run NumPy code on Spark partitions and materialize intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tokentrail.llm.arrays import CHUNK_BYTES, Batches, iter_text_chunks
from tokentrail.session import apply_required_settings, stage, work_folder

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Count tables are shuffled in shards of this many cells.
# A task merges at most `FAN_IN` partial results per shard.
SHARD_CELLS = 1 << 15
FAN_IN = 256
SHARD_SCHEMA = "shard int, origin int, counts binary"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip archive in shared storage."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was already submitted as an archive.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    archive_path = f"{work_folder(spark, package_dir.name)}.zip"
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(archive_path)
    _shipped_contexts.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    # With long documents, Spark's default 10,000-row batch would not fit in a small Python worker.
    apply_required_settings(spark).conf.set(
        BATCH_BYTES_CONF, spark.conf.get(BATCH_BYTES_CONF, None) or "8m"
    )
    _ship_package(spark)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared storage, then clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply `func` with `mapInArrow` after preparing the workers to run this package."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], list],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `compute` to each chunk of texts.

    Only the `text` column is sent to Python, and nulls are treated as empty strings. Each chunk
    holds about `chunk_bytes` bytes.
    """
    prepare_workers(docs.sparkSession)
    names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = map(compute, iter_text_chunks(texts, chunk_bytes))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, names) for arrays in results]
        )

    return docs.drop(*names).select(
        "*", inline(array(compute_columns(col("text").cast("string"))))
    )


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all but `excluded_cols` into a struct to avoid collisions with temporary columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.drop(*excluded_cols).columns
    )
    return struct(*(f"`{name}`" for name in escaped_names))


def _serialize_shard(shard: int, source_id: int, counts: np.ndarray) -> pa.RecordBatch:
    # Group bytes by significance so the high-order bytes compress to almost nothing.
    byte_planes = counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    keys = [pa.array([key], pa.int32()) for key in (shard, source_id // FAN_IN)]
    compressed = pa.array([pa.compress(byte_planes, "zstd", asbytes=True)])
    return pa.record_batch([*keys, compressed], ["shard", "origin", "counts"])


def _deserialize_counts(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * SHARD_CELLS, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view("<i8").ravel()


def _merge_shards(batches: Batches) -> Batches:
    current_key, total = None, 0
    for batch in batches:
        for shard, source_id, compressed in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if current_key not in (None, (shard, source_id)):
                yield _serialize_shard(*current_key, total)
                total = 0
            current_key = (shard, source_id)
            total = total + _deserialize_counts(compressed)
    if current_key is not None:
        yield _serialize_shard(*current_key, total)


def build_count_table(
    docs: DataFrame, num_cells: int, count_chunk: Callable[[pa.Array], Iterator[tuple]]
) -> np.ndarray:
    """Build a table of `num_cells` counters over all texts.

    `count_chunk` yields (cell indices, increments) for a chunk of texts. Each task builds a partial
    table, and these are merged per shard by tree aggregation, so the data received by any one task
    or the driver stays bounded as the corpus grows.
    """
    num_shards = -(-num_cells // SHARD_CELLS)

    def flush_counts(table: np.ndarray) -> Batches:
        for shard, counts in enumerate(table.reshape(num_shards, -1)):
            if counts.any():
                yield _serialize_shard(shard, TaskContext.get().partitionId(), counts)
                counts[:] = 0

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(num_shards * SHARD_CELLS, np.uint32)
        bytes_since_flush = 0
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            for indices, increments in count_chunk(chunk):
                np.add.at(table, indices, np.uint32(increments))
            # Each byte adds at most one to a counter, so flushing every GiB prevents overflow.
            if (bytes_since_flush := bytes_since_flush + chunk.nbytes) >> 30:
                yield from flush_counts(table)
                bytes_since_flush = 0
        yield from flush_counts(table)

    texts_df = docs.select(col("text").cast("string"))
    shards_df = map_batches(texts_df, count_partition, SHARD_SCHEMA)
    num_sources = texts_df.rdd.getNumPartitions()
    while num_sources > 1:
        sorted_df = shards_df.repartition("shard", "origin").sortWithinPartitions(
            "shard", "origin"
        )
        shards_df = map_batches(sorted_df, _merge_shards, SHARD_SCHEMA)
        num_sources = -(-num_sources // FAN_IN)
    total = np.zeros((num_shards, SHARD_CELLS), np.float32)
    for row in shards_df.collect():
        total[row.shard] += _deserialize_counts(row.counts)
    return total.ravel()[:num_cells]


def sample_excerpts(docs: DataFrame, max_rows: int, chars: int) -> pa.Table:
    """Return a deterministic sample of at most `max_rows` rows for training a classifier.

    Texts longer than `chars` characters are reduced to an excerpt of that length at a hash-derived
    offset. Duplicate rows are removed.
    """
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - chars + 1, lit(1))).cast("int") + 1
    )
    excerpts_df = docs.withColumns(
        {"draw": text_hash, "text": substring("text", start, lit(chars))}
    )
    sample = (
        excerpts_df.distinct()
        .orderBy("draw", *docs.columns)
        .limit(max_rows)
        .drop("draw")
        .toArrow()
    )
    return sample.group_by(sample.column_names, use_threads=False).aggregate([])
