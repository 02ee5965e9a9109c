"""Weighted source mixing with a low-discrepancy golden-ratio schedule.

Each source is a stream of words formed from its documents, reshuffled every epoch. The stream is
split into fixed-size blocks up to the source's target. Slot i of the mix maps to the point
`i * stride mod slots`, with a stride near `slots / golden ratio`, and is assigned to the source
whose cumulative weight range contains that point. A source's n-th slot gets its n-th block. Any
contiguous range of slots thus approximates the target proportions, and the full mix is exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tokentrail.llm.arrays import WORD_PATTERN
from tokentrail.llm.rows import repeat_rows, row_key, with_prefix_sum
from tokentrail.llm.runtime import pack_other_columns, shuffle_partitions, store

BLOCK_WORDS = 2048
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
MAX_STRIDE_CANDIDATES = 64

# Weights keyed by source name, or a sequence assigned round-robin to the sorted sources.
type Weights = Mapping[str | None, float] | Sequence[float]


def find_golden_stride(slots: int) -> int:
    """Find a low-discrepancy stride near the golden section that is coprime with `slots`.

    The discrepancy grows with the terms of the continued fraction of `stride / slots`.
    """

    def estimate_discrepancy(stride: int) -> float:
        total, larger, smaller = 0, slots, stride
        while smaller:
            total, larger, smaller = (
                total + larger // smaller,
                smaller,
                larger % smaller,
            )
        return total if larger == 1 else math.inf

    ideal = round(slots * GOLDEN_SECTION)
    radius = min(MAX_STRIDE_CANDIDATES, slots // 8 + 1)
    candidates = range(max(ideal - radius, 1), ideal + radius + 1)
    return min(
        [*candidates, 1],
        key=lambda stride: (estimate_discrepancy(stride), abs(stride - ideal)),
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return get(lit([float(value) for value in weights]), col("stream") % len(weights))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute one target per source by water-filling: `min(limit, level * weight)`.

    Sources are ordered by when they reach their limits. Each yields a candidate level, assuming
    only the preceding sources are saturated. The maximum candidate is the level shared by all.
    """
    weight = col("weight")
    limit = col("source_size") * max_epochs
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "stream", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", _source_weight(weights))
    )
    asc_window = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "stream")
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(volume)
    saturated_words = (
        F.sum(limit).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - limit
    )
    desc_window = Window.orderBy(
        try_divide(limit, weight).desc_nulls_first(), desc("stream")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_levels = sources.withColumn(
        "level", try_divide(budget - saturated_words, remaining_weight)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    target = least(limit.cast("double"), level * weight)
    return with_levels.select(
        "source", "stream", "source_size", target.alias("target")
    ).withColumn("quota", F.round("target").cast("long"))


def _div(value: Column | str, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _build_block_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Return (`slot`, `stream`, `block`), assigning a source block to each slot of the mix."""
    n_blocks = _div(col("quota") + block_words - 1, block_words)
    n_slots = sources.agg(F.sum(n_blocks)).first()[0] or 0
    section_size = n_slots // shuffle_partitions(sources) + 1
    end = F.sum(n_blocks).over(Window.orderBy("stream"))
    source_ranges = sources.filter(n_blocks > 0).withColumns(
        {"low": end - n_blocks, "end": end}
    )

    # Bin the range join so that each point is compared with only a few source ranges.
    bin_width = n_slots // (sources.count() + shuffle_partitions(sources)) + 1
    bins = sequence(_div(col("low"), bin_width), _div(col("end") - 1, bin_width))
    slot, point = col("id"), col("point")
    points = sources.sparkSession.range(n_slots).select(
        slot.alias("slot"),
        _div(slot, section_size).alias("section"),
        (slot.cast("decimal(19,0)") * find_golden_stride(n_slots) % n_slots)
        .cast("long")
        .alias("point"),
    )
    assigned = (
        points.withColumn("cell", _div(point, bin_width))
        .join(source_ranges.withColumn("cell", explode(bins)), "cell")
        .filter((point >= col("low")) & (point < col("end")))
    )
    ranked = with_prefix_sum(assigned, "block", lit(1), "stream", "section", ["slot"])
    return ranked.select("slot", "stream", "block")


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's stream into blocks and return one row per document segment per block."""
    n_partitions = shuffle_partitions(documents)
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")) - 1)
    shuffled = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .select(
            "row", "stream", "size", "quota", "identity", explode(epochs).alias("epoch")
        )
        .withColumn(
            "draw", shiftrightunsigned(xxhash64("identity", "epoch", lit(seed)), 2)
        )
        .withColumn(
            "section",
            col("epoch") * n_partitions + _div("draw", 2**62 // n_partitions + 1),
        )
    )
    with_offsets = with_prefix_sum(
        shuffled, "at", col("size"), "stream", "section", ["draw", "row"]
    )
    doc_start, block = col("at"), col("block")
    doc_end = least(doc_start + col("size"), "quota")
    block_ids = sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    segment_start = greatest(doc_start, block * block_words)
    return (
        with_offsets.filter(doc_start < col("quota"))
        .withColumn("block", explode(block_ids))
        .select(
            "stream",
            "block",
            (segment_start - block * block_words).alias("offset"),
            "row",
            "epoch",
            (segment_start - doc_start).alias("start"),
            (least(doc_end, (block + 1) * block_words) - segment_start).alias("length"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix; see `plan_mix`."""

    _documents: DataFrame
    _segments: DataFrame

    def segments(self) -> DataFrame:
        """Return the segments: `length` words of `doc_id` from `start`, at `offset` in `slot`."""
        documents = self._documents.select("row", "source", "carried.doc_id")
        joined = self._segments.join(documents, "row")
        return joined.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return every row without `text`, adding `size`, `source_size`, `target` and `taken`.

        All four are measured in words.
        """
        words_used = self._segments.groupBy("row").agg(F.sum("length").alias("taken"))
        return self._documents.join(words_used, "row", "left").select(
            "carried.*",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of `volume` times the corpus word count across sources by weight.

    No source is read more than `max_epochs` times; any shortfall is redistributed to the others by
    weight. Each source meets its target to the nearest word, and the plan is deterministic.

    Null is treated as its own source and sorts last; sources missing from `weights` get nothing.
    Null and empty texts have size 0 and are never sampled, and long texts span multiple blocks.
    Every row is a separate document, even if its `doc_id` is null or duplicated. Input columns that
    share a name with a result column are replaced. Empty input produces an empty mix.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = store(
        docs.select(
            pack_other_columns(
                docs, "text", "size", "source_size", "target", "taken"
            ).alias("carried"),
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "text").alias("identity"),
            col("source").cast("string").alias("source"),
            word_count.alias("size"),
        )
    )
    sources = store(_compute_source_targets(doc_sizes, weights, volume, max_epochs))
    documents = doc_sizes.join(
        sources, doc_sizes.source.eqNullSafe(sources.source)
    ).drop(sources.source)
    blocks = _blocks(documents, block_words, seed)
    return MixPlan(
        documents,
        blocks.join(_build_block_schedule(sources, block_words), ["stream", "block"]),
    )


def mix_documents(
    docs: DataFrame, weights: Weights, volume: float = 1.0, max_epochs: int = 2
) -> DataFrame:
    """Repeat each row, unchanged, as many times as `plan_mix` samples it.

    A document truncated at its source's target counts if at least half of it is read.
    """
    keyed = docs.select("doc_id", "text", "source", row_key(docs))
    usage = plan_mix(keyed, weights, volume, max_epochs).usage()
    return repeat_rows(docs, usage, F.round(try_divide("taken", "size")))
