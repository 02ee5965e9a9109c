import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
    collect_records,
    tokenize_words,
)
from tokentrail.llm import queries
from tokentrail.llm.mixing import find_golden_stride, mix_documents, plan_mix


def reference_mix_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * source_sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(2 * source_sizes[source], scale * weights.pop(source))
    return targets


def assert_mix_matches_targets(usage: list[dict], rows: list[tuple]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row[3]] += len(tokenize_words(row[1]))
    targets = reference_mix_targets(source_sizes)
    expected = Counter((row[0], len(tokenize_words(row[1]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in usage) == expected
    for row in usage:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 30, 1000, 30_030, 1 << 20])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * find_golden_stride(slots) % slots
    assert np.array_equal(np.sort(points), np.arange(slots))
    in_first_third = points < slots // 3
    assert (
        np.abs(
            in_first_third.cumsum() - in_first_third.mean() * np.arange(1, slots + 1)
        ).max()
        < 6
    )


def test_sample_mix_matches_targets(spark, sample_dir):
    rows = collect_rows(queries.read_documents(spark, sample_dir))
    assert_mix_matches_targets(
        collect_records(queries.source_mix(spark, sample_dir)), rows
    )


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(spark, settings):
    def collect_usage(rows: list[tuple]):
        docs = documents(spark, rows, "size", "taken", "stream", *CONFLICTING_COLUMNS)
        return collect_records(plan_mix(docs, **queries.MIX_PARAMS).usage())

    rows = make_edge_case_rows()
    baseline = collect_usage(rows)
    assert_mix_matches_targets(baseline, rows)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert Counter(map(repr, collect_usage(rows[::-1]))) == Counter(map(repr, baseline))


def test_slots_are_full_blocks_and_every_prefix_matches_target_proportions(spark):
    rng = random.Random(1)
    weights = {"a": 6, "b": 3, None: 1}
    sources = [*weights, "unnamed"] * 100
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 90)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    mix = plan_mix(documents(spark, rows), weights, volume=0.6, block_words=32)

    slot_sizes = defaultdict(int)
    slot_sources = {}
    doc_offsets = defaultdict(int)
    for row in collect_records(mix.segments().orderBy("slot", "offset")):
        assert slot_sources.setdefault(row["slot"], row["source"]) == row["source"]
        assert row["offset"] == slot_sizes[row["slot"]]
        assert row["start"] == doc_offsets[row["doc_id"], row["epoch"]]
        slot_sizes[row["slot"]] += row["length"]
        doc_offsets[row["doc_id"], row["epoch"]] += row["length"]
    assert list(slot_sources) == list(range(len(slot_sources))) and set(
        slot_sources.values()
    ) == set(weights)
    assert sum(size != 32 for size in slot_sizes.values()) <= len(weights)
    for source, weight in weights.items():
        cumulative_slots = np.cumsum(
            [slot_source == source for slot_source in slot_sources.values()]
        )
        assert (
            np.abs(
                cumulative_slots - weight / 10 * np.arange(1, len(slot_sources) + 1)
            ).max()
            < 4
        )


def test_documents_are_emitted_once_per_sampled_epoch(spark):
    rows = [(doc_id, "one two", None, "ab"[doc_id % 2]) for doc_id in range(8)]
    mixed_df = mix_documents(documents(spark, rows), {"a": 9, "b": 1}, volume=1.25)
    row_counts = Counter(collect_rows(mixed_df))
    by_source = sorted((row[3], count) for row, count in row_counts.items())
    assert by_source == [("a", 2)] * 4 + [("b", 1)] * 2
    assert set(row_counts) <= set(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, " ", None, None)]])
def test_handles_tables_without_words(spark, rows):
    assert_mix_matches_targets(
        collect_records(plan_mix(documents(spark, rows), **queries.MIX_PARAMS).usage()),
        rows,
    )
