import random

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import get_executed_plan, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    mutate_text,
    generate_text,
    collect_records,
)
from tokentrail.llm import fingerprints
from tokentrail.llm.fingerprints import SKETCH_SIZE, sketch


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_sketch_estimates(spark, pairs: list[tuple]) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    a, b = col("a"), col("b")
    return collect_rows(
        pairs_df.select(sketch(a).alias("a"), sketch(b).alias("b")).select(
            fingerprints.resemblance(a, b).alias("resemblance"),
            fingerprints.containment(a, b).alias("containment"),
            fingerprints.estimate_distinct_shingles(a).alias("size"),
        )
    )


def compute_exact_metrics(text_a: str, text_b: str) -> tuple:
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_for_small_sets(spark):
    rng = random.Random(1)
    pairs = [
        (text, mutate_text(rng, text, 2))
        for text in (generate_text(rng, n) for n in range(1, 60, 3))
    ]
    assert compute_sketch_estimates(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_error_bounds_for_large_sets(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 3000) for _ in range(20)]
    pairs = [
        (text, mutate_text(rng, text, 20 * n) + generate_text(rng, 500))
        for n, text in enumerate(texts)
    ]
    for (resemblance, containment, size), pair in zip(
        compute_sketch_estimates(spark, pairs), pairs, strict=True
    ):
        expected = compute_exact_metrics(*pair)
        assert (resemblance, containment) == pytest.approx(expected[:2], abs=0.16)
        assert size == pytest.approx(expected[2], rel=0.3)


def test_blank_texts_resemble_only_other_blank_texts(spark):
    pairs = [
        (None, ""),
        (" \n", None),
        (None, "word"),
        ("word", ""),
        ("A  b\tc", "a B c\n"),
    ]
    assert compute_sketch_estimates(spark, pairs) == [
        (1, 1, 0),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(3), 5000).split()
    chunks = [(None, " ".join(words[i : i + 704])) for i in range(0, 4996, 700)] + [
        (1, None)
    ]
    merged_df = fingerprints.merge_sketches_by_key(
        fingerprints.with_sketch(documents(spark, chunks)), "doc_id"
    )
    full_sketch = spark.range(1).select(sketch(lit(" ".join(words)))).first()[0]
    assert dict(collect_rows(merged_df)) == {None: full_sketch, 1: []}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    sketched_df = fingerprints.with_sketch(
        documents(spark, rows, "sketch", *CONFLICTING_COLUMNS)
    )
    records = collect_records(
        sketched_df.withColumn("written", fingerprints.sketch_to_hex(col("sketch")))
    )
    assert len(records) == len(rows)
    for row in records:
        assert row["sketch"] == sorted(set(row["sketch"]))
        assert len(row["sketch"]) == min(len(shingles(row["text"])), SKETCH_SIZE)
        assert row["written"] == "".join(
            f"{value % 2**64:016X}" for value in row["sketch"]
        )
    assert "Python" not in get_executed_plan(sketched_df.select("sketch"))


def test_handles_empty_input(spark):
    assert fingerprints.merge_sketches_by_key(
        fingerprints.with_sketch(documents(spark, [])), "source"
    ).isEmpty()
