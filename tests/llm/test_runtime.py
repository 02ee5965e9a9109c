from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, concat, lit

from tests.comparing import collect_rows
from tests.llm.corpora import tokenize_words
from tokentrail.llm.arrays import Words, iter_text_chunks, rebatch_by_group
from tokentrail.llm.rows import range_partition_index
from tokentrail.llm.runtime import FAN_IN, build_count_table, sample_excerpts

texts = st.lists(
    st.none() | st.text(" \t\n\x1c\u00a0aZÉ\x00", max_size=9), min_size=1, max_size=9
)


@settings(max_examples=300, deadline=None, database=None)
@given(texts)
def test_word_tokenization_is_independent_of_chunking(values):
    actual = []
    for chunk in iter_text_chunks(pa.array(values, pa.string()), limit=8):
        words = Words.of(chunk)
        actual += pa.LargeListArray.from_arrays(
            words.text_offsets, words.values()
        ).to_pylist()
    assert actual == [[word + b" " for word in tokenize_words(text)] for text in values]


def test_rebatch_merges_groups_spanning_batches():
    batch_keys = [1, 1], [], [1, 2], [2, 3]
    batches = (pa.record_batch({"key": pa.array(keys, "int64")}) for keys in batch_keys)
    groups = [
        group.tolist()
        for batch, bounds in rebatch_by_group(batches, "key")
        for group in np.split(batch["key"].to_numpy(), bounds[1:-1])
    ]
    assert groups == [[1, 1, 1], [2, 2], [3]]


@pytest.mark.parametrize("count", [1, 2, 7, 8])
def test_range_partition_index_matches_bisect(spark, count):
    boundaries = list(range(0, 3 * count, 3))
    actual = collect_rows(
        spark.range(30).select(range_partition_index(col("id"), boundaries))
    )
    assert actual == [(bisect_right(boundaries, value) - 1,) for value in range(30)]


def test_counts_are_exact_with_task_retries_and_multilevel_tree_aggregation(spark):
    def emit_counts_and_fail_once(chunk: pa.Array):
        yield chunk.cast("int64").to_numpy() % 7 * 10_000, 1
        task = TaskContext.get()
        if (task.partitionId(), task.attemptNumber()) == (3, 0):
            raise OSError("This attempt fails on purpose")

    docs = spark.range(0, 7000, numPartitions=FAN_IN + 2).toDF("text")
    counts = build_count_table(docs, 70_000, emit_counts_and_fail_once)
    assert counts[::10_000].tolist() == [1000] * 7 and counts.sum() == 7000


def test_sample_excerpts_deduplicates_texts(spark):
    texts_df = spark.range(50).select(concat(lit("text "), "id").alias("text"))
    sample = sample_excerpts(texts_df, 20, 100)
    duplicates_df = spark.range(100).select(
        lit(sample["text"][0].as_py()).alias("text")
    )
    assert len(sample) == 20
    assert (
        sample_excerpts(texts_df.union(duplicates_df), 20, 100).to_pylist()
        == sample.to_pylist()
    )
