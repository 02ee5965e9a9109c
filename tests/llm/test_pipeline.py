import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    mutate_text,
    generate_text,
    collect_records,
    tokenize_words,
)
from tests.llm.test_mixing import reference_mix_targets
from tests.llm.test_packing import assert_packed
from tokentrail.llm.runtime import store

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    text = generate_text(rng, 300)
    injected_rows = [
        (50, text),
        (51, mutate_text(rng, text, 2)),
        (52, "ένα κείμενο σε άγνωστη γλώσσα"),
    ]
    rows = [
        row for row in make_edge_case_rows() if row[0] not in (8, -(2**63))
    ] + injected_rows
    docs = documents(
        spark, rows, "score", "kept", "size", "copies", *CONFLICTING_COLUMNS
    )

    snapshots = [collect_rows(docs)]
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(run_stage(spark, docs, ""))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        snapshots.append(collect_rows(docs))
        assert set(snapshots[-1]) <= set(snapshots[-2])

    def count_dropped_ids(stage: int) -> Counter:
        dropped_rows = Counter(snapshots[stage]) - Counter(snapshots[stage + 1])
        return Counter(row[0] for row in dropped_rows.elements())

    assert count_dropped_ids(0) == Counter([1, 2, 3, None, 2**63 - 1, 52])
    assert count_dropped_ids(1) == Counter([4, 7, None])
    assert count_dropped_ids(2) == Counter([6, 51])

    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for word_counts, stage in ((source_sizes, 3), (sampled_sizes, 4)):
        for _, text, _, source, *_ in snapshots[stage]:
            word_counts[source] += len(tokenize_words(text))
            max_doc_sizes[source] = max(
                max_doc_sizes[source], len(tokenize_words(text))
            )
    for source, target in reference_mix_targets(source_sizes).items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1

    assert_packed(
        collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, "")), snapshots[-1]
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
