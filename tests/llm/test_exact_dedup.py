from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_rows, documents
from tokentrail.llm import queries, sql
from tokentrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )
    return expected


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir), sql.EXACT_DUPLICATES, sample_dir
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    result_df = find_exact_duplicates(
        documents(spark, rows, "kept", "keep_id", "digit", *CONFLICTING_COLUMNS)
    )
    assert Counter(
        collect_rows(result_df["doc_id", "keep_id", "group_size", "kept"])
    ) == reference_exact_dedup(rows)
    assert set(collect_rows(result_df["row", "digit", "carried"])) == {("x", "x", "x")}


@pytest.mark.parametrize("first_digit", [1, 64])
def test_detects_single_byte_difference_at_every_digit_boundary(spark, first_digit):
    texts = ["é" * pos + "è" + "é" * (40 - pos) for pos in range(41)] + [
        "a" * n for n in range(70)
    ]
    rows = list(enumerate(texts + texts[::3] + ["A", "a ", " a", "a\x00"]))
    result_df = find_exact_duplicates(
        documents(spark, rows).select("doc_id", "text"), first_digit
    )
    assert Counter(collect_rows(result_df)) == reference_exact_dedup(rows)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a", "x"),
        (2, "a", "y"),
        (2, "a", "y"),
        (2, "b", "z"),
        (None, "c"),
        (None, "c"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "text", "lang"
    )
    assert Counter(collect_rows(deduped_df)) == Counter(
        [(2, "a", "y"), (2, "b", "z"), (None, "c", None)]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
