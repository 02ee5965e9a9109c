import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    collect_records,
)
from tests.test_costs import measured
from tokentrail.llm import queries
from tokentrail.llm.packing import assemble_sequences, split_documents, pack
from tokentrail.llm.packing_plan import (
    enumerate_combinations,
    plan_windows,
    solve_repeats,
)
from tokentrail.llm.tokenizing import ID_DTYPE, tokenizer_file

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def assert_packed(chunks: list[dict], rows: list[tuple], window: int = 4096) -> float:
    """Assert each token is packed exactly once with no gaps, and return the padding ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_DTYPE
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            expected[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == expected

    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return 1 - sum(seq_lengths.values()) / (window * len(seq_lengths))


def test_enumerates_all_combinations_up_to_max_depth():
    rows = combinations_with_replacement(range(12, -1, -1), 3)
    assert sorted(map(tuple, enumerate_combinations(12, 3))) == sorted(
        row for row in rows if sum(row) == 12
    )


def test_solve_repeats_satisfies_nnls_optimality_conditions():
    combinations = enumerate_combinations(32, 3)
    histogram = np.random.default_rng(0).integers(0, 1000, 33)
    matrix = np.array([np.bincount(row, minlength=33)[1:] for row in combinations])
    repeats = solve_repeats(combinations, histogram)
    gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and gradient.max() < 0.01
    assert np.abs(gradient[repeats > 0]).max() < 0.01


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    # Longest-first packing would pair the 40s and then need two more windows for every six 30s.
    layouts = plan_windows({40: 6_000_000, 30: 12_000_000}, window=100)
    assert layouts == [(0, 6_000_000, ((40, 1), (30, 2)))]


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(1, 70), st.data())
def test_plan_allocates_exactly_one_slot_per_chunk(window, data):
    counts = st.integers(1, 5) | st.integers(1, 10**9)
    histogram = data.draw(st.dictionaries(st.integers(1, window), counts))
    slot_counts = Counter()
    for free_space, repeats, contents in plan_windows(histogram, window, classes=16):
        assert (
            0
            <= free_space
            == window - sum(length * count for length, count in contents)
        )
        for length, count in contents:
            slot_counts[length] += repeats * count
    assert slot_counts == histogram


def test_sample_padding_is_below_one_percent(spark, sample_dir):
    rows = collect_rows(queries.read_documents(spark, sample_dir))
    assert (
        assert_packed(collect_records(queries.packed_pieces(spark, sample_dir)), rows)
        < 0.01
    )


def test_edge_case_packing_is_independent_of_row_order(spark):
    rows = make_edge_case_rows()
    baseline_df, reversed_df = (
        queries.packing_index(
            documents(spark, input_rows, "length", "offset", *CONFLICTING_COLUMNS)
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_packed(collect_records(baseline_df), rows)
    assert Counter(collect_rows(baseline_df)) == Counter(collect_rows(reversed_df))


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def build_sequences(*texts: str) -> list[list[int]]:
        docs = documents(spark, list(enumerate(texts)))
        packed_df = pack(
            split_documents(docs, tokenizer_file("word_bpe_49k.json"), 2, window=8),
            window=8,
        )
        assembled = collect_records(assemble_sequences(packed_df, pad_id=9, window=8))
        return sorted(np.frombuffer(row["ids"], ID_DTYPE).tolist() for row in assembled)

    a_id = 320
    assert build_sequences("a a a", "a a") == [[a_id, a_id, a_id, 2, a_id, a_id, 2, 9]]
    assert build_sequences("a " * 11) == [[a_id, a_id, a_id, 2], [a_id] * 8]


def test_checksums_are_computed_from_assembled_sequences(spark, monkeypatch):
    # Synthetic token IDs that replace those in the assembled sequence.
    ids = np.arange(7, dtype=ID_DTYPE)

    def assemble_with_fake_ids(packed_df, pad_id):
        return assemble_sequences(packed_df, pad_id).withColumn(
            "ids", lit(ids.tobytes())
        )

    monkeypatch.setattr(
        queries, "assemble_sequences", assemble_with_fake_ids, raising=False
    )
    index = collect_records(
        queries.packing_index(documents(spark, [(1, "a a a"), (2, "a a")]))
    )
    checksums = {row["offset"]: row["ids_crc32"] for row in index}
    assert checksums == {0: zlib.crc32(ids[:4]), 4: zlib.crc32(ids[4:])}


def test_assigns_slots_to_materialized_chunks_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    packed_df = pack(
        spark.range(500).selectExpr("id AS doc_id", "id % 8 + 1 AS length"), window=8
    )
    with measured(spark) as metrics:
        assert (
            len({(row.sequence_id, row.offset) for row in packed_df.collect()}) == 500
        )
    assert metrics["shuffled"] == 0


def test_rejects_chunks_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack(spark.createDataFrame([(9,)], "length long"), window=8)


def test_handles_empty_table(spark):
    assert queries.packing_index(documents(spark, [])).isEmpty()
