import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    mutate_text,
    generate_text,
    tokenize_words,
)
from tokentrail.llm import jaccard_join, queries, sql
from tokentrail.llm.circles import CliqueTopology
from tokentrail.llm.jaccard_join import (
    RESULT_COLUMNS,
    drop_near_duplicates,
    group_documents,
    link_documents,
)
from tokentrail.llm.set_skipping import Tile, prefix_length


def is_similar(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_jaccard_join(
    rows: list[tuple], shingle_words: int, percent: int
) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in (tokenize_words(row[1]) for row in rows)
    ]
    link_counts, roots = Counter(), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], percent):
            link_counts.update([a, b])
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return Counter(
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], link_counts[i], roots[i] == i)
        for i, row in enumerate(rows)
    )


def assert_links_are_exact(
    docs, rows: list[tuple], shingle_words: int, percent: int
) -> None:
    linked_df = link_documents(docs, shingle_words, percent, counter_bits=12)
    actual = Counter(collect_rows(linked_df.select("doc_id", *RESULT_COLUMNS)))
    assert actual == brute_force_jaccard_join(rows, shingle_words, percent)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains and dense clusters of near-duplicates, with many pairs near any threshold."""
    rng, texts = random.Random(seed), []
    for num_words, num_variants in [
        (2, 6),
        (6, 10),
        (15, 20),
        (40, 30),
        (120, 150),
        (400, 40),
        (1500, 12),
    ]:
        cluster = [generate_text(rng, num_words)]
        for _ in range(num_variants):
            cluster.append(
                mutate_text(
                    rng, rng.choice(cluster), rng.randint(0, 1 + num_words // 80)
                )
            )
        texts += cluster
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 13), min_size=1), min_size=1, max_size=14),
    st.sampled_from([30, 50, 80, 90, 100]),
)
def test_tile_finds_each_similar_pair_once(sets, percent):
    sets = sorted(sets, key=len)
    prefix_positions = [
        np.arange(prefix_length(len(tokens), percent)) for tokens in sets
    ]
    tile = Tile(
        [np.array(sorted(tokens)) for tokens in sets], prefix_positions, percent
    )
    actual = sorted((int(a), b) for b, matches in tile.links() for a in matches)
    pairs = combinations(range(len(sets)), 2)
    assert actual == [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], percent)]


def test_near_duplicates_reuse_results_of_single_probe(monkeypatch):
    probe_calls = []
    original_probe = Tile._probed_answers
    monkeypatch.setattr(
        Tile,
        "_probed_answers",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    sets = [np.delete(np.arange(100), missing) for missing in range(50)]
    links = Tile(sets, [np.arange(prefix_length(99, 90))] * 50, 90).links()
    assert (sum(len(matches) for _, matches in links), len(probe_calls)) == (
        50 * 49 // 2,
        1,
    )


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_clusters_match_brute_force(spark, length, percent):
    rows = generate_near_duplicates(percent)
    assert_links_are_exact(documents(spark, rows), rows, length, percent)


def test_hot_tokens_and_small_tiles_do_not_affect_results(spark, monkeypatch):
    for name, value in {"TILE_SETS": 9, "HOT_SAMPLING": 3, "HOT_POSTINGS": 4}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = generate_near_duplicates(4)
    assert_links_are_exact(documents(spark, rows), rows, 3, 85)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(0, 30),
    st.lists(st.frozensets(st.integers(0, 35), max_size=6), min_size=2, max_size=8),
    st.sampled_from([30, 50, 80, 90, 100]),
)
def test_clique_members_are_pairwise_similar(pivot_size, diffs, percent):
    sets = [set(range(pivot_size)) ^ diff for diff in diffs]
    is_member = partial(CliqueTopology(percent).admits, pivot=np.arange(pivot_size))
    members = [
        tokens for tokens in sets if tokens and is_member(np.array(sorted(tokens)))
    ]
    assert all(is_similar(a, b, percent) for a, b in combinations(members, 2))


def test_groups_are_exact_without_counting_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 9)
    rows = generate_near_duplicates(5)
    grouped_df = group_documents(documents(spark, rows), 3, 85, counter_bits=12)
    actual = collect_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id", "kept")
    )
    assert sorted(actual) == sorted(
        (*row[:3], row[4]) for row in brute_force_jaccard_join(rows, 3, 85)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_links = jaccard_join._links

    def spy_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 20)
    rng = random.Random(6)
    words = generate_text(rng, 300).split()
    edit_positions = enumerate(rng.choices(range(len(words)), k=2000))
    rows = [
        (n, " ".join([*words[:pos], f"w{n}", *words[pos + 1 :]]))
        for n, pos in edit_positions
    ]
    linked_df = link_documents(documents(spark, rows), counter_bits=12)
    assert Counter(collect_rows(linked_df.select("component_id", "n_links"))) == {
        (0, 1999): 2000
    }
    # Pairwise comparison would replicate each document to 100 tiles.
    assert tile_row_counts[0] < 5 * len(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    assert_links_are_exact(
        documents(spark, rows, "kept", "size", *CONFLICTING_COLUMNS), rows, 3, 90
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e f g h i j"),
        (2, "a b c d e f g h I"),
        (1, "a b c d e f g h"),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), shingle_words=1, percent=90
    )
    assert sorted(collect_rows(deduped_df.select("doc_id"))) == [(1,), (2,), (4,)]


def test_handles_empty_input(spark):
    assert link_documents(documents(spark, [])).isEmpty()
