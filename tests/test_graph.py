"""Test the graph algorithms against reference solutions."""

import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import connect_duckdb, collect_rows
from tokentrail.analytics.queries import wallet_influence
from tokentrail.analytics.sql import TRANSFERS
from tokentrail.operators.graph import connected_components, nearest_source
from tokentrail.operators.page_rank import page_rank

EDGE_SCHEMA = "node bigint, other bigint"


def reference_page_rank(nodes: list[int], edges: list[tuple]) -> dict[int, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15)) / len(nodes)
        )
    )


def test_connected_components_with_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(1000, 2000), 300)
    components = [chain, [50, *range(-5, 40)], [7000, 7001]]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(50, leaf) for leaf in components[1][1:]]
    edges += [(7000, 7001), (7001, 7000), (7000, 7001), (9000, 9000)]
    actual = collect_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)))
    assert sorted(actual) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_nearest_source_breaks_ties_by_lowest_id(spark):
    edges = [(1, 3), (2, 3), (3, 4), (2, 5), (4, 5), (5, 6), (6, 1), (9, 1), (1, 2)]
    sources_df = make_df(spark, [(1,), (2,), (8,)], "node bigint")
    assert sorted(
        collect_rows(nearest_source(make_df(spark, edges, EDGE_SCHEMA), sources_df))
    ) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 2, 1),
        (5, 1, 2),
        (6, 2, 2),
        (8, 0, 8),
    ]


def test_page_rank_with_cycles_chain_sinks_and_isolated_nodes(spark):
    edges = [
        (0, 1, 9),
        (1, 0, 9),
        (2, 3, 1),
        (3, 4, 1),
        (4, 2, 1),
        (5, 0, 3),
        (5, 2, 1),
        (5, 6, 2),
    ]
    edges += [(node, node + 1, 1) for node in range(10, 22)]
    nodes = list(range(25))
    scores_df = page_rank(
        make_df(spark, [(node,) for node in nodes], "node bigint"),
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint"),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        reference_page_rank(nodes, edges), rel=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_wallet_influence_matches_reference_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    conn = connect_duckdb(data_dir)
    buyers = conn.sql("SELECT DISTINCT buyer_id FROM serving_trades").fetchall()
    wallets = [wallet for (wallet,) in buyers]
    edges = conn.sql(f"SELECT buyer_id, seller_id, 1 FROM {TRANSFERS}").fetchall()
    scores = dict(collect_rows(wallet_influence(spark, data_dir)))
    assert scores == pytest.approx(reference_page_rank(wallets, edges), rel=1e-9)
