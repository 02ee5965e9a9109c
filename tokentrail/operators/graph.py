"""Graph algorithms on edge lists of (`node`, `other`) ids.

Each iteration is a join and an aggregation; a node's neighbours are never collected into a list.
State is written to shared storage between iterations to truncate lineage and survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when

from tokentrail.operators.batches import stage_batch
from tokentrail.operators.joins import join_aggregate, union_all
from tokentrail.operators.ranking import first_per_key
from tokentrail.session import work_folder
from tokentrail.sources.tables import Table

MAX_HOPS_PER_PASS = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("lowest")
    )
    return join_aggregate(edges, min_neighbours, ["node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for non-isolated nodes, labelling components by their lowest id.

    Uses the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which converges in few iterations even on long chains.
    """
    node = col("node")
    other = col("other")
    lowest = col("lowest")
    oriented_edges = edges.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        oriented_edges = stage_batch(oriented_edges.distinct()).rows
        # The graph has converged to stars once no node with a lower neighbour has a second edge.
        is_unconverged = (F.min(other) < node) & (F.count("*") > 1)
        edges_by_node = symmetrize_edges(oriented_edges).groupBy("node")
        if (
            edges_by_node.agg(is_unconverged.alias("unsettled"))
            .filter("unsettled")
            .isEmpty()
        ):
            return edges_by_node.agg(least(node, F.min(other)).alias("component"))

        large_star = _with_lowest_neighbour(symmetrize_edges(oriented_edges)).filter(
            other > node
        )
        small_star = _with_lowest_neighbour(
            large_star.select(other.alias("node"), lowest.alias("other"))
        )
        relinked_node = when(other == lowest, node).otherwise(other)
        oriented_edges = small_star.select(
            relinked_node.alias("node"), lowest.alias("other")
        )


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (`node`, `hops`, `source`) for every node reachable from `sources` (`node`).

    Runs a multi-source breadth-first search along directed edges, breaking ties by lowest source
    id. Each iteration prunes edges into newly visited nodes so they are never revisited, then
    expands several hops.
    """
    spark = edges.sparkSession
    newly_visited = stage_batch(
        sources.selectExpr("node", "0 AS hops", "node AS source")
    )
    visited = Table(spark, work_folder(spark, "levels"), newly_visited.rows.schema)
    edges, depth = edges.distinct(), 0
    for iteration in count(1):
        visited.append(newly_visited.rows)
        if newly_visited.measures.get("depth", 0) != depth:
            return visited.read()
        remaining_edges = edges.join(
            newly_visited.rows.selectExpr("node AS other"), "other", "left_anti"
        )
        edges = stage_batch(remaining_edges.sortWithinPartitions("node")).rows

        # The first hops reach most nodes, so keep early iterations short to prune edges sooner.
        frontiers = [newly_visited.rows.filter(col("hops") == depth)]
        for _ in range(min(2 * iteration, MAX_HOPS_PER_PASS)):
            depth += 1
            edges_by_target = edges.join(frontiers[-1], "node").groupBy(
                col("other").alias("node")
            )
            frontiers.append(
                edges_by_target.agg(
                    lit(depth).alias("hops"), F.min("source").alias("source")
                )
            )
        nearest_sources = first_per_key(
            union_all(frontiers[1:]), ["node"], ["hops", "source"]
        )
        newly_visited = stage_batch(nearest_sources, depth=F.max("hops"))
