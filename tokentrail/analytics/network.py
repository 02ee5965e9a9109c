"""Graph analytics on the trading network, with wallets as nodes and sales as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
)

from tokentrail.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_source,
)
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.ownership import ownership_transfers
from tokentrail.operators.page_rank import page_rank
from tokentrail.session import materialize, stage

PAIR_COLUMNS = ["wallet_a", "wallet_b"]
TOP_BUYER_COUNT = 5


def with_wallet_pair(sales: DataFrame) -> DataFrame:
    """Add the undirected wallet pair: `wallet_a` is the lower id and `wallet_b` the higher."""
    wallet_cols = ("seller_id", "buyer_id")
    return sales.withColumns(
        {"wallet_a": least(*wallet_cols), "wallet_b": greatest(*wallet_cols)}
    )


def wallet_pairs(trades: DataFrame) -> DataFrame:
    """Aggregate trades per wallet pair, including counts in each direction and total volume."""
    is_a_to_b = col("seller_id") == col("wallet_a")
    return (
        with_wallet_pair(ownership_transfers(trades))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count_if(is_a_to_b).alias("a_to_b"),
            count_if(~is_a_to_b).alias("b_to_a"),
            F.sum("price").alias("total_volume"),
            count_distinct("token_id").alias("token_count"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )


def find_mutual_trades(transfers: DataFrame) -> DataFrame:
    """Return (`wallet_a`, `wallet_b`, `token_id`) where each wallet sold the token to the other."""
    is_mutual = F.min("seller_id") != F.max("seller_id")
    pair_tokens = (
        with_wallet_pair(transfers)
        .groupBy(*PAIR_COLUMNS, "token_id")
        .agg(is_mutual.alias("mutual"))
    )
    return pair_tokens.filter("mutual").drop("mutual")


def trading_rings(trades: DataFrame) -> DataFrame:
    """Group wallets into trading rings, the connected components of the mutual-trade graph."""
    edges = stage(
        find_mutual_trades(ownership_transfers(trades))
        .select(*PAIR_COLUMNS)
        .distinct()
        .toDF("node", "other")
    )
    components = stage(connected_components(edges))
    ring_sizes = components.groupBy("component").agg(count("*").alias("ring_size"))
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(count("*").alias("link_count"))
    )
    return join_aggregate(
        components.join(degrees, "node"), ring_sizes, ["component"]
    ).select(
        col("node").alias("wallet_id"),
        col("component").alias("ring_id"),
        "ring_size",
        "link_count",
    )


def wallet_influence(trades: DataFrame) -> DataFrame:
    """Compute each wallet's PageRank over buyer-to-seller edges weighted by purchase count."""
    wallets = trades.select(col("buyer_id").alias("node")).distinct()
    purchase_counts = (
        ownership_transfers(trades).groupBy("buyer_id", "seller_id").count()
    )
    edges = materialize(purchase_counts.toDF("node", "other", "weight"))
    return page_rank(wallets, edges).toDF("wallet_id", "score")


def top_buyer_reach(trades: DataFrame, sources: int = TOP_BUYER_COUNT) -> DataFrame:
    """Return each reachable wallet's shortest-path distance, in sales, from a top buyer by volume."""
    top_buyers = (
        trades.groupBy(col("buyer_id").alias("node"))
        .agg(F.sum("price").alias("volume"))
        .orderBy(desc("volume"), "node")
        .limit(sources)
    )
    edges = (
        ownership_transfers(trades)
        .select("seller_id", "buyer_id")
        .toDF("node", "other")
    )
    return nearest_source(edges, top_buyers).toDF("wallet_id", "hops", "source_id")
