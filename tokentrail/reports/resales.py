"""Top individual resales by profit. A token may appear more than once, and losses are eligible."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import with_sellers
from tokentrail.operators.ranking import top
from tokentrail.operators.sequence import along, previous
from tokentrail.session import materialize

TOP_RESALE_COUNT = 5
# Raw sales have no id yet, so sort them in the order a load would assign ids.
RAW_SALE_ORDER = ["sold_at", "transaction_hash", "token_id", "buyer", "price"]


def _select_top_resales(
    sold: DataFrame, tie_order: list[str], intervals: Intervals, count: int
) -> DataFrame:
    # Doubles sort much faster than decimals, so the decimal value is only used to break ties.
    sort_cols = [col("profit").cast("double").desc(), desc("profit"), *tie_order]
    # A resale can only be in a wider interval's top N if it is in its narrowest interval's top N.
    sold = intervals.restrict(sold).withColumn("narrowest", intervals.covering()[0])
    candidates = top(sold, ["narrowest"], sort_cols, count)
    return top(intervals.expand(candidates), ["interval_code"], sort_cols, count)


def _format_report(ranked_resales: DataFrame) -> DataFrame:
    return ranked_resales.select(
        "interval_code",
        "place",
        col("token_id").cast("string"),
        col("profit").alias("total_profit"),
        "seller",
    )


def top_resales(
    trades: DataFrame,
    addresses: DataFrame,
    intervals: Intervals,
    count: int = TOP_RESALE_COUNT,
) -> DataFrame:
    """Return the most profitable stored resales in each interval, with their sellers."""
    return best_of_chain(with_sellers(trades), addresses, intervals, count)


def best_of_chain(
    chain: DataFrame,
    addresses: DataFrame,
    intervals: Intervals,
    count: int = TOP_RESALE_COUNT,
) -> DataFrame:
    """Compute `top_resales` from the output of `with_sellers`.

    Only the top-ranked rows are joined to addresses. If any is unmatched, which no load should
    allow, the ranking is recomputed over resales with a known seller.
    """
    resales = chain.filter(isnotnull("seller_id"))
    sellers = addresses.toDF("seller_id", "seller")
    select_top = partial(
        _select_top_resales,
        tie_order=["transaction_id"],
        intervals=intervals,
        count=count,
    )
    report = materialize(
        _format_report(select_top(resales).join(sellers, "seller_id", "left"))
    )
    if report.filter(isnull("seller")).isEmpty():
        return report
    return _format_report(select_top(resales.join(sellers, "seller_id")))


def raw_top_resales(
    raw_trades: DataFrame, intervals: Intervals, count: int = TOP_RESALE_COUNT
) -> DataFrame:
    """Compute `top_resales` directly from raw trades, without loading a store."""
    sales = clean(raw_trades, SERVING).filter(col("token_id").isNotNull())
    distinct_sales = materialize(
        sales.groupBy(*RAW_SALE_ORDER).agg(F.count("*").alias("copies"))
    )
    sales_with_sellers = along(
        distinct_sales,
        ["token_id"],
        RAW_SALE_ORDER,
        seller=previous("buyer"),
        previous_price=previous("price"),
    )
    # Each duplicate row counts as a zero-profit resale to the same buyer. Duplicates tie with one
    # another, so at most `count` of them can appear in the report.
    copy_numbers = sequence(lit(0), least(col("copies") - 1, lit(count)))
    is_duplicate = col("copy_no") > 0
    purchase_price = when(is_duplicate, col("price")).otherwise(col("previous_price"))
    resales = (
        sales_with_sellers.withColumn("copy_no", explode(copy_numbers))
        .withColumn("seller", when(is_duplicate, col("buyer")).otherwise(col("seller")))
        .withColumn("profit", col("price") - purchase_price)
        .filter(col("seller").isNotNull())
    )
    return _format_report(
        _select_top_resales(resales, [*RAW_SALE_ORDER, "copy_no"], intervals, count)
    )
