"""Audits of the cleaning rules: rejected rows, differences between profiles and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tokentrail.operators.cleaning import KEPT, PROFILES, SERVING, clean, parse_fields
from tokentrail.operators.constraints import any_null, serving_rules
from tokentrail.schemas import FACT_KEY
from tokentrail.session import materialize
from tokentrail.sources.tables import quarantine


def assess_with_both_profiles(raw: DataFrame) -> DataFrame:
    """Parse the raw rows, adding each profile's price as `<name>_price` and outcome as `<name>`."""
    price_profiles = {f"{profile.name}_price": profile for profile in PROFILES}
    outcomes = {
        profile.name: profile.outcome(price_column)
        for price_column, profile in price_profiles.items()
    }
    return parse_fields(raw, **price_profiles).withColumns(outcomes)


def reject_reasons(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Count rows per profile, file and outcome, and quarantine rejected rows with their reason."""
    profile_names = [profile.name for profile in PROFILES]
    outcomes = assess_with_both_profiles(raw).unpivot(
        raw.columns, profile_names, "profile", "reason"
    )
    rejected = materialize(outcomes.filter(col("reason") != KEPT))
    quarantine(rejected, quarantine_path)

    # Derive the kept counts as total minus rejected to avoid parsing every row a second time.
    total_counts = (
        raw.groupBy("file_name")
        .count()
        .withColumn("profile", explode(lit(profile_names)))
    )
    rejected_counts = rejected.groupBy(
        "profile", "file_name", col("reason").alias("outcome")
    ).count()
    negated_counts = rejected_counts.drop("outcome").withColumn("count", -col("count"))
    return (
        total_counts.unionByName(negated_counts)
        .withColumn("outcome", lit(KEPT))
        .unionByName(rejected_counts)
        .groupBy("profile", "file_name", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def reconcile_profiles(raw: DataFrame) -> DataFrame:
    """Count the rows kept by one or both profiles and sum each profile's volume, per sale date."""
    in_serving = col("serving") == KEPT
    in_warehouse = col("warehouse") == KEPT

    def sum_volume(condition: Column, price_column: str) -> Column:
        return zeroifnull(F.sum(when(condition, col(price_column)))).cast("double")

    return (
        assess_with_both_profiles(raw)
        .filter(in_serving | in_warehouse)
        .groupBy(to_date("sold_at").alias("sale_day"))
        .agg(
            count_if(in_serving & in_warehouse).alias("both_rows"),
            count_if(in_serving & ~in_warehouse).alias("serving_only_rows"),
            count_if(~in_serving & in_warehouse).alias("warehouse_only_rows"),
            sum_volume(in_serving, "serving_price").alias("serving_volume"),
            sum_volume(in_warehouse, "warehouse_price").alias("warehouse_volume"),
        )
    )


def recover_round_prices(raw: DataFrame) -> DataFrame:
    """Return the valid sales (e.g. for 10 ETH) rejected by the overly broad zero-price filter."""
    return clean(raw.filter(SERVING.is_excluded()), SERVING.with_exact_zero())


def dedupe_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate scraped sales, counting the occurrences, files and distinct prices of each."""
    sale_key = ["transaction_hash", "token_id", "sold_at", "buyer"]
    is_file_group = isnotnull("file_name")
    first_occurrence = F.min(when(is_file_group, struct("file_name", "lowest")))
    # Grouping sets yield one row per (sale, file) and one per (sale, price), which are then counted.
    return (
        clean(raw, SERVING)
        .dropna(subset=["transaction_hash", "token_id"])
        .withColumn("buyer", lower("buyer"))
        .groupingSets(
            [[*sale_key, "file_name"], [*sale_key, "price"]],
            *sale_key,
            "file_name",
            "price",
        )
        .agg(count("*").alias("copies"), F.min("price").alias("lowest"))
        .groupBy(*sale_key)
        .agg(
            first_occurrence["file_name"].alias("first_file"),
            first_occurrence["lowest"].alias("price"),
            F.sum(when(is_file_group, col("copies"))).alias("copy_count"),
            count("file_name").alias("file_count"),
            count("price").alias("price_count"),
        )
    )


def check_batch_constraints(sales: DataFrame) -> DataFrame:
    """Count the cleaned sales that would violate each target table constraint, in a single scan."""
    rules = serving_rules()
    counts_by_key = sales.groupBy(*FACT_KEY).agg(
        count("*").alias("checked_rows"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    duplicate_count = when(~any_null(FACT_KEY), col("checked_rows") - 1)
    rule_names = [*rules, "fact_key_repeated"]
    return (
        counts_by_key.withColumn("fact_key_repeated", duplicate_count)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ["checked_rows", *rule_names]
            )
        )
        .unpivot("checked_rows", rule_names, "rule", "violations")
        .select("rule", "violations", "checked_rows")
    )
