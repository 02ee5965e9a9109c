"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tokentrail.defaults import FLIPS_FROM, FORECAST_FROM, PRICE_FROM
from tokentrail.functions.times import as_utc, seconds_between
from tokentrail.models import fair_price, flips, forecast, price_index, segments
from tokentrail.session import materialize, work_folder
from tokentrail.sources.metadata import read_payloads
from tokentrail.sources.tables import read_table, read_tables


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index to resales of the same token."""
    return price_index.repeat_sales_index(read_table(spark, data_dir, "serving_trades"))


def price_model(
    spark: SparkSession, data_dir: str, as_of: datetime = PRICE_FROM
) -> DataFrame:
    """Train on sales before `as_of` and predict fair prices for sales at or after it."""
    sales = read_table(spark, data_dir, "serving_trades").filter(col("price") > 0)
    is_training = col("sold_at") < as_utc(as_of)
    model_dir = work_folder(spark, "price-model")
    if fair_price.train(
        sales.filter(is_training), read_payloads(spark, data_dir), model_dir
    ):
        predictions = fair_price.predict(sales.filter(~is_training), model_dir)
    else:
        predictions = sales.withColumn("predicted_price", lit(0.0)).limit(0)
    return predictions.select("transaction_id", "token_id", "price", "predicted_price")


def flip_model(
    spark: SparkSession, data_dir: str, as_of: datetime = FLIPS_FROM
) -> DataFrame:
    """Predict which purchases from `as_of` onwards are resold within a week, with actual labels.

    Training data ends a week before `as_of` and predictions end a week before the latest sale,
    because a label takes a week to become final.
    """
    trades = read_table(spark, data_dir, "serving_trades")
    purchases = materialize(flips.purchases(trades))
    cutoff = as_utc(as_of)
    training_df = purchases.filter(
        col("sold_at") < cutoff - timedelta(seconds=flips.FLIP_SECONDS)
    )
    observed_seconds = seconds_between("sold_at", trades.agg(F.max("sold_at")).scalar())
    test_df = purchases.filter(
        (col("sold_at") >= cutoff) & (observed_seconds >= flips.FLIP_SECONDS)
    )
    model_dir = work_folder(spark, "flip-model")
    if flips.train(training_df, model_dir):
        predictions = flips.predict(test_df, model_dir)
    else:
        predictions = test_df.withColumn("flip_probability", lit(0.5))
    return predictions.select("transaction_id", "flipped", "flip_probability")


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into five trader segments."""
    return segments.wallet_segments(read_table(spark, data_dir, "serving_trades"))


def market_activity_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each marketplace's daily sales two weeks ahead, alongside the actual counts."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return forecast.market_activity_forecast(*tables, first_day)
