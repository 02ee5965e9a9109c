"""Wallet segmentation using k-means on purchase count, mean price and flip share."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from tokentrail.functions.times import seconds_between
from tokentrail.models.flips import FLIP_SECONDS
from tokentrail.operators.ownership import with_token_measures
from tokentrail.operators.sequence import following
from tokentrail.session import materialize

NUM_SEGMENTS = 5


def wallet_features(trades: DataFrame) -> DataFrame:
    """Return each buyer's purchase count, mean price and share resold within a week."""
    is_flipped = seconds_between("sold_at", "next_at") <= FLIP_SECONDS
    total_spent = F.sum(greatest("price", lit(0))).cast("double")
    return (
        with_token_measures(trades, next_at=following("sold_at"))
        .groupBy(col("buyer_id").alias("wallet_id"))
        .agg(
            count("*").alias("purchase_count"),
            (total_spent / count("*")).alias("mean_price"),
            (count_if(is_flipped) / count("*")).alias("flip_share"),
        )
    )


def wallet_segments(trades: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return `wallet_features` with each wallet's zero-based cluster id as `segment`."""
    features_df = materialize(wallet_features(trades))
    # Spark's k-means fails unless at least two points differ.
    variation_flags = features_df.agg(
        *(F.max(name) > F.min(name) for name in features_df.columns[1:])
    )
    if not any(variation_flags.first()):
        return features_df.withColumn("segment", lit(0))
    training_df = features_df.withColumns(
        {"log_count": log1p("purchase_count"), "log_price": log1p("mean_price")}
    )
    stages = [
        VectorAssembler(
            inputCols=["log_count", "log_price", "flip_share"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0),
    ]
    model = Pipeline(stages=stages).fit(training_df)
    return model.transform(training_df).select(*features_df.columns, "segment")
