"""Predict whether a purchase will be flipped, that is, resold within a week.

A logistic regression combines the token's trading frequency up to the purchase with the flip
rates of its buyer and market in the training period.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from tokentrail.functions.times import DAY_SECONDS, seconds_between
from tokentrail.operators.ownership import with_token_measures
from tokentrail.operators.sequence import preceding_sum, following, position, previous
from tokentrail.session import materialize
from tokentrail.sources.folders import Folder

FLIP_SECONDS = 7 * DAY_SECONDS
# Grouping keys whose training-period flip counts are saved with the model.
FLIP_RATE_KEYS = ("buyer_id", "market_id")
TOKEN_FEATURES = ["is_first", "log_gap", "mean_log_gap", "token_odds"]


def _log_odds(flip_count: Column, purchase_count: Column) -> Column:
    """Return flip log-odds with Laplace smoothing, so an unseen wallet or token has even odds."""
    return log((flip_count + 1) / (purchase_count - flip_count + 1))


def purchases(trades: DataFrame) -> DataFrame:
    """Return every sale with its `flipped` label and point-in-time token features."""
    with_adjacent_times = with_token_measures(
        trades, previous_at=previous("sold_at"), next_at=following("sold_at")
    )
    is_flipped = seconds_between("sold_at", "next_at") <= FLIP_SECONDS
    labelled_df = with_adjacent_times.select(
        "transaction_id",
        "token_id",
        "sold_at",
        *FLIP_RATE_KEYS,
        coalesce(is_flipped, lit(False)).alias("flipped"),
        isnull("previous_at").alias("is_first"),
        zeroifnull(log1p(seconds_between("previous_at", "sold_at"))).alias("log_gap"),
    )
    # No label leakage: the labels of a token's earlier sales are all known by the current sale.
    history = with_token_measures(
        materialize(labelled_df),
        place=position(),
        flips=preceding_sum(col("flipped").cast("int")),
        log_gaps=preceding_sum(col("log_gap")),
    )
    preceding_count = col("place") - 1
    mean_log_gap = zeroifnull(
        try_divide(col("log_gaps") + col("log_gap"), preceding_count)
    )
    return history.select(
        *labelled_df.columns,
        mean_log_gap.alias("mean_log_gap"),
        _log_odds(col("flips"), preceding_count).alias("token_odds"),
    )


def _with_flip_odds(df: DataFrame, model_dir: str, leave_own_out: bool) -> DataFrame:
    for key in FLIP_RATE_KEYS:
        flip_count = zeroifnull("flips")
        purchase_count = zeroifnull("purchases")
        if leave_own_out:
            flip_count = flip_count - col("flipped").cast("int")
            purchase_count = purchase_count - 1
        df = (
            df.join(df.sparkSession.read.parquet(f"{model_dir}/{key}"), key, "left")
            .withColumn(f"{key}_odds", _log_odds(flip_count, purchase_count))
            .drop("flips", "purchases")
        )
    return df


def train(examples: DataFrame, path: str) -> bool:
    """Fit the model to rows from `purchases` and save it. Return False if `examples` is empty."""
    if examples.isEmpty():
        return False
    feature_columns = [*TOKEN_FEATURES, *(f"{key}_odds" for key in FLIP_RATE_KEYS)]
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4, family="binomial"),
    ]
    with Folder(examples.sparkSession, path).publishing() as staging_dir:
        for key in FLIP_RATE_KEYS:
            counts = examples.groupBy(key).agg(
                count_if("flipped").alias("flips"), count("*").alias("purchases")
            )
            counts.write.parquet(f"{staging_dir}/{key}")
        features_df = _with_flip_odds(examples, staging_dir, leave_own_out=True)
        training_df = features_df.select(
            *feature_columns, col("flipped").cast("double").alias("label")
        )
        Pipeline(stages=stages).fit(materialize(training_df)).save(
            f"{staging_dir}/regression"
        )
    return True


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add `flip_probability` to rows from `purchases` using the saved model."""
    model = PipelineModel.load(f"{path}/regression")
    predictions = model.transform(_with_flip_odds(df, path, leave_own_out=False))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(*df.columns, probability.alias("flip_probability"))
