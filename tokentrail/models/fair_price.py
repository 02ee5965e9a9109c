"""Estimate a token's fair price as the current market price level times a learned premium.

The premium is a log price relative to the daily median and has two components: a ridge regression
on the token's traits, rarity, market and action, plus the median residual of the token's own sales.
Neither is bounded, but both are robust to outliers such as manipulated or mistyped prices:
the regression downweights sales with large residuals, and the median ignores a minority of values.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    percentile,
    percentile_approx,
    to_date,
    transform,
    when,
)

from tokentrail.session import materialize, stage
from tokentrail.sources.folders import Folder
from tokentrail.sources.metadata import current_profiles

NUMERIC_FEATURES = ["ranked", "log_rank"]
TERM_BUCKETS = 512
RIDGE_PENALTY = 0.01
LEVEL_DAYS = 10
# A sale with a log-price residual of this size gets half weight in the next IRLS iteration.
ERROR_SCALE = 0.5
IRLS_ITERATIONS = 3
# Zero-residual pseudo-observations added per token to shrink its median residual towards zero.
PRIOR_SALES = 2


def _build_features(sales: DataFrame, tokens: DataFrame) -> DataFrame:
    context_terms = (
        concat(lit(f"{name}:"), col(name)) for name in ("market_id", "action_id")
    )
    is_ranked = coalesce(col("rarity_rank") > 0, lit(False))
    return sales.join(tokens, "token_id", "left").withColumns(
        {
            "terms": concat(array(*context_terms), coalesce("terms", array())),
            "ranked": is_ranked,
            "log_rank": when(is_ranked, log("rarity_rank")).otherwise(0.0),
        }
    )


def _daily_price_levels(sales: DataFrame) -> DataFrame:
    """Return the median log price and the sale count for each calendar day."""
    return sales.groupBy(to_date("sold_at").alias("sale_day")).agg(
        percentile_approx(log("price"), 0.5).alias("level"), count("*").alias("sales")
    )


def _token_profiles(payloads: DataFrame) -> DataFrame:
    terms = transform(
        "traits", lambda trait: concat_ws("=", trait.trait_type, trait.trait_value)
    )
    return current_profiles(payloads).select(
        "token_id", "rarity_rank", terms.alias("terms")
    )


def _fit_robust_regression(training_df: DataFrame) -> LinearRegressionModel:
    """Fit iteratively reweighted least squares with a Cauchy loss, starting from a zero premium."""
    regression = LinearRegression(
        labelCol="premium", weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    )
    weight = 1 / (1 + ((col("premium") - col("prediction")) / ERROR_SCALE) ** 2)
    predictions = training_df.withColumn("prediction", lit(0.0))
    for _ in range(IRLS_ITERATIONS):
        model = regression.fit(
            predictions.select("features", "premium", weight.alias("weight"))
        )
        predictions = model.transform(training_df)
    return model


def _token_residuals(predictions: DataFrame) -> DataFrame:
    """Return each token's median residual as `record`, including the prior pseudo-observations."""
    residuals = predictions.select(
        "token_id", (col("premium") - col("prediction")).alias("error")
    )
    prior_residuals = explode(lit([0.0] * PRIOR_SALES))
    median_bounds = percentile_approx("error", [0.5, 0.5001])
    return (
        residuals.union(
            predictions.select("token_id")
            .distinct()
            .select("token_id", prior_residuals)
        )
        .groupBy("token_id")
        .agg(((median_bounds[0] + median_bounds[1]) / 2).alias("record"))
    )


def train(
    sales: DataFrame, payloads: DataFrame, path: str, level_days: int = LEVEL_DAYS
) -> bool:
    """Fit and save the model, or return False if `sales` is empty. All prices must be positive.

    Premiums are learned from all sales. The current price level is the median over the latest
    `level_days` days with sales: a shorter window reacts faster, and a longer one is more stable.
    """
    daily_levels = materialize(_daily_price_levels(sales))
    recent_levels = daily_levels.orderBy(desc("sale_day")).limit(level_days)
    current_level = recent_levels.agg(percentile("level", 0.5, col("sales"))).first()[0]
    if current_level is None:
        return False

    profiles = stage(_token_profiles(payloads))
    encoders = [
        HashingTF(
            inputCol="terms", outputCol="hashed", numFeatures=TERM_BUCKETS, binary=True
        ),
        VectorAssembler(inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features"),
    ]
    sales_with_level = sales.join(
        broadcast(daily_levels), to_date("sold_at") == col("sale_day")
    )
    encoded_df = PipelineModel(encoders).transform(
        _build_features(sales_with_level, profiles)
    )
    premium = (log("price") - col("level")).alias("premium")
    training_df = materialize(encoded_df.select("token_id", "features", premium))
    regression = _fit_robust_regression(training_df)

    price_expr = f"exp({current_level!r}D + prediction + zeroifnull(record))"
    price_transformer = SQLTransformer(
        statement=f"SELECT *, {price_expr} AS predicted_price FROM __THIS__"
    )
    tokens = _token_residuals(regression.transform(training_df)).join(
        profiles, "token_id", "full"
    )
    with Folder(sales.sparkSession, path).publishing() as staging_dir:
        PipelineModel([*encoders, regression, price_transformer]).save(
            f"{staging_dir}/regression"
        )
        tokens.write.parquet(f"{staging_dir}/tokens")
    return True


def predict(sales: DataFrame, path: str) -> DataFrame:
    """Add `predicted_price` to `sales` using the saved model. Their actual prices are not used."""
    tokens = sales.sparkSession.read.parquet(f"{path}/tokens")
    predictions = PipelineModel.load(f"{path}/regression").transform(
        _build_features(sales, tokens)
    )
    return predictions.select(*sales.columns, "predicted_price")
