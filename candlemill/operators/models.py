"""ML models trained on stored prices. Both training and scoring are distributed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.returns import as_double
from candlemill.operators.indicators import with_indicators
from candlemill.operators.running import IndicatorPeriods
from candlemill.operators.series import (
    CLOSE_SERIES,
    with_return_pct,
    with_stock_columns,
)
from candlemill.operators.skew import salted_join
from candlemill.session import materialize

RISK_FEATURES = ("avg_return", "volatility", "log_volume")
RISK_MIN_RETURNS = 20
# Returns beyond this percentage are more likely stock splits than real price moves.
RISK_RETURN_LIMIT = 25.0

# The first bar with a MACD signal, the direction feature with the longest warm-up.
DIRECTION_FIRST_BAR = 34

VOLATILITY_BARS = 20
# Volatility below this threshold is floating-point noise on a constant series.
VOLATILITY_FLOOR = 1e-6

_KMEANS_SEEDS = range(5)


def cluster_risk_profiles(prices: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster stocks with k-means on standardised mean return, volatility and log volume."""
    clamped_return = _clamp(F.col("return_pct"), RISK_RETURN_LIMIT)
    profiles = materialize(
        with_return_pct(prices)
        .groupBy("stock_id")
        .agg(
            F.count("return_pct").alias("returns"),
            F.avg(clamped_return).alias("avg_return"),
            F.stddev_samp(clamped_return).alias("volatility"),
            F.log1p(F.avg(F.greatest("volume", F.lit(0)))).alias("log_volume"),
        )
        .filter(F.col("returns") >= RISK_MIN_RETURNS)
        .drop("returns"),
        "risk-profiles",
    )
    scaling_aggs = [
        F.struct(F.avg(name), F.when(F.max(name) > F.min(name), F.stddev_pop(name)))
        for name in RISK_FEATURES
    ]
    stock_count, distinct_points, *feature_stats = profiles.agg(
        F.count("*"), F.count_distinct(*RISK_FEATURES), *scaling_aggs
    ).first()
    if distinct_points < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(RISK_FEATURES, feature_stats)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled_features)))
    baseline_cost = stock_count * sum(1 for _, stddev in feature_stats if stddev)
    model = _fit_clusters(points, min(num_clusters, distinct_points), baseline_cost)
    return model.transform(points).drop("features")


def predict_next_direction(prices: DataFrame, split_date: date) -> DataFrame:
    """Predict the probability of a higher next close for each bar on or after ``split_date``.

    A single logistic regression is trained on bars whose label was known before that date.
    Features have no look-ahead, so later bars never change a prediction.
    """
    history_window = CLOSE_SERIES.history(prices)
    bars = with_return_pct(CLOSE_SERIES.only(prices)).withColumns(
        {
            "position": F.row_number().over(history_window),
            "next_date": F.lead("price_date").over(history_window),
            "went_up": F.lead("close_price").over(history_window)
            > F.col("close_price"),
        }
    )
    periods = IndicatorPeriods(sma=(10, 20), macd=(12, 26, 9), rsi=14)
    examples = materialize(
        with_indicators(bars.drop("previous_close"), periods)
        .filter(F.col("position") >= DIRECTION_FIRST_BAR)
        .select("stock_id", "price_date", "next_date", "went_up", *_direction_inputs()),
        "direction-examples",
    )
    feature_cols = examples.columns[4:]

    training_data = examples.filter(F.col("next_date") < F.lit(split_date)).select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    log_odds = F.lit(0.0)
    if not training_data.isEmpty():
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(
            training_data
        )
        # Round for reproducibility: the last digits depend on task completion order.
        weights = [round(float(weight), 8) for weight in model.coefficients]
        terms = [F.col(name) * weight for name, weight in zip(feature_cols, weights)]
        log_odds = sum(terms, F.lit(round(model.intercept, 8)))
    return examples.filter(F.col("price_date") >= F.lit(split_date)).select(
        "stock_id",
        "price_date",
        (1 / (1 + F.exp(-log_odds))).alias("prob_up"),
        "went_up",
    )


def forecast_volatility(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecast each stock's volatility over the next 20 bars from its trailing 20-bar volatility.

    Fits a log-log least-squares regression per sector. Moments are pre-aggregated per stock, so
    the bars are shuffled only once and large sectors remain cheap to process.
    """
    window = CLOSE_SERIES.history(prices)
    rolling_vol = F.stddev_samp("return_pct").over(
        window.rowsBetween(1 - VOLATILITY_BARS, 0)
    )
    current_vol = F.col("now")
    future_vol = F.col("later")
    is_valid_pair = (current_vol > VOLATILITY_FLOOR) & (future_vol > VOLATILITY_FLOOR)
    x = F.when(is_valid_pair, F.ln(current_vol))
    y = F.when(is_valid_pair, F.ln(future_vol))
    moments = (
        with_return_pct(prices)
        .filter(F.col("return_pct").isNotNull())
        .withColumns({"position": F.row_number().over(window), "now": rolling_vol})
        .filter(F.col("position") >= VOLATILITY_BARS)
        .withColumn("later", F.lead(current_vol, VOLATILITY_BARS).over(window))
        .groupBy("stock_id")
        .agg(
            F.max_by(current_vol, "position").alias("recent_volatility"),
            F.count(x).alias("n"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(x).alias("var_x"),
            F.covar_pop(x, y).alias("cov_xy"),
        )
    )
    # Wrap the sector in a struct to make the join key null-safe.
    per_stock = materialize(
        with_stock_columns(moments, stocks, "symbol", "sector"), "volatility-moments"
    )
    per_stock = per_stock.withColumn("peers", F.struct("sector"))

    volatility = F.col("recent_volatility")
    forecast = F.exp(F.col("intercept") + F.col("slope") * F.ln(volatility))
    return salted_join(
        per_stock, _pooled_lines(per_stock), ["peers"], row_id="stock_id"
    ).select(
        "symbol",
        "sector",
        "training_rows",
        "intercept",
        "slope",
        volatility,
        F.when(volatility > VOLATILITY_FLOOR, forecast).alias("forecast"),
    )


def _fit_clusters(points: DataFrame, k: int, baseline_cost: float) -> KMeansModel:
    """Fit k-means, trying another seed only if a cluster is empty or explained variance is low."""
    candidates = []
    for seed in _KMEANS_SEEDS:
        model = KMeans(k=k, seed=seed, maxIter=300, predictionCol="cluster_id").fit(
            points
        )
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        candidates.append((empty_clusters, cost, seed, model))
        if not empty_clusters and cost <= baseline_cost * 2 / 3:
            break
    return min(candidates)[-1]


def _pooled_lines(stock_moments: DataFrame) -> DataFrame:
    """Fit a pooled linear regression for each peer group from per-stock moments."""

    def pooled_mean(value: Column) -> Column:
        return F.try_divide(F.sum(F.col("n") * value), F.sum("n"))

    x, y = F.col("mean_x"), F.col("mean_y")
    variance = pooled_mean(F.col("var_x")) + (
        pooled_mean(x * x) - pooled_mean(x) * pooled_mean(x)
    )
    covariance = pooled_mean(F.col("cov_xy")) + (
        pooled_mean(x * y) - pooled_mean(x) * pooled_mean(y)
    )
    # Variance below this threshold is rounding error on constant values, so the slope is undefined.
    slope = F.when(variance > 1e-13, covariance / variance)
    return stock_moments.groupBy("peers").agg(
        F.sum("n").alias("training_rows"),
        (pooled_mean(y) - slope * pooled_mean(x)).alias("intercept"),
        slope.alias("slope"),
    )


def _direction_inputs() -> list[Column]:
    """Return bounded, scale-invariant feature columns, with nulls filled with 0."""
    close = as_double("close_price")

    def to_pct_of_close(value: Column) -> Column:
        return F.try_divide(value, close) * 100

    features = {
        "last_return": _clamp(F.col("return_pct"), 5.0),
        "last_direction": F.signum("return_pct"),
        "stood_still": (F.col("return_pct") == 0).cast("double"),
        "strength": F.col("rsi") / 50 - 1,
        "momentum": _clamp(to_pct_of_close(F.col("macd_histogram")), 3.0),
        "above_sma_10": _clamp(to_pct_of_close(close - F.col("sma_10")), 10.0),
        "above_sma_20": _clamp(to_pct_of_close(close - F.col("sma_20")), 15.0),
    }
    return [
        F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items()
    ]


def _clamp(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
