"""Naive benchmark forecasts and their holdout leaderboard.

Three one-step-ahead benchmarks, all counting rows of the series:

* ``naive``            -- the value one row earlier
* ``seasonal_naive_7`` -- the value seven rows earlier (the weekly yardstick)
* ``rolling_mean_7``   -- the mean of the seven rows before

Forecast columns are computed over the whole series first and the holdout is cut
afterwards, so test-period forecasts may look back into training rows, exactly as a
rolling-origin evaluation does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.metrics import error_metrics
from tidecast.operators.series import SeriesSpec, lag_rows, prior_mean, row_position, series_length

BASELINE_MODELS = ("naive", "seasonal_naive_7", "rolling_mean_7")


def baseline_forecasts(series: DataFrame, spec: SeriesSpec, y_name: str = "y") -> DataFrame:
    """``(keys, time, y, naive, seasonal_naive_7, rolling_mean_7)`` for every row."""
    return series.select(
        *spec.keys,
        spec.time,
        F.col(spec.value).cast("double").alias(y_name),
        lag_rows(spec, 1).cast("double").alias("naive"),
        lag_rows(spec, 7).cast("double").alias("seasonal_naive_7"),
        prior_mean(spec, 7).cast("double").alias("rolling_mean_7"),
    )


def holdout_rows(forecasts: DataFrame, spec: SeriesSpec, test_size: int = 90) -> DataFrame:
    """The last ``test_size`` rows of each series (all rows of a shorter series)."""
    n = series_length(spec)
    return (
        forecasts.withColumn("_pos", row_position(spec))
        .withColumn("_n", n)
        .where(F.col("_pos") > F.col("_n") - test_size)
        .drop("_pos", "_n")
    )


def long_forecasts(rows: DataFrame, keys: tuple[str, ...], models: tuple[str, ...], y: str = "y") -> DataFrame:
    """Model columns to ``(keys, model, y, yhat)`` rows."""
    return rows.unpivot([*keys, y], list(models), "model", "yhat")


def rank_by_mae(scores: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rank`` 1.. within each series by mae ascending, ties by model name."""
    w = Window.partitionBy(*keys).orderBy(F.col("mae").asc_nulls_last(), F.col("model"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def score_models(
    rows: DataFrame,
    keys: tuple[str, ...],
    models: tuple[str, ...],
    y: str = "y",
    with_count: bool = False,
) -> DataFrame:
    """Per series and model over ``rows``: mae, rmse, mape_pct and rank. Rows lacking
    any model's forecast are dropped for every model, so all models are scored on
    the same rows."""
    complete = rows.dropna(subset=[y, *models])
    scores = (
        long_forecasts(complete, keys, models, y)
        .groupBy(*keys, "model")
        .agg(*error_metrics(y, "yhat"), F.count(F.lit(1)).cast("int").alias("n_test"))
    )
    scores = rank_by_mae(scores, keys)
    cols = [*keys, "model", "mae", "rmse", "mape_pct", "rank"] + (["n_test"] if with_count else [])
    return scores.select(*cols)


def baseline_leaderboard(
    series: DataFrame, spec: SeriesSpec, test_size: int = 90, with_count: bool = True
) -> DataFrame:
    """Scores the three benchmarks on the last ``test_size`` rows of every series.
    Series with no complete test row are omitted."""
    fc = baseline_forecasts(series, spec)
    test = holdout_rows(fc, spec.with_value("y"), test_size)
    return score_models(test, spec.keys, BASELINE_MODELS, with_count=with_count)


def chain_leaderboard(spark: SparkSession, series: DataFrame, spec: SeriesSpec, test_size: int = 90) -> DataFrame:
    """Leaderboard of a single unkeyed series that always lists the three models,
    with NULL metrics when no test row is complete."""
    scored = baseline_leaderboard(series, spec, test_size, with_count=False).drop("rank")
    models = spark.createDataFrame([(m,) for m in BASELINE_MODELS], "model string")
    joined = models.join(scored, "model", "left")
    return rank_by_mae(joined, ()).select("model", "mae", "rmse", "mape_pct", "rank")


def best_baseline(leaderboard: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rank-1 model per series with the mae gap to the runner-up."""
    w = Window.partitionBy(*keys).orderBy("rank")
    return (
        leaderboard.withColumn("_next_mae", F.lead("mae").over(w))
        .where(F.col("rank") == 1)
        .select(*keys, "model", "mae", "mape_pct", (F.col("_next_mae") - F.col("mae")).alias("mae_gap"))
    )
