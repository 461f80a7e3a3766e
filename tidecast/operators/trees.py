"""Tree-ensemble forecasting: one-step-ahead random forest and gradient-boosted
trees on the 17 leakage-safe features, holdout and expanding-window evaluation against seasonal
naive, importances, and recursive multi-step forecasts.

With keys, the ensembles are pooled: one model learns from every series' rows.
Settings:

* forest: 300 trees, every feature considered at each split, bootstrap
  samples, depth a parameter (deep trees on pooled data are costly, so the default
  is 12), 128 bins a feature;
* boosting: 100 trees of depth 3, squared loss and a learning rate of 0.1 on residuals. No
  rows or features are sampled, so there is nothing to seed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.metrics import error_metrics, mae
from tidecast.operators import boosting as B
from tidecast.operators import forest as R
from tidecast.operators.baselines import rank_by_mae
from tidecast.operators.features import FEATURES
from tidecast.operators.series import SeriesSpec
from tidecast.session import checkpoint_dir

FOREST = "RandomForest"
BOOSTING = "GradientBoosting"
SEASONAL = "seasonal_naive_7"


def forest(target: str, trees: int = 300, seed: int = 42, max_depth: int = 12, max_bins: int = 128) -> R.Forest:
    """Random forest with every feature tried at each split."""
    return R.Forest(target, trees, seed, max_depth, max_bins)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting of ``target``, still to be fitted."""

    target: str
    settings: B.Settings


def boosting(target: str, trees: int = 100, depth: int = 3, rate: float = 0.1) -> Boosting:
    return Boosting(target, B.Settings(trees=trees, depth=depth, rate=rate))


def fit(train: DataFrame, estimator: Boosting | R.Forest, features: tuple[str, ...] = FEATURES) -> B.Boosted | R.Grown | None:
    """Fit ``estimator`` on ``features``. Both kinds keep their own small copy of the training rows
    for the passes they make. Without training rows there is no model (None)."""
    checkpoint_dir(train.sparkSession)
    if isinstance(estimator, R.Forest):
        return R.fit(train, estimator, features)
    rows = train.withColumn("part", F.lit(0))
    return B.fit_pooled(rows, estimator.target, features, [estimator.settings])[0]


def predict(model: B.Boosted | R.Grown | None, rows: DataFrame, out: str = "yhat") -> DataFrame:
    return B.predict(rows, {out: model})


def importances(spark: SparkSession, model: R.Grown | None, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Mean impurity decrease per feature, normalised to sum 1, ranked by importance
    (ties by name). Built from the fitted model's per-feature vector."""
    vec = model.importances() if model else np.zeros(len(features))
    rows = [(f, float(v)) for f, v in zip(features, vec)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def with_seasonal_naive(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Adds the target seven rows earlier within the same series of ``rows``."""
    return rows.withColumn(SEASONAL, F.lag(spec.value, 7).over(spec.window()))


def holdout_by_rows(rows: DataFrame, spec: SeriesSpec, test_size: int = 90) -> DataFrame:
    """Adds ``is_test``: the last ``test_size`` rows of each series."""
    pos = F.row_number().over(spec.window())
    n = F.count(F.lit(1)).over(spec.whole())
    return rows.withColumn("is_test", pos > n - test_size)


def last_dates_cut(rows: DataFrame, time: str = "Date", days: int = 90):
    """The earliest of the panel's last ``days`` distinct dates, as a scalar column.
    The distinct dates are a set bounded by the calendar, not by the data."""
    dates = rows.select(time).distinct()
    w = Window.orderBy(F.col(time).desc())
    top = dates.select(time, F.row_number().over(w).alias("_r")).where(F.col("_r") <= days)
    return top.agg(F.min(time)).scalar()


def holdout_by_dates(rows: DataFrame, time: str = "Date", test_days: int = 90) -> DataFrame:
    """Adds ``is_test``: rows on the last ``test_days`` distinct dates of the panel,
    so pooled training never sees a date later than any test date."""
    return rows.withColumn("is_test", F.col(time) >= last_dates_cut(rows, time, test_days))


def score(predictions: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``(keys, model, mae, rmse, mape_pct, rank)`` from rows of ``(keys, model, value, yhat)``."""
    scores = predictions.groupBy(*spec.keys, "model").agg(*error_metrics(spec.value, "yhat"))
    return rank_by_mae(scores, spec.keys).select(*spec.keys, "model", "mae", "rmse", "mape_pct", "rank")


def holdout_predictions(
    features: DataFrame, spec: SeriesSpec, estimators: dict[str, object], test: str = "rows", test_size: int = 90
) -> tuple[DataFrame, dict[str, B.Boosted | R.Grown | None]]:
    """Fit each estimator on the training rows and predict the test rows, one step ahead.

    Returns ``(keys, time, value, model, yhat)`` with seasonal naive as a further model, on
    the test rows where every model has a prediction, and the fitted models. ``test`` is
    'rows' (each series' last rows) or 'dates' (the panel's last distinct dates)."""
    checkpoint_dir(features.sparkSession)
    rows = with_seasonal_naive(features, spec)
    rows = holdout_by_rows(rows, spec, test_size) if test == "rows" else holdout_by_dates(rows, spec.time, test_size)
    rows = rows.checkpoint()
    train = rows.where(~F.col("is_test"))
    with ThreadPoolExecutor(max_workers=max(1, len(estimators))) as pool:
        fitted = dict(zip(estimators, pool.map(lambda e: fit(train, e), estimators.values())))
    scored = rows.where("is_test")
    for name, model in fitted.items():
        scored = predict(model, scored, f"_pred_{name}")
    columns = {name: f"_pred_{name}" for name in fitted} | {SEASONAL: SEASONAL}
    pairs = [x for name, col in columns.items() for x in (F.lit(name), F.col(col))]
    complete = scored.dropna(subset=[spec.value, *columns.values()])
    long = complete.select(*spec.keys, spec.time, spec.value, F.explode(F.create_map(*pairs)).alias("model", "yhat"))
    return long, fitted


def holdout_comparison(
    features: DataFrame, spec: SeriesSpec, estimators: dict[str, object], test: str = "rows", test_size: int = 90
) -> tuple[DataFrame, dict[str, B.Boosted | R.Grown | None]]:
    """The errors of ``holdout_predictions`` per series and model, and the fitted models."""
    predictions, fitted = holdout_predictions(features, spec, estimators, test, test_size)
    return score(predictions, spec), fitted


# ---------------------------------------------------------------- walk-forward


def with_parts(rows: DataFrame, spec: SeriesSpec, by: str = "rows", horizon: int = 30, n_windows: int = 6) -> DataFrame:
    """Adds ``part``, the place of a row in an expanding backtest: window w trains on the rows
    with ``part < w`` and tests those with ``part = w``. The windows end with the last position
    and take ``horizon`` positions each, so later parts have the latest rows.

    With ``by='rows'`` positions count the rows of a series, with ``by='dates'`` the distinct
    dates of the panel (a table as long as the calendar)."""
    if by == "rows":
        back = F.count(F.lit(1)).over(spec.whole()) - F.row_number().over(spec.window())
        rows = rows.withColumn("_back", back)
    else:
        dates = rows.select(spec.time).distinct()
        index = dates.select(spec.time, (F.row_number().over(Window.orderBy(F.col(spec.time).desc())) - 1).alias("_back"))
        rows = rows.join(index, spec.time)
    part = F.greatest(F.lit(n_windows) - F.floor(F.col("_back") / horizon), F.lit(0)).cast("int")
    return rows.withColumn("part", part).drop("_back")


def compare_in_windows(
    features: DataFrame,
    spec: SeriesSpec,
    candidates: dict[str, B.Settings],
    by: str = "rows",
    horizon: int = 30,
    n_windows: int = 6,
    inputs: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """What each candidate predicts in each window of an expanding backtest: the test rows with
    ``part`` (the window), seasonal naive and a column for each candidate.

    All candidates of all windows are trained in the same passes over rows that are binned once.
    A window without training rows gives NULL predictions."""
    checkpoint_dir(features.sparkSession)
    rows = with_parts(with_seasonal_naive(features, spec), spec, by, horizon, n_windows).checkpoint()
    jobs = [(name, w) for name in candidates for w in range(1, n_windows + 1)]
    fitted = B.fit_pooled(rows, spec.value, inputs, [replace(candidates[name], parts=w) for name, w in jobs])
    models: dict[str, dict[int, B.Boosted | None]] = {name: {} for name in candidates}
    for (name, w), model in zip(jobs, fitted, strict=True):
        models[name][w] = model
    return B.predict_parts(rows.where("part > 0"), models)


def walk_forward(
    features: DataFrame, spec: SeriesSpec, estimator: Boosting, by: str = "rows", horizon: int = 30, n_windows: int = 6
) -> DataFrame:
    """Expanding-window backtest: per series and window, the errors of a model refitted for the
    window and of seasonal naive. Windows without training rows are left out."""
    found = compare_in_windows(features, spec, {"_pred": estimator.settings}, by, horizon, n_windows)
    scored = found.dropna(subset=[spec.value, "_pred", SEASONAL])
    metrics = scored.groupBy(*spec.keys, F.concat(F.lit("Window_"), "part").alias("window")).agg(
        *error_metrics(spec.value, "_pred", "model_"), *error_metrics(spec.value, SEASONAL, "baseline_")
    )
    return metrics.select(
        *spec.keys,
        "window",
        "model_mae",
        "baseline_mae",
        F.col("model_mape_pct").alias("model_mape"),
        F.col("baseline_mape_pct").alias("baseline_mape"),
        "model_rmse",
        "baseline_rmse",
    )


def candidate_scores(found: DataFrame, spec: SeriesSpec, candidates: list[str]) -> DataFrame:
    """One row for each candidate of ``compare_in_windows``: the unweighted mean over windows of
    its errors on all series together, and that of seasonal naive: ``(candidate, n_windows, mae,
    rmse, mape_pct, baseline_mae)``."""
    rows = found.dropna(subset=[spec.value, SEASONAL]).unpivot(["part", spec.value, SEASONAL], candidates, "candidate", "yhat")
    windows = rows.where("yhat is not null").groupBy("candidate", "part").agg(
        *error_metrics(spec.value, "yhat"), mae(spec.value, SEASONAL).alias("baseline_mae")
    )
    return windows.groupBy("candidate").agg(
        F.count("*").cast("int").alias("n_windows"), *[F.avg(c).alias(c) for c in ("mae", "rmse", "mape_pct", "baseline_mae")]
    )


def average_windows(backtest: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean of each metric across windows (not a pooled error)."""
    metrics = [c for c in backtest.columns if c not in (*keys, "window")]
    return backtest.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in metrics])
