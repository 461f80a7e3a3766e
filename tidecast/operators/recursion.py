"""Forecasts of many days ahead: each predicted day becomes an input of the next.

The whole recursion of a series is one SQL expression. It folds over the coming days; the value
carried along is the array of the series' latest values, and each step appends what the fitted
trees, written out as nested conditions, say about the features at that point. One pass serves
any number of series and days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.metrics import error_metrics
from tidecast.operators import boosting as B
from tidecast.operators.features import DRIVERS, FEATURES, LAGS, MEANS, STDS, future_drivers, last_rows
from tidecast.operators.series import SeriesSpec
from tidecast.operators.trees import Boosting
from tidecast.session import checkpoint_dir


def _mean(values: str) -> str:
    return f"try_divide(aggregate({values}, 0D, (a, y) -> a + y), size({values}))"


def step_features(values: str, day: str) -> dict[str, str]:
    """The model inputs of one day as SQL. ``values`` is an array of the values before it, oldest
    first, and ``day`` a struct of its drivers and calendar fields."""

    def last(n: int) -> str:
        return f"slice({values}, greatest(size({values}) - {n - 1}, 1), {n})"

    found = {f"lag_{k}": f"try_element_at({values}, -{k})" for k in LAGS}
    found |= {f"roll_mean_{n}": _mean(last(n)) for n in MEANS}
    for n in STDS:
        squares = f"aggregate({last(n)}, 0D, (a, y) -> a + (y - m) * (y - m))"
        found[f"roll_std_{n}"] = f"transform(array({_mean(last(n))}), m -> sqrt(try_divide({squares}, size({last(n)}) - 1)))[0]"
    return found | {c: f"double({day}.{c})" for c in FEATURES if c not in found}


def recursive_forecast(
    history: DataFrame, days: DataFrame, spec: SeriesSpec, model: B.Boosted, out: str = "yhat"
) -> DataFrame:
    """``(keys, time, out)`` for every row of ``days``.

    ``days`` holds the coming days of each series: ``step`` from 1, the date, the drivers and the
    calendar fields. Lags and rolling statistics continue ``history``, rows of ``(keys, time,
    value)`` that end before the first of these days."""
    latest = last_rows(history, spec, max(LAGS), [spec.value]).select(*spec.keys, F.col(spec.value).cast("array<double>").alias("_values"))
    fields = [c for c in FEATURES if c in days.columns]
    ahead = days.groupBy(*spec.keys).agg(F.sort_array(F.collect_list(F.struct("step", spec.time, *fields))).alias("_days"))
    # The two tables have a row for each series; without keys, one row.
    rows = ahead.join(latest, list(spec.keys)) if spec.keys else ahead.crossJoin(latest)
    inputs = step_features("v", "d")
    guess = f"transform(array(array({', '.join(inputs[f] for f in model.features)})), x -> {model.sql('x')})[0]"
    grown = F.expr(f"slice(aggregate(_days, _values, (v, d) -> concat(v, array({guess}))), -size(_days), size(_days))")
    found = rows.select(*spec.keys, F.inline(F.arrays_zip(F.col(f"_days.{spec.time}").alias(spec.time), grown.alias(out))))
    return found.select(*spec.keys, spec.time, out)


def upto_last_feature(history: DataFrame, features: DataFrame, spec: SeriesSpec) -> DataFrame:
    """The rows of ``history`` up to the last feature row of their series; series without feature
    rows drop out."""
    last = features.groupBy(*spec.keys).agg(F.max(spec.time).alias("_last"))
    joined = history.join(last, list(spec.keys)) if spec.keys else history.crossJoin(last)
    return joined.where(F.col(spec.time) <= F.col("_last")).select(*spec.keys, spec.time, spec.value)


def repeated_week(history: DataFrame, spec: SeriesSpec, horizon: int = 30, out: str = "yhat") -> DataFrame:
    """Seasonal naive without new data: the last seven values of ``history``, repeated for
    ``horizon`` days. A series with fewer values gives no forecast."""
    tails = last_rows(history, spec, 7, [spec.value]).where("n_rows >= 7")
    days = tails.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    return days.select(
        *spec.keys,
        F.date_add("last_date", F.col("_step")).alias(spec.time),
        F.get(spec.value, (F.col("_step") - 1) % 7).alias(out),
    )


def forecasts_from(
    features: DataFrame, history: DataFrame, spec: SeriesSpec, estimator: Boosting, origins: list[dt.date], horizon: int = 30
) -> DataFrame:
    """Recursive forecasts from several past days: ``(keys, origin, time, actual, yhat, baseline)``.

    From each origin, the model, the lags and the projected drivers know the rows up to that day
    only. A series starts at its own last feature row. Kept are days after the origin on which the
    series has a row in ``history``. ``baseline`` repeats the last known week. The models of all
    origins are trained in the same passes. An origin before all rows gives nothing."""
    checkpoint_dir(features.sparkSession)
    origins = sorted(origins)
    day = F.col(spec.time)
    # How many origins lie before a row; the first origin's model learns from part 0.
    part = sum((F.when(day > F.lit(o), 1).otherwise(0) for o in origins), F.lit(0))
    features = features.withColumn("part", part).checkpoint()
    history = history.select(*spec.keys, spec.time, F.col(spec.value).cast("double").alias(spec.value)).checkpoint()
    settings = [replace(estimator.settings, parts=i + 1) for i in range(len(origins))]
    found = None
    for origin, model in zip(origins, B.fit_pooled(features, estimator.target, FEATURES, settings), strict=True):
        if model is None:
            continue
        known = features.where(day <= F.lit(origin))
        past = upto_last_feature(history.where(day <= F.lit(origin)), known, spec)
        ahead = recursive_forecast(past, future_drivers(known, spec, horizon), spec, model)
        ahead = ahead.join(repeated_week(past, spec, horizon, "baseline"), [*spec.keys, spec.time], "left")
        ahead = ahead.where(day > F.lit(origin)).withColumn("origin", F.lit(origin))
        found = ahead if found is None else found.unionByName(ahead)
    if found is None:
        found = history.where("false").select(*spec.keys, spec.time, *[F.lit(0.0).alias(c) for c in ("yhat", "baseline")])
        found = found.withColumn("origin", F.lit(None).cast("date"))
    actual = history.withColumnRenamed(spec.value, "actual")
    return found.join(actual, [*spec.keys, spec.time]).select(*spec.keys, "origin", spec.time, "actual", "yhat", "baseline")


def backtest_scores(forecasts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Errors of ``forecasts_from`` for each series: ``n_test``, then model and baseline side by side."""
    scores = forecasts.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_test"),
        *error_metrics("actual", "yhat", "model_"),
        *error_metrics("actual", "baseline", "baseline_"),
    )
    names = [(f"{who}_{c}", f"{who}_{c.removesuffix('_pct')}") for c in ("mae", "rmse", "mape_pct") for who in ("model", "baseline")]
    return scores.select(*keys, "n_test", *[F.col(a).alias(b) for a, b in names])


def error_ranges(forecasts: DataFrame, keys: tuple[str, ...], low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Per series the number of past errors (actual minus forecast) and two of their quantiles,
    interpolated. A series has at most as many errors as origins times days."""
    error = F.col("actual") - F.col("yhat")
    return forecasts.groupBy(*keys).agg(
        F.count(error).cast("int").alias("n_errors"),
        F.percentile(error, low).alias("error_low"),
        F.percentile(error, high).alias("error_high"),
    )
