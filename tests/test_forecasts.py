"""Recursive forecasts: against a plain loop, from past days, and with planned inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import features as X
from tidecast.operators import recursion as R
from tidecast.operators import trees as T
from tidecast.operators.plans_asof import planned_values
from tidecast.operators.series import store_daily_rollup
from test_models_and_features import SPEC, panel

LAST = dt.date(2022, 1, 3) + dt.timedelta(days=149)


def test_the_expression_equals_a_loop_over_days(spark):
    rows = panel(spark, stores=3, days=150).checkpoint()
    feats = X.feature_table(rows, SPEC)
    model = T.fit(feats, T.boosting("y", trees=15))
    days = X.future_drivers(feats, SPEC, 12).withColumn("IsHoliday", (F.col("step") == 3).cast("int"))
    got = {(r["StoreID"], r["Date"]): r["yhat"] for r in R.recursive_forecast(rows, days, SPEC, model).collect()}
    assert len(got) == 3 * 12
    history = {}
    for r in rows.orderBy("Date").collect():
        history.setdefault(r["StoreID"], []).append(r["y"])
    for r in days.orderBy("step").collect():
        v = history[r["StoreID"]]
        values = {f"lag_{k}": v[-k] for k in X.LAGS}
        values |= {"roll_mean_7": np.mean(v[-7:]), "roll_mean_28": np.mean(v[-28:]), "roll_std_7": np.std(v[-7:], ddof=1)}
        values |= {c: float(r[c]) for c in (*X.DRIVERS, *X.CALENDAR)}
        guess = model.predict(np.array([[values[f]] for f in model.features]))[0]
        assert got[r["StoreID"], r["Date"]] == pytest.approx(guess, rel=1e-9)
        v.append(guess)


def test_first_step_sees_what_the_feature_table_would_say(spark):
    rows = panel(spark, stores=2, days=90)
    last = dt.date(2022, 1, 3) + dt.timedelta(days=89)
    expected = {r["StoreID"]: r for r in X.feature_table(rows, SPEC).where(F.col("Date") == last).collect()}
    tails = X.last_rows(rows.where(F.col("Date") < last), SPEC, 28, ["y"])
    inputs = R.step_features("y", "d")
    for r in tails.select("StoreID", *[F.expr(inputs[c]).alias(c) for c in X.LAG_FEATURES]).collect():
        assert all(r[c] == pytest.approx(expected[r["StoreID"]][c], rel=1e-12) for c in X.LAG_FEATURES)


def test_forecasts_from_past_days_use_nothing_later(spark):
    rows = panel(spark, stores=2, days=150)
    origins = [LAST - dt.timedelta(days=d) for d in (30, 60)]

    def forecasts(df):
        found = R.forecasts_from(X.feature_table(df, SPEC), df, SPEC, T.boosting("y", trees=12), origins)
        return {(r["StoreID"], r["origin"], r["Date"]): r for r in found.collect()}

    changed = rows
    for c in ("y", *X.DRIVERS):
        changed = changed.withColumn(c, F.when(F.col("Date") > min(origins), F.col(c) * 3 + 7).otherwise(F.col(c)))
    base, other = forecasts(rows), forecasts(changed)
    assert len(base) == 2 * 2 * 30 and base.keys() == other.keys()
    sold = {(r["StoreID"], r["Date"]): r["y"] for r in rows.collect()}
    for (store, origin, day), r in base.items():
        assert 0 < (day - origin).days <= 30 and r["actual"] == sold[store, day]
        week = (day - origin).days - 1
        assert r["baseline"] == sold[store, origin - dt.timedelta(days=6 - week % 7)]
        if origin == min(origins):
            assert r["yhat"] == pytest.approx(other[store, origin, day]["yhat"], rel=1e-9)
    assert any(r["yhat"] != pytest.approx(other[k]["yhat"]) for k, r in base.items() if k[1] == max(origins))


def test_error_ranges_are_quantiles_of_all_errors(spark):
    rows = [(1, float(i), 0.0) for i in range(11)] + [(2, 5.0, 4.0)]
    df = spark.createDataFrame(rows, "k long, actual double, yhat double")
    got = {r["k"]: tuple(r)[1:] for r in R.error_ranges(df, ("k",)).collect()}
    assert got == {1: (11, 1.0, 9.0), 2: (1, 1.0, 1.0)}


def test_planned_values_are_those_known_at_the_origin(spark):
    day, origin = dt.date(2024, 1, 5), dt.date(2024, 1, 1)
    plans = spark.createDataFrame(
        [
            (1, day, dt.datetime(2023, 12, 1), 1.0, 1.0),
            (1, day, dt.datetime(2024, 1, 1, 23, 59), 2.0, float("nan")),
            (1, day, dt.datetime(2024, 1, 1, 23, 59), 2.0, float("nan")),
            (1, day, dt.datetime(2024, 1, 2), 3.0, 3.0),
        ],
        "RegionID long, TargetDate date, IssuedAt timestamp, Spend double, TempC double",
    )
    days = spark.createDataFrame([(7, 1, day, origin), (8, 2, day, origin), (9, None, day, origin)], "StoreID long, RegionID long, Date date, origin date")
    got = {r["StoreID"]: (r["MarketingSpend"], r["TempC"]) for r in planned_values(days, plans, {"MarketingSpend": "Spend", "TempC": "TempC"}).collect()}
    assert got == {7: (2.0, None), 8: (None, None), 9: (None, None)}
