"""Features, tree models and approximate aggregates: known answers, leakage and
fold laws, planted effects, and error bounds checked against exact values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import features as X
from tidecast.operators import trees as T
from tidecast.operators.quantiles import exact_quantiles
from tidecast.operators.series import SeriesSpec, store_daily_rollup
from tidecast.plans import features as feature_plans
from tidecast.plans import profiles
from tidecast.sources import read_store_daily, read_table

SPEC = SeriesSpec(("StoreID",), "Date", "y")


def panel(spark, stores: int = 5, days: int = 320, seed: int = 0):
    """A made-up store panel with a weekly pattern and a promotion effect."""
    rng = np.random.default_rng(seed)
    start = dt.date(2022, 1, 3)
    rows = []
    for s in range(stores):
        level = 1000 + 200 * s
        for i in range(days):
            d = start + dt.timedelta(days=i)
            promo = float(rng.uniform())
            y = level + 150 * (d.weekday() >= 5) + 800 * promo + rng.normal(scale=30)
            rows.append(
                (s, d, float(y), 0.1 * promo, promo, 0.05, 1000.0, 10 + rng.normal(), 1.0, 60.0, 0, d.weekday(), d.month)
            )
    schema = (
        "StoreID long, Date date, y double, AvgDiscountPct double, PromoSKUShare double, StockoutSKUShare double, "
        "MarketingSpend double, TempC double, RainMM double, HumidityPct double, IsHoliday int, DayOfWeek int, Month int"
    )
    return spark.createDataFrame(rows, schema)


def test_driver_projection_known_answer(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0],)], "h array<double>")
    got = df.select(X.project_mean_of_last(F.col("h"), 3, 7).alias("p")).first()["p"]
    assert got == pytest.approx([4.0, 4.428571, 4.775510], abs=1e-6)


def test_features_do_not_look_ahead(spark):
    rows = panel(spark, stores=2, days=120)
    base = {(r["StoreID"], r["Date"]): r for r in X.feature_table(rows, SPEC).collect()}
    cut = dt.date(2022, 3, 1)
    changed = rows.withColumn("y", F.when(F.col("Date") == cut, F.col("y") + 1e6).otherwise(F.col("y")))
    after = {(r["StoreID"], r["Date"]): r for r in X.feature_table(changed, SPEC).collect()}
    for key, row in base.items():
        if key[1] <= cut:
            assert all(row[c] == after[key][c] for c in X.FEATURES)


def test_expanding_folds_grow_by_the_previous_test_window(spark, sf001):
    folds = feature_plans.chain_expanding_folds(spark, sf001).collect()
    by_fold: dict[int, dict[str, set]] = {}
    for r in folds:
        by_fold.setdefault(r["fold"], {"train": set(), "test": set()})[r["role"]].add(r["Date"])
    assert sorted(by_fold) == [1, 2, 3, 4, 5, 6]
    for f in range(2, 7):
        assert by_fold[f]["train"] == by_fold[f - 1]["train"] | by_fold[f - 1]["test"]
        assert len(by_fold[f]["test"]) == 30


def test_pooled_models_beat_seasonal_naive_on_plantedpanel(spark):
    feats = X.feature_table(panel(spark), SPEC)
    board, models = T.holdout_comparison(
        feats,
        SPEC,
        {T.BOOSTING: T.boosting("y", trees=40), T.FOREST: T.forest("y", trees=30, max_depth=8)},
        test="dates",
        test_size=60,
    )
    rows = board.collect()
    for store in {r["StoreID"] for r in rows}:
        mae = {r["model"]: r["mae"] for r in rows if r["StoreID"] == store}
        assert mae[T.BOOSTING] < mae[T.SEASONAL] and mae[T.FOREST] < mae[T.SEASONAL]
    imp = T.importances(spark, models[T.FOREST]).collect()
    assert len(imp) == 17 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    by_name = {r["feature"]: r["importance"] for r in imp}
    # the discount column is a multiple of the promotion share, so they share credit
    assert by_name["PromoSKUShare"] + by_name["AvgDiscountPct"] > 0.2
    assert [r["rank"] for r in imp] == list(range(1, 18))


def test_walk_forward_windows_and_baseline(spark):
    feats = X.feature_table(panel(spark, stores=2, days=260), SPEC)
    bt = T.walk_forward(feats, SPEC, T.boosting("y", trees=10), by="dates", horizon=30, n_windows=6)
    rows = bt.collect()
    assert {r["window"] for r in rows} == {f"Window_{i}" for i in range(1, 7)}
    avg = T.average_windows(bt, ("StoreID",)).collect()
    assert len(avg) == 2


def test_exact_quantiles_match_numpy_including_hot_values(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=3000)) + [0.0] * 1500  # a value holding a third of the rows
    rows = [(int(i % 3), float(v)) for i, v in enumerate(vals)] + [(9, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, keys=("k",), num_partitions=7).collect()}
    for k in (0, 1, 2):
        xs = np.array([v for i, v in enumerate(vals) if i % 3 == k])
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert got[k][name] == pytest.approx(np.quantile(xs, q), rel=1e-12, abs=1e-12)
        assert got[k]["n"] == len(xs)
    assert 9 not in got


def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark):
    # Enough rows that the range bounds come from a sample, evaluated with exchange
    # reuse off so any second evaluation of the shuffle would cut rows differently.
    rng = np.random.default_rng(11)
    vals = rng.lognormal(3.0, 1.2, size=200_000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(16)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(df, "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}, num_partitions=64).collect()[0]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got["n"] == len(vals)
    for name, q in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
        assert got[name] == pytest.approx(np.quantile(vals, q), rel=1e-12)


def test_approx_quartiles_rank_error_is_bounded(spark, odd):
    approx = {r["StoreID"]: r for r in profiles.approx_store_sales_quartiles(spark, odd).collect()}
    values: dict[int, list[float]] = {}
    for r in read_store_daily(spark, odd).select("StoreID", "StoreNetSales").collect():
        values.setdefault(r[0], [])
        if r[1] is not None:
            values[r[0]].append(r[1])
    for store, xs in values.items():
        xs = np.sort(np.array(xs))
        n = len(xs)
        assert approx[store]["n"] == n
        if n == 0:
            assert approx[store]["p50"] is None
            continue
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = approx[store][name]
            lo, hi = np.searchsorted(xs, v, "left") + 1, np.searchsorted(xs, v, "right")
            assert v in xs and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
