"""Seasonal ARIMA: the fit to product sums against direct calculation, and the jobs over
many series on series the tests build, including degenerate ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidecast.operators import sarima as M
from tidecast.operators import sarima_orders
from tidecast.operators.features import DRIVERS
from tidecast.operators.sarima_orders import Lags, Order, error_weights, fit_products, forecast_weights, grid
from tidecast.plans import sarima as P
from tidecast.plans.baselines import region_baseline_leaderboard

WEEK = [10.0, 12, 14, 13, 11, 20, 25]


def _ar1(n: int, phi: float, seed: int) -> np.ndarray:
    e = np.random.default_rng(seed).normal(size=n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + e[t]
    return y


def _frame(spark, series: dict[str, np.ndarray]):
    """Rows of the series, by day; a series of several columns gives y, then x0, x1, ..."""
    start, width = dt.date(2020, 1, 6), max(np.ndim(v) for v in series.values())
    names = ["y"] if width == 1 else ["y", "x0", "x1"]
    rows = [
        (k, start + dt.timedelta(days=i), *map(float, np.atleast_1d(v))) for k, values in series.items() for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "k string, Date date, " + ", ".join(f"{c} double" for c in names))


def _fits(df, orders, **options):
    return M.fit_orders(df, ("k",), "Date", "y", orders, **options)


def _lagged(w: np.ndarray, e: np.ndarray, lags: Lags) -> np.ndarray:
    first = max(lags.values + lags.errors)
    return np.column_stack([w[first - j : len(w) - j] for j in lags.values] + [e[first - j : len(e) - j] for j in lags.errors])


def test_weights_give_the_error_of_the_written_out_model():
    rng = np.random.default_rng(1)
    o = Order(2, 0, 2, 1, 0, 1, 7)
    w, e, (a1, a2, m1, m2, A, B) = rng.normal(size=60), rng.normal(size=60), rng.normal(size=6)
    lags = Lags.of([o])
    found = _lagged(w, e, lags) @ error_weights(np.array([[a1, a2, m1, m2, A, B]]), o, lags)[0]
    for i, t in enumerate(range(9, 60)):
        ar = a1 * w[t - 1] + a2 * w[t - 2] + A * (w[t - 7] - a1 * w[t - 8] - a2 * w[t - 9])
        ma = m1 * e[t - 1] + m2 * e[t - 2] + B * (e[t - 7] + m1 * e[t - 8] + m2 * e[t - 9])
        assert found[i] == pytest.approx(w[t] - ar - ma)


def test_orders_without_season_equal_least_squares():
    rng = np.random.default_rng(2)
    w, e = _ar1(300, 0.6, 12), rng.normal(size=300)
    lags = Lags.of(grid())
    z = _lagged(w, e, lags)
    theta, squares, done = fit_products((z.T @ z)[None], Order(2, 0, 1), lags)
    x = z[:, [lags.values.index(1), lags.values.index(2), len(lags.values) + lags.errors.index(1)]]
    beta, left, *_ = np.linalg.lstsq(x, z[:, 0], rcond=None)
    assert done[0] and theta[0] == pytest.approx(beta, abs=1e-4) and squares[0] == pytest.approx(left[0])


def test_only_unfinished_series_take_further_steps(monkeypatch):
    order, rng, sizes = Order(1, 0, 1), np.random.default_rng(2), []
    lags = Lags.of([order])
    e = rng.normal(size=(6, 400))
    y = e.copy()
    for t in range(1, 400):
        y[:, t] = np.linspace(-0.6, 0.9, 6) * y[:, t - 1] + e[:, t] + 0.4 * e[:, t - 1]
    columns = np.stack([y[:, 1:], y[:, :-1], e[:, :-1]], axis=1)
    products = columns @ columns.transpose(0, 2, 1)
    alone = [fit_products(products[i : i + 1], order, lags) for i in range(6)]
    monkeypatch.setattr(sarima_orders, "error_weights", lambda theta, *more: sizes.append(len(theta)) or error_weights(theta, *more))
    theta, squares, done = fit_products(products, order, lags)
    assert done.all() and min(sizes) < 6
    assert np.allclose(theta, np.concatenate([a[0] for a in alone]))
    assert np.allclose(squares, np.concatenate([a[1] for a in alone]))


def test_explosive_terms_are_shrunk_to_the_unit_circle():
    w = 1.1 ** np.arange(60.0)
    lags = Lags.of([Order(1, 0, 0)])
    z = _lagged(w, w, lags)
    assert fit_products((z.T @ z)[None], Order(1, 0, 0), lags)[0][0, 0] == pytest.approx(1.0)


def test_forecast_weights_of_differencing():
    values, errors = forecast_weights(np.zeros(0), Order(0, 1, 0, 0, 1, 0, 7), 10, 2)
    assert values.tolist() == [0, 0, -1, 1, 0, 0, 0, 0, 0, 1] and errors.tolist() == [0, 0]


def test_grid_has_144_orders_in_nested_order():
    g = grid()
    assert len(g) == 144 and g[0] == Order(0, 0, 0, 0, 0, 0, 7) and g[-1] == Order(2, 1, 2, 1, 1, 1, 7)


def test_known_models_are_recovered(spark):
    e = np.random.default_rng(3).normal(size=2014)
    ma = e[8:] + 0.4 * e[7:-1] - 0.5 * e[1:-7] - 0.2 * e[:-8]
    df = _frame(spark, {"ar": _ar1(2000, 0.6, 1), "ma": ma})
    orders = [Order(1, 0, 0), Order(0, 0, 1, 0, 0, 1)]
    fits = {(r["k"], r["candidate"]): r for r in _fits(df, orders, holdout=0).collect()}
    ar, ma = fits["ar", 0], fits["ma", 1]
    assert ar["status"] == ma["status"] == "ok"
    assert ar["params"]["ar.L1"] == pytest.approx(0.6, abs=0.06) and ar["params"]["sigma2"] == pytest.approx(1, abs=0.1)
    assert ma["params"]["ma.L1"] == pytest.approx(0.4, abs=0.08) and ma["params"]["ma.S.L7"] == pytest.approx(-0.5, abs=0.08)
    assert ar["aic"] < fits["ar", 1]["aic"] and ma["aic"] < fits["ma", 0]["aic"]


def test_regressor_effects_are_recovered_and_vanishing_ones_null(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=600), np.arange(600) % 7 == 3])
    df = _frame(spark, {"a": np.column_stack([5.0 * x[:, 0] + _ar1(600, 0.4, 14), x])})
    fits = _fits(df, [Order(1, 0, 0, 0, 1, 1)], holdout=30, exog=("x0", "x1"))
    params = fits.first()["params"]
    assert params["x0"] == pytest.approx(5.0, abs=0.2) and params["x1"] is None
    assert "x1" not in {r["term"] for r in M.top_coefficients(fits, ("k",)).collect()}
    found = M.forecast_holdout(df, fits, ("k",), "Date", "y", 30, ("x0", "x1")).join(df, ["k", "Date"]).toPandas()
    assert len(found) == 30 and np.abs(found.yhat - found.y).mean() < 1.5
    planned = M.forecast_holdout(df, fits, ("k",), "Date", "y", 30, ("x0", "x1"), df.selectExpr("k", "Date", "x0 + 1 as x0", "x1"))
    both = planned.withColumnRenamed("yhat", "more").toPandas().merge(found, on=["k", "Date"])
    assert (both.more - both.yhat).to_numpy() == pytest.approx(params["x0"])


def test_many_series_with_degenerate_ones(spark):
    data = {
        "healthy": _ar1(400, 0.5, 9) + 100,
        "flat": np.full(200, 7.0),
        "short": np.arange(5.0),
        "noisy": np.random.default_rng(8).normal(size=300),
        "exact": np.tile(WEEK, 40),
    }
    orders = [Order(1, 0, 0), Order(0, 1, 1), Order(1, 0, 1, 0, 1, 1, 7)]
    fits = _fits(_frame(spark, data), orders, holdout=30).persist()
    found = {(r["k"], r["candidate"]): r for r in fits.collect()}
    assert len(found) == 5 * len(orders)
    assert found["flat", 0]["status"] == "constant" and found["short", 0]["status"] == "too_short"
    status = {r["k"]: r["status"] for r in M.best_fit(fits, ("k",)).collect()}
    assert status == {"healthy": "ok", "noisy": "ok", "exact": "ok", "flat": "not_fitted", "short": "not_fitted"}
    for r in _fits(_frame(spark, {"healthy": data["healthy"]}), orders, holdout=30).collect():
        assert r["aic"] == pytest.approx(found["healthy", r["candidate"]]["aic"], rel=1e-9)
    fits.unpersist()


def test_search_that_stops_early_is_reported_and_still_forecasts(spark):
    fits = _fits(_frame(spark, {"a": _ar1(300, 0.6, 6)}), [Order(2, 0, 2)], holdout=0, max_iter=1)
    row = fits.select("status", M.forecasts(fits, 5).alias("next")).first()
    assert row["status"] == "not_converged" and np.isfinite(row["next"]).all() and len(row["next"]) == 5


def test_holdout_forecast_and_leaderboard(spark):
    y = np.tile(WEEK, 40) + np.random.default_rng(10).normal(size=280)
    df = _frame(spark, {"a": y})
    fits = _fits(df, [Order(0, 0, 0, 0, 1, 1, 7), Order(0, 0, 0, 0, 1, 0, 7), Order(0, 1, 0)], holdout=28).persist()
    found = M.forecast_holdout(df, fits, ("k",), "Date", "y", 28).orderBy("Date").toPandas()
    by_model = {m: part.yhat.to_numpy() for m, part in found.groupby("model")}
    assert by_model[Order(0, 1, 0).label] == pytest.approx(np.full(28, y[251]))
    assert by_model[Order(0, 0, 0, 0, 1, 0).label] == pytest.approx(np.tile(y[245:252], 4))
    chosen = fits.where("candidate = 0")
    fc = M.forecast_holdout(df, chosen, ("k",), "Date", "y", 28)
    board = {r["model"]: r for r in M.compare_with_seasonal_naive(df, fc, ("k",), "Date", "y", aic=chosen).collect()}
    assert set(board) == {"SARIMA(0, 0, 0, 0, 1, 1, 7)", "seasonal_naive_7"}
    assert board["seasonal_naive_7"]["protocol"] == "rolling_origin"
    assert board["SARIMA(0, 0, 0, 0, 1, 1, 7)"]["mae"] < 3
    fits.unpersist()


def test_future_forecast_keeps_stores_that_no_order_fits(spark):
    long, short = np.tile(WEEK, 30) + np.random.default_rng(11).normal(size=210), np.arange(5.0)
    stores = _frame(spark, {"1": long, "2": short}).selectExpr("bigint(k) StoreID", "Date", "y StoreNetSales")
    rows = P.sarima_future(stores).orderBy("StoreID", "step").collect()
    assert [(r["StoreID"], r["step"]) for r in rows] == [(k, i) for k in (1, 2) for i in range(1, 31)]
    assert {r["status"] for r in rows[:30]} == {"ok"} and {r["status"] for r in rows[30:]} == {"not_fitted"}
    assert rows[0]["Date"] == dt.date(2020, 1, 6) + dt.timedelta(210) and rows[30]["Date"] == dt.date(2020, 1, 11)
    assert [r["Predicted_StoreNetSales"] for r in rows[:7]] == pytest.approx(WEEK, abs=4)
    assert all(r["Predicted_StoreNetSales"] is None and r["model"] is None for r in rows[30:])


def test_regional_plans_are_those_known_at_the_origin(spark):
    first = dt.date(2022, 1, 3)
    origin = first + dt.timedelta(99)
    days = [(1, first + dt.timedelta(i), 0, i % 7, *[float(i)] * 7) for i in range(190)]
    regions = spark.createDataFrame(days, "RegionID bigint, Date date, IsHoliday int, DayOfWeek int, " + ", ".join(f"{d} double" for d in DRIVERS))
    known = dt.datetime.combine(origin, dt.time(23, 59))
    early, target = known - dt.timedelta(days=1), origin + dt.timedelta(1)
    after = known + dt.timedelta(days=1)
    drivers = spark.createDataFrame(
        [(1, target, early, 1.0, 1.0, 1.0, 1.0), (1, target, known, 2.0, 2.0, None, 2.0), (1, target, after, 3.0, 3.0, 3.0, 3.0)],
        "RegionID bigint, TargetDate date, IssuedAt timestamp, MarketingSpendPlan double, TempC double, RainMM double, HumidityPct double",
    )
    promos = spark.createDataFrame(
        [(1, target, known, 0.1, 0.2, 0.3)],
        "RegionID bigint, TargetDate date, IssuedAt timestamp, AvgDiscountPct double, PromoSKUShare double, StockoutSKUShare double",
    )
    rows = {r["Date"]: r for r in P.planned_region_days(regions, drivers, promos).collect()}
    assert len(rows) == 90 and min(rows) == target
    planned, other = rows[target], rows[target + dt.timedelta(1)]
    assert (planned["MarketingSpend"], planned["TempC"], planned["AvgDiscountPct"]) == (2.0, 2.0, 0.1)
    assert planned["RainMM"] == other["RainMM"] == other["TempC"] == 96.0


def test_regional_scores_have_exact_baselines_and_keep_unfitted_regions(spark, sf0001):
    found = {r["RegionID"]: r for r in P.region_sarimax_forecast(spark, sf0001).collect()}
    board = region_baseline_leaderboard(spark, sf0001).where("model = 'seasonal_naive_7'").collect()
    assert set(found) == {r["RegionID"] for r in board}
    for r in board:
        row = found[r["RegionID"]]
        assert row["n_test"] == r["n_test"] and row["baseline_mae"] == pytest.approx(r["mae"])
        assert (row["status"] == "ok") == (row["model_mae"] is not None)
