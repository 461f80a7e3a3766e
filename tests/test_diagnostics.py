"""Diagnostics: known answers on small series the tests build, brute-force numpy
checks of PACF, and unit-root behaviour on planted processes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidecast.operators import diagnostics as D
from tidecast.operators.series import SeriesSpec
from tidecast.plans import diagnostics as plans

SPEC = SeriesSpec(("k",), "Date", "y")


def _series(spark, values_by_key: dict[str, list[float]]):
    start = dt.date(2024, 1, 1)  # a Monday
    rows = [(k, start + dt.timedelta(days=i), float(v)) for k, vals in values_by_key.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k string, Date date, y double")


def test_ramp_acf_and_pacf(spark):
    df = _series(spark, {"ramp": list(range(1, 9))})
    a = {r["lag"]: r["acf"] for r in D.acf(df, SPEC, 60).collect()}
    assert sorted(a) == list(range(8))
    assert a[1] == pytest.approx(0.625) and a[2] == pytest.approx(0.273810, abs=1e-6)
    p = {r["lag"]: r["pacf"] for r in D.pacf(df, SPEC, 60).collect()}
    assert sorted(p) == [0, 1, 2, 3]
    assert p[0] == 1.0 and p[1] == pytest.approx(0.625) and p[2] == pytest.approx(-0.191697, abs=1e-6)


def test_constant_and_short_series(spark):
    df = _series(spark, {"flat": [5.0] * 30, "short": [1.0, 2.0, 4.0], "ok": list(np.random.default_rng(5).normal(size=40))})
    a = D.acf(df, SPEC, 60).where("k = 'flat'").collect()
    assert all(r["acf"] is None for r in a)
    p = {(r["k"], r["lag"]): r["pacf"] for r in D.pacf(df, SPEC, 60).collect()}
    assert [lag for (k, lag) in p if k == "short"] == [0]
    assert all(v is None for (k, _), v in p.items() if k == "flat")
    adf = {(r["k"], r["transform"]): r for r in D.stationarity_report(df, SPEC).collect()}
    assert adf[("flat", "level")]["status"] == "not_computable" and adf[("flat", "level")]["adf_stat"] is None
    assert adf[("short", "level")]["status"] == "not_computable"
    assert adf[("ok", "level")]["status"] == "ok"


@pytest.mark.parametrize("value", [1234.56, 0.1])
def test_flat_series_has_no_autocorrelation_despite_rounding(spark, value):
    df = _series(spark, {"flat": [value] * 97})
    assert all(r["acf"] is None for r in D.acf(df, SPEC, 60).collect())
    assert all(r["pacf"] is None for r in D.pacf(df, SPEC, 60).collect())


def _yule_walker_last(r: np.ndarray, k: int) -> float:
    toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
    return float(np.linalg.solve(toeplitz, r[1 : k + 1])[-1])


def test_pacf_equals_yule_walker_solutions(spark, sf001):
    series = plans.store_series(spark, sf001)
    acfs = {}
    for r in D.acf(series, SeriesSpec(("StoreID",), "Date", "StoreNetSales"), 60).collect():
        acfs.setdefault(r["StoreID"], {})[r["lag"]] = r["acf"]
    checked = 0
    for r in D.pacf(series, SeriesSpec(("StoreID",), "Date", "StoreNetSales"), 60).collect():
        if r["lag"] in (1, 5, 17) and r["pacf"] is not None:
            a = acfs[r["StoreID"]]
            rv = np.array([a[i] for i in range(max(a) + 1)])
            assert r["pacf"] == pytest.approx(_yule_walker_last(rv, r["lag"]), rel=1e-6, abs=1e-9)
            checked += 1
    assert checked > 10


def test_decomposition_recovers_planted_trend_and_week(spark):
    t = np.arange(140)
    df = _series(spark, {"a": list(100 + 2 * t + (t % 7 - 3))})
    rows = sorted(D.decompose(df, SPEC, 7).collect(), key=lambda r: r["Date"])
    assert all(r["trend"] is None for r in rows[:3] + rows[-3:])
    for i, r in enumerate(rows[3:-3], start=3):
        assert r["trend"] == pytest.approx(100 + 2 * i)
        assert r["resid"] == pytest.approx(0, abs=1e-9)
    assert [round(r["seasonal"], 9) for r in rows[:7]] == [-3, -2, -1, 0, 1, 2, 3]


def test_adf_separates_ar1_from_random_walk(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=2000)
    ar = np.zeros(2000)
    for i in range(1, 2000):
        ar[i] = 0.6 * ar[i - 1] + e[i]
    walk = np.cumsum(rng.normal(size=2000))
    df = _series(spark, {"ar": list(ar), "walk": list(walk)})
    res = {(r["k"], r["transform"]): r for r in D.stationarity_report(df, SPEC).collect()}
    assert res[("ar", "level")]["is_stationary"] and res[("ar", "level")]["p_value"] < 0.01
    assert not res[("walk", "level")]["is_stationary"]
    assert res[("walk", "diff1")]["is_stationary"]
    assert res[("ar", "level")]["crit_5pct"] == pytest.approx(-2.8627, abs=1e-3)


def _regression(x, lag, nobs):
    """dy(t) on a constant, y(t-1) and ``lag`` differences over the last ``nobs`` rows: the
    t-value of y(t-1) and the AIC."""
    x = x - x.mean()  # the constant absorbs it, and the inverse below stays exact
    dx = np.diff(x)
    cols = [x[-nobs - 1 : -1], *(dx[-nobs - j : len(dx) - j] for j in range(1, lag + 1)), np.ones(nobs)]
    xx, y = np.column_stack(cols), dx[-nobs:]
    beta = np.linalg.lstsq(xx, y, rcond=None)[0]
    ssr = float(((y - xx @ beta) ** 2).sum())
    t = beta[0] / np.sqrt(ssr / (nobs - xx.shape[1]) * np.linalg.inv(xx.T @ xx)[0, 0])
    return t, nobs * np.log(ssr / nobs) + 2 * xx.shape[1]


def test_adf_equals_regressions_on_the_rows_themselves(spark):
    rng = np.random.default_rng(3)
    series = {f"s{n}": 1e6 + np.cumsum(rng.normal(size=n)) * 0.3 + rng.normal(size=n) for n in (12, 40, 300, 301)}
    found = D.stationarity_report(_series(spark, {k: list(v) for k, v in series.items()}), SPEC).collect()
    assert len(found) == 8
    for r in found:
        x = series[r["k"]] if r["transform"] == "level" else np.diff(series[r["k"]])
        most = min(int(np.ceil(12 * (len(x) / 100) ** 0.25)), len(x) // 2 - 2)
        fits = [_regression(x, lag, len(x) - 1 - most)[1] for lag in range(most + 1) if len(x) - 1 - most > lag + 2]
        lag = int(np.argmin(fits))
        assert (r["used_lag"], r["n_obs"]) == (lag, len(x) - 1 - lag)
        assert r["adf_stat"] == pytest.approx(_regression(x, lag, len(x) - 1 - lag)[0], rel=1e-6)
    assert D.mackinnon_p(-4.31) == pytest.approx(4.27e-4, rel=0.01)


def test_keyed_run_equals_single_runs(spark):
    rng = np.random.default_rng(11)
    data = {"a": list(rng.normal(size=120).cumsum()), "b": list(rng.normal(size=90))}
    both = {(r["k"], r["transform"]): r["adf_stat"] for r in D.stationarity_report(_series(spark, data), SPEC).collect()}
    for key, vals in data.items():
        alone = {r["transform"]: r["adf_stat"] for r in D.stationarity_report(_series(spark, {key: vals}), SPEC).collect()}
        for tr, v in alone.items():
            assert both[(key, tr)] == pytest.approx(v, rel=1e-12)


def test_combined_chain_diagnostics_equal_the_single_jobs(spark, odd):
    combined = plans.chain_series_diagnostics(spark, odd).collect()
    by_item = {(r["diagnostic"], r["item"]): r["value"] for r in combined}
    assert len(by_item) == len(combined)
    for r in plans.chain_acf(spark, odd).collect():
        assert by_item[("acf", f"lag_{r['lag']}")] == pytest.approx(r["acf"], rel=1e-9, abs=1e-12)
    for r in plans.chain_pacf(spark, odd).collect():
        got = by_item[("pacf", f"lag_{r['lag']}")]
        assert (got is None and r["pacf"] is None) or got == pytest.approx(r["pacf"], rel=1e-9, abs=1e-12)
    for r in plans.chain_stationarity_report(spark, odd).collect():
        assert by_item[(f"adf_{r['transform']}", "adf_stat")] == pytest.approx(r["adf_stat"], rel=1e-9)
