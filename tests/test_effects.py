"""Effects within groups equal a regression with one indicator column per group."""

from __future__ import annotations

import numpy as np
import pytest

from tidecast.operators.effects import within_effects
from tidecast.plans.repair import sales_driver_effects


def test_effects_equal_a_regression_with_indicators(spark):
    rng = np.random.default_rng(4)
    g, a, b = rng.integers(0, 7, 300), rng.normal(size=300), rng.normal(size=300) * 5 + 100
    y = 3 * g + 0.5 * a - 0.02 * b + rng.normal(size=300) * 0.1
    rows = [tuple(map(float, r)) for r in zip(g, a, b, y)]
    df = spark.createDataFrame([*rows, (1.0, None, 2.0, 3.0)], "g double, a double, b double, y double").repartition(4)
    got = {r["driver"]: r for r in within_effects(df, "y", ["a", "b"], ["g"]).collect()}
    x = np.column_stack([a, b, *(g == k for k in np.unique(g))])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    s2 = ((y - x @ beta) ** 2).sum() / (300 - x.shape[1])
    errors = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
    for i, (name, values) in enumerate((("a", a), ("b", b))):
        r = got[name]
        assert (r["effect"], r["std_error"]) == (pytest.approx(beta[i], rel=1e-8), pytest.approx(errors[i], rel=1e-6))
        assert r["t_value"] == pytest.approx(beta[i] / errors[i], rel=1e-6)
        assert r["effect_per_std"] == pytest.approx(beta[i] * values.std(ddof=1), rel=1e-8) and r["n_rows"] == 300
    assert (got["a"]["rank"], got["b"]["rank"]) == (1, 2)
    twice = df.selectExpr("g", "a", "2 * a as b", "y")
    for degenerate in (twice, df.limit(3), df.limit(0)):
        rows = within_effects(degenerate, "y", ["a", "b"], ["g"]).collect()
        assert [(r["driver"], r["effect"], r["rank"]) for r in rows] == [("a", None, 1), ("b", None, 2)]


def test_all_eight_drivers_are_measured(spark, sf001):
    rows = sales_driver_effects(spark, sf001).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows) == list(range(1, 9))
    assert all(np.isfinite(r["t_value"]) and r["std_error"] > 0 for r in rows)
    assert next(r["effect"] for r in rows if r["driver"] == "StockoutSKUShare") < 0
