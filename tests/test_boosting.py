"""Boosted trees from histograms: against an exhaustive search, and what may not matter."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import boosting as B
from tidecast.operators import features as X
from tidecast.operators import trees as T
from test_models_and_features import SPEC, panel

FEATURES = ("a", "b")


def _rows(n: int = 200, seed: int = 1):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 6, n).astype(float), rng.integers(0, 9, n).astype(float)
    return a, b, 10 * (a > 2) + 4 * (b > 5) * (a > 2) + rng.normal(size=n)


def best_stump(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """The least squared error of any single split, and what it predicts."""
    found = (np.inf, y)
    for values in x:
        for cut in np.unique(values)[:-1]:
            low = values <= cut
            guess = np.where(low, y[low].mean(), y[~low].mean())
            found = min(found, (((y - guess) ** 2).sum(), guess), key=lambda f: f[0])
    return found


def test_a_stump_is_the_best_split():
    a, b, y = _rows()
    x = np.stack([a, b])
    model = B.fit_local(x, y, FEATURES, B.Settings(depth=1, rate=1.0, trees=1))
    assert np.allclose(model.predict(x), best_stump(x, y)[1])
    twice = B.fit_local(x, y, FEATURES, B.Settings(depth=1, rate=1.0, trees=2))
    first = model.predict(x)
    assert np.allclose(twice.predict(x), first + best_stump(x, y - first)[1])


def test_constant_tiny_and_missing_inputs():
    x = np.array([[1.0, 1.0, np.nan], [2.0, 2.0, 2.0]])
    model = B.fit_local(x, np.array([3.0, 3.0, 3.0]), FEATURES, B.Settings(trees=12))
    assert np.allclose(model.predict(x), 3.0)
    one = B.fit_local(x[:, :1], np.array([5.0]), FEATURES, B.Settings(trees=2))
    assert np.allclose(one.predict(np.array([[9.0, np.nan], [0.0, 1.0]])), 5.0)


def test_sums_of_one_sibling_and_features_counted_together_give_every_node():
    rng = np.random.default_rng(3)
    bins = np.stack([rng.integers(0, k, 500) for k in (64, 2, 7, 40)]).astype(np.uint8)
    edges = [np.arange(k - 1.0) for k in (64, 2, 7, 40)]
    groups, left = B.joined_features(edges, B.WIDE), rng.normal(size=(1, 500)).astype(np.float32)
    assert len(groups) == 2
    block = B.Block(B.joined(bins, groups), left, np.array([0, 500]))
    tree = B.Tree(np.array([0, 2, 3]), np.array([20, 3, 9]), np.zeros(4))
    every = [np.ones(4, bool)]

    def summed(level: int, small: np.ndarray) -> np.ndarray:
        return block.sums([B.Settings()], every, groups, B.Pass([[]], [tree], level, [small], False))[0]

    sums = summed(0, np.zeros(0, bool))
    for level, small in ((1, np.array([True, False])), (2, np.array([False, True, True, False]))):
        sums = B.with_siblings(summed(level, small), sums, small)
        node = tree.leaves(bins, level)
        for at, f in np.ndindex(2**level, 4):
            here = node == at
            assert (sums[0, at, f] == np.bincount(bins[f][here], minlength=B.BINS)).all()
            assert np.allclose(sums[1, at, f], np.bincount(bins[f][here], left[0][here], B.BINS))


def test_one_sum_holds_counts_and_residuals(monkeypatch):
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, 64, 9000), rng.integers(0, 50, 9000)]).astype(np.uint8)
    groups = B.joined_features([np.arange(63.0), np.arange(49.0)], B.WIDE)
    left = (rng.normal(size=(1, 9000)) * 10.0 ** rng.integers(-2, 6, 9000)).astype(np.float32)
    block = B.Block(B.joined(bins, groups), left, np.array([0, 9000]))
    added, bincount = [], np.bincount
    monkeypatch.setattr(B.np, "bincount", lambda *args, **more: added.append(1) or bincount(*args, **more))
    job = B.Pass([[]], [B.Tree(np.zeros(1, int), np.zeros(1, int), np.zeros(2))], 0, [np.zeros(0, bool)], False)
    counts, sums = block.sums([B.Settings()], [np.ones(2, bool)], groups, job)[0]
    assert len(groups) == len(added) == 1
    for f in (0, 1):
        assert (counts[0, f] == bincount(bins[f], minlength=B.BINS)).all()
        assert np.allclose(sums[0, f], bincount(bins[f], left[0], B.BINS), atol=1e-3)


@pytest.fixture(scope="module")
def parts(spark):
    a, b, y = _rows(600)
    rows = [(int(i % 3), float(p), float(q), float(v)) for i, (p, q, v) in enumerate(zip(a, b, y))]
    return spark.createDataFrame(rows, "part int, a double, b double, y double").repartition(5)


def test_models_trained_together_equal_models_trained_alone(parts):
    jobs = [B.Settings(1, 3, 0.1, 15), B.Settings(3, 2, 0.5, 12, ("b",)), B.Settings(0)]
    together = B.fit_pooled(parts, "y", FEATURES, jobs)
    assert together[2] is None
    for job, model in zip(jobs[:2], together):
        local = parts.where(F.col("part") < job.parts).toPandas()
        alone = B.fit_local(local[["a", "b"]].to_numpy().T, local["y"].to_numpy(), FEATURES, job)
        x = np.stack(np.meshgrid(np.arange(-1.0, 8), np.arange(-1.0, 11))).reshape(2, -1)
        assert np.allclose(model.predict(x), alone.predict(x))
    assert all(set(t.feature[t.cut < B.BINS - 1]) <= {1} for t in together[1].trees)


def test_later_parts_change_nothing(parts):
    later = parts.withColumn("y", F.when(F.col("part") > 0, F.col("y") * -9).otherwise(F.col("y")))
    later = later.withColumn("a", F.when(F.col("part") > 0, F.col("a") + 100).otherwise(F.col("a")))
    jobs = [B.Settings(1, trees=12), B.Settings(3, trees=12)]
    x = np.stack([np.arange(9.0), np.arange(9.0)])
    first, other = (B.fit_pooled(rows, "y", FEATURES, jobs) for rows in (parts, later))
    assert np.allclose(first[0].predict(x), other[0].predict(x), rtol=1e-12)
    assert not np.allclose(first[1].predict(x), other[1].predict(x))


def test_sql_says_what_the_model_says(spark, parts):
    model = B.fit_pooled(parts, "y", FEATURES, [B.Settings(3, trees=12)])[0]
    rows = spark.createDataFrame([(1.0, 2.0), (5.0, 8.0), (None, 3.0), (float("nan"), 7.0), (-4.0, None)], "a double, b double")
    both = B.predict(rows, {"p": model}).select("p", F.expr(model.sql("array(a, b)")).alias("q")).collect()
    assert len(both) == 5 and all(r["p"] == pytest.approx(r["q"], rel=1e-12) for r in both)
    assert B.predict(rows, {"p": None}).where("p is not null").count() == 0


def test_a_series_model_knows_its_series_only(spark):
    rows = T.holdout_by_dates(X.feature_table(panel(spark, stores=3, days=150), SPEC), test_days=30)
    # A store that only exists in the test period.
    new = rows.where("StoreID = 0 and is_test").withColumn("StoreID", F.lit(9).cast("long"))
    rows = rows.unionByName(new)

    def own(df):
        found = B.predict_by_series(df, ("StoreID",), "Date", "y", X.FEATURES, B.Settings(trees=12), "own")
        return {(r["StoreID"], r["Date"]): r["own"] for r in found.collect()}

    base = own(rows)
    other = own(rows.withColumn("y", F.when(F.col("StoreID") == 1, F.col("y") * 5).otherwise(F.col("y"))).repartition(7))
    assert len(base) == 4 * 30 and base.keys() == other.keys()
    assert all(base[k] == other[k] for k in base if k[0] in (0, 2))
    assert any(base[k] != other[k] for k in base if k[0] == 1)
    assert all(base[k] is None for k in base if k[0] == 9)
