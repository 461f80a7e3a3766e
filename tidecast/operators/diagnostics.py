"""Time-series diagnostics for every series at once: additive decomposition,
autocorrelation, partial autocorrelation and the augmented Dickey-Fuller test.

Positions count rows of a series (gaps in dates are ignored). Everything runs as
Spark window, aggregate and array expressions; for the unit-root regressions Python
only solves a small system per series, whose sums Spark has added up.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import SeriesSpec
from tidecast.session import ship_code

# ------------------------------------------------------------------ decomposition


def decompose(series: DataFrame, spec: SeriesSpec, period: int = 7) -> DataFrame:
    """Additive split of each series into a centred moving-average trend, a
    periodic seasonal pattern and a residual.

    trend(t) is the mean of the ``period`` values centred on t (odd period), NULL at
    both ends; seasonal is the per-phase mean of ``value - trend`` minus the mean of
    those phase means; resid = value - trend - seasonal. Series with fewer than two
    full periods get NULL components. The phase windows are partitioned by the
    series keys plus the phase, which the series partitioning already satisfies, so
    no extra shuffle is needed."""
    half = period // 2
    w = spec.window()
    keys = list(spec.keys)
    v = F.col(spec.value)
    pos = F.row_number().over(w) - 1
    centred = w.rowsBetween(-half, half)
    base = series.select(
        *keys,
        spec.time,
        v.cast("double").alias(spec.value),
        pos.alias("_pos"),
        F.when(F.count(v).over(centred) == period, F.avg(v).over(centred)).alias("_trend"),
        F.count(F.lit(1)).over(spec.whole()).alias("_n"),
    ).withColumn("phase", (F.col("_pos") % period).cast("int"))
    by_phase = Window.partitionBy(*keys, "phase")
    whole = Window.partitionBy(*keys)
    detrended = F.col(spec.value) - F.col("_trend")
    with_m = base.withColumn("_m", F.avg(detrended).over(by_phase)).withColumn(
        "_c", F.count(F.lit(1)).over(by_phase)
    )
    centre = F.sum(F.col("_m") / F.col("_c")).over(whole) / period
    ok = F.col("_n") >= 2 * period
    seasonal = F.when(ok, F.col("_m") - centre)
    trend = F.when(ok, F.col("_trend"))
    return with_m.select(
        *keys,
        spec.time,
        spec.value,
        "phase",
        trend.alias("trend"),
        seasonal.alias("seasonal"),
        (F.col(spec.value) - trend - seasonal).alias("resid"),
    )


# ------------------------------------------------------------ autocorrelation


def acf(series: DataFrame, spec: SeriesSpec, nlags: int = 60) -> DataFrame:
    """Sample autocorrelation at lags 0..min(nlags, n-1) per series with a 95%
    Bartlett band (see ``_acf_rows``)."""
    return _acf_rows(series, spec, nlags).drop("_n")


def _acf_rows(series: DataFrame, spec: SeriesSpec, nlags: int = 60) -> DataFrame:
    """Sample autocorrelation at lags 0..min(nlags, n-1) per series with a 95%
    Bartlett band: r(k) = sum z(t) z(t-k) / sum z(t)^2 with z = y - mean(y).

    One sort per series computes all lagged products as columns, one aggregate sums
    them, and an unpivot turns lags into rows. A constant series gives NULL."""
    w = spec.window()
    keys = list(spec.keys)
    # Rounding in the mean of equal values must not pass for variation.
    flat = F.min(spec.value).over(spec.whole()) == F.max(spec.value).over(spec.whole())
    z = F.when(flat, 0.0).otherwise(F.col(spec.value) - F.avg(spec.value).over(spec.whole()))
    centred = series.select(*keys, spec.time, z.alias("_z"))
    lagged = centred.select(
        *keys, *[(F.col("_z") * F.lag("_z", k).over(w)).alias(f"_p{k}") for k in range(0, nlags + 1)]
    )
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(0, nlags + 1)]
    )
    long = sums.unpivot([*keys, "_n", "_s0"], [f"_s{k}" for k in range(0, nlags + 1)], "_lag", "_s")
    long = long.withColumn("lag", F.regexp_extract("_lag", r"(\d+)$", 1).cast("int")).where(
        F.col("lag") <= F.col("_n") - 1
    )
    r = F.when(F.col("_s0") > 0, F.col("_s") / F.col("_s0"))
    long = long.withColumn("acf", r)
    prior = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(prior), F.lit(0.0))
    half = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(1.96 * F.sqrt((1 + 2 * sq) / F.col("_n")))
    return long.select(
        *keys,
        "lag",
        "acf",
        (F.col("acf") - half).alias("conf_low"),
        (F.col("acf") + half).alias("conf_high"),
        "_n",
    )


def _durbin_levinson(r: Column, nlags: Column) -> Column:
    """PACF values for lags 1..nlags from the array ``r`` = [r(0), r(1), ...] by the
    Durbin-Levinson recursion, as Spark array expressions (1-based element_at)."""

    def at(arr: Column, i: Column) -> Column:
        return F.element_at(arr, i)

    def step(acc: Column, k: Column) -> Column:
        phi = acc["phi"]
        js = F.when(k > 1, F.sequence(F.lit(1), k - 1)).otherwise(F.array().cast("array<int>"))
        num = at(r, k + 1) - F.aggregate(
            F.transform(js, lambda j: at(phi, j) * at(r, k - j + 1)), F.lit(0.0), lambda s, x: s + x
        )
        den = 1 - F.aggregate(F.transform(js, lambda j: at(phi, j) * at(r, j + 1)), F.lit(0.0), lambda s, x: s + x)

        # Lambda bodies share no subexpressions, so the reflection coefficient is
        # bound once through a one-element array instead of being recomputed (two
        # O(k) sums) for every coefficient it updates.
        def update(a: Column) -> Column:
            new_phi = F.concat(F.transform(js, lambda j: at(phi, j) - a * at(phi, k - j)), F.array(a))
            return F.struct(new_phi.alias("phi"), F.concat(acc["out"], F.array(a)).alias("out"))

        return at(F.transform(F.array(F.try_divide(num, den)), update), F.lit(1))

    init = F.struct(F.array().cast("array<double>").alias("phi"), F.array().cast("array<double>").alias("out"))
    return F.aggregate(
        F.when(nlags >= 1, F.sequence(F.lit(1), nlags)).otherwise(F.array().cast("array<int>")), init, step
    )["out"]


def pacf(series: DataFrame, spec: SeriesSpec, nlags: int = 60) -> DataFrame:
    """Partial autocorrelation at lags 0..min(nlags, n//2 - 1) per series: the last
    Yule-Walker coefficient of each order on the sample autocorrelations (no
    small-sample adjustment), band +-1.96/sqrt(n). The recursion runs on each
    series' bounded array of autocorrelations with Spark array functions."""
    keys = list(spec.keys)
    r = _acf_rows(series, spec, nlags)
    packed = r.groupBy(*keys).agg(
        F.first("_n").alias("_n"), F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_r")
    )
    k_max = F.least(F.lit(nlags), (F.col("_n") / 2).cast("int") - 1)
    values = packed.select(
        *keys,
        "_n",
        k_max.alias("_k"),
        F.transform("_r", lambda s: s["acf"]).alias("_rv"),
    )
    constant = F.exists("_rv", lambda x: x.isNull())
    with_p = values.select(
        *keys,
        "_n",
        "_k",
        constant.alias("_const"),
        _durbin_levinson(F.col("_rv"), F.col("_k")).alias("_p"),
    )
    exploded = with_p.select(
        *keys,
        "_n",
        "_const",
        F.posexplode(F.concat(F.array(F.lit(1.0)), "_p")).alias("lag", "_v"),
    )
    band = 1.96 / F.sqrt(F.col("_n"))
    val = F.when(~F.col("_const"), F.col("_v"))
    return exploded.select(
        *keys,
        F.col("lag").cast("int").alias("lag"),
        val.alias("pacf"),
        F.when(F.col("lag") == 0, val).otherwise(val - band).alias("conf_low"),
        F.when(F.col("lag") == 0, val).otherwise(val + band).alias("conf_high"),
    )


# -------------------------------------------------------- Dickey-Fuller test

# MacKinnon (1994) approximate p-value of the constant-only unit-root statistic:
# polynomial coefficients (ascending powers) below and above TAU_STAR, and the
# range outside which the p-value is 0 or 1.
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
TAU_STAR, TAU_MIN, TAU_MAX = -1.61, -18.83, 2.74

# MacKinnon (2010) constant-only response surface: b0 + b1/T + b2/T^2 + b3/T^3.
CRIT_1PCT = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5PCT = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10PCT = (-2.56677, -1.5384, -2.809, 0.0)


def _poly(coefs, x: float) -> float:
    return sum(c * x**i for i, c in enumerate(coefs))


def mackinnon_p(tau: float) -> float:
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coefs = TAU_SMALL_P if tau <= TAU_STAR else TAU_LARGE_P
    return 0.5 * math.erfc(-_poly(coefs, tau) / math.sqrt(2.0))


def mackinnon_crit(nobs: int) -> tuple[float, float, float]:
    t = 1.0 / nobs
    return _poly(CRIT_1PCT, t), _poly(CRIT_5PCT, t), _poly(CRIT_10PCT, t)


# A regressor or residual this small beside its own size counts as zero.
_TINY = 1e-10


def _least_squares(products: np.ndarray, used: list[int]) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Coefficients, residual sum of squares and inverse of the regression of the last variable on
    ``used`` ones, from the sums of their products. None when they depend on each other."""
    scale = np.sqrt(np.maximum(np.diag(products), np.finfo(float).tiny))
    scaled = products / np.outer(scale, scale)
    x, xy = scaled[np.ix_(used, used)], scaled[used, -1]
    if np.linalg.eigvalsh(x)[0] < _TINY:
        return None
    inverse = np.linalg.inv(x)
    beta = inverse @ xy
    left = max(1.0 - float(xy @ beta), 0.0) if products[-1, -1] > 0 else 0.0
    inverse = inverse / np.outer(scale[used], scale[used])
    return beta * scale[-1] / scale[used], (left if left > _TINY else 0.0) * products[-1, -1], inverse


def adf_from_products(n: int, maxlag: int, products: np.ndarray, head: np.ndarray) -> dict | None:
    """Augmented Dickey-Fuller test with a constant and AIC lag selection, for a series of ``n`` values.

    ``products`` sums, over the rows usable at ``maxlag``, the products of the constant, y(t-1), the
    lagged differences dy(t-1) .. dy(t-maxlag) and dy(t). Every lag up to ``maxlag`` is fitted on these
    rows and the lowest AIC wins, the smaller lag on a tie. The chosen lag is refitted on all its rows:
    the ones before come from ``head``, the first ``maxlag + 1`` values. None when a regression is
    singular or lacks degrees of freedom."""
    nobs, best = n - 1 - maxlag, (math.inf, 0)
    for lag in range(maxlag + 1):
        fitted = _least_squares(products, list(range(lag + 2)))
        if fitted is None or nobs <= lag + 2:
            continue
        aic = nobs * math.log(fitted[1] / nobs) + 2 * (lag + 2) if fitted[1] > 0 else -math.inf
        best = min(best, (aic, lag))
    lag = best[1]
    nobs = n - 1 - lag
    used = [*range(lag + 2), len(products) - 1]
    products = products[np.ix_(used, used)].copy()
    steps = np.diff(head)
    for t in range(lag + 1, maxlag + 1):
        row = np.array([1.0, head[t - 1], *(steps[t - 1 - j] for j in range(1, lag + 1)), steps[t - 1]])
        products += np.outer(row, row)
    fitted = _least_squares(products, list(range(lag + 2)))
    if fitted is None or nobs <= lag + 2 or fitted[1] <= 0:
        return None
    beta, ssr, inverse = fitted
    stat = float(beta[1] / math.sqrt(ssr / (nobs - lag - 2) * inverse[1, 1]))
    p = mackinnon_p(stat)
    crit = dict(zip(("crit_1pct", "crit_5pct", "crit_10pct"), mackinnon_crit(nobs)))
    return dict(adf_stat=stat, p_value=p, used_lag=lag, n_obs=nobs, **crit, is_stationary=p <= 0.05)


def lagged_products(n: int, maxlag: int, steps: np.ndarray, levels: np.ndarray, plain: np.ndarray, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The ``products`` of ``adf_from_products`` from few sums over the same rows: of dy(t) dy(t-k) in
    ``steps``, y(t-1) dy(t-k) in ``levels``, and y(t-1), its square and dy(t) in ``plain``.

    The product sum of two lagged differences is that of the pair one day later, but for one row at each
    end; these come from the first and last ``maxlag + 1`` values, ``head`` and ``tail``."""
    size = maxlag + 1
    # Differences by age: the newest before the summed rows, and the newest of all, come first.
    first, last = np.diff(head)[::-1], np.diff(tail)[::-1]
    among, alone = np.zeros((size, size)), np.zeros(size)
    among[0], alone[0] = steps[:size], plain[2]
    for i in range(maxlag):
        rest = size - 1 - i
        among[i + 1, i + 1 :] = among[i, i : size - 1] + first[i] * first[i : i + rest] - last[i] * last[i : i + rest]
        alone[i + 1] = alone[i] + first[i] - last[i]
    among = among + np.triu(among, 1).T
    order = [*range(1, size), 0]
    products = np.zeros((size + 2, size + 2))
    products[0, :2] = n - 1 - maxlag, plain[0]
    products[1, 1] = plain[1]
    products[0, 2:], products[1, 2:] = alone[order], levels[order]
    products[2:, 2:] = among[np.ix_(order, order)]
    return np.triu(products) + np.triu(products, 1).T


_ADF_TYPE = (
    "struct<adf_stat: double, p_value: double, used_lag: int, n_obs: int, crit_1pct: double, "
    "crit_5pct: double, crit_10pct: double, is_stationary: boolean>"
)


def _max_lag(n: Column) -> Column:
    return F.least(F.ceil(12 * F.pow(n / 100, 0.25)), F.floor(n / 2) - 2).cast("int")


def stationarity_report(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """ADF test of the level and of the first difference of every series: two rows
    per series (``transform`` 'level' and 'diff1'). A short, constant or otherwise
    degenerate series gets NULL statistics and status 'not_computable' and never
    fails the job.

    Spark sums the products of lagged columns per series; only these sums and a series' first few
    values reach Python, which solves one small system for each lag. Values are taken relative to the
    mean of their series, which the constant absorbs, so that large levels cost no precision."""
    ship_code(series.sparkSession)
    by = [*spec.keys, "transform"]
    value = F.col(spec.value).cast("double").alias("level")
    previous = F.lag(spec.time).over(spec.window()).isNotNull().alias("follows")
    alone = (F.count(F.lit(1)).over(spec.whole()) == 1).alias("alone")
    change = (value - F.lag(value).over(spec.window())).alias("diff1")
    rows = series.select(*spec.keys, spec.time, value, change, previous, alone)
    rows = rows.unpivot([*spec.keys, spec.time, "follows", "alone"], ["level", "diff1"], "transform", "v")
    # The first row has no difference; it stays where it is the only one, so that no series is lost.
    rows = rows.where(F.col("follows") | (F.col("transform") == "level") | F.col("alone"))
    w, whole = Window.partitionBy(*by).orderBy(spec.time), Window.partitionBy(*by)
    rows = rows.select(
        *by,
        spec.time,
        (F.col("v") - F.avg("v").over(whole)).alias("v"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    longest = series.groupBy(*spec.keys).count().agg(F.max("count")).first()[0] or 0
    lags = max(min(math.ceil(12 * (longest / 100) ** 0.25), longest // 2 - 2), 0)
    step = F.col("v") - F.lag("v").over(w)
    rows = rows.withColumns({"maxlag": _max_lag(F.col("n")), "d0": step, "before": F.lag("v").over(w)})
    rows = rows.withColumns({f"d{j}": F.lag("d0", j).over(w) for j in range(1, lags + 1)})
    usable = F.col("pos") > F.col("maxlag") + 1

    def total(value: Column) -> Column:
        return F.sum(F.when(usable, value))

    def values(kept: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(kept, F.struct("pos", "v"))))

    before, now = F.col("before"), F.col("d0")
    summed = rows.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("maxlag").alias("maxlag"),
        F.count_if(F.col("v").isNull() | F.isnan("v")).alias("missing"),
        F.array(*[total(now * F.col(f"d{j}")) for j in range(lags + 1)]).alias("steps"),
        F.array(*[total(before * F.col(f"d{j}")) for j in range(lags + 1)]).alias("levels"),
        F.array(total(before), total(before * before), total(now)).alias("plain"),
        values(~usable).alias("head"),
        values(F.col("pos") >= F.col("n") - F.col("maxlag")).alias("tail"),
    )

    def solve(*columns: pd.Series) -> pd.DataFrame:
        found = []
        for n, maxlag, missing, *arrays in zip(*columns, strict=True):
            result = None
            if n >= 4 and maxlag >= 0 and not missing:
                arrays = [np.array(a, float) for a in arrays]
                result = adf_from_products(n, maxlag, lagged_products(n, maxlag, *arrays), arrays[-2])
            found.append(result or {})
        names = ["adf_stat", "p_value", "used_lag", "n_obs", "crit_1pct", "crit_5pct", "crit_10pct", "is_stationary"]
        out = pd.DataFrame(found, columns=names)
        return out.astype({"used_lag": "Int32", "n_obs": "Int32", "is_stationary": "boolean"})

    tested = summed.withColumn(
        "t", F.pandas_udf(solve, _ADF_TYPE)("n", "maxlag", "missing", "steps", "levels", "plain", "head.v", "tail.v")
    )
    status = F.when(F.col("t.adf_stat").isNotNull(), "ok").otherwise("not_computable").alias("status")
    return tested.select(*by, "t.*", status)
