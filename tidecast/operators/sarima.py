"""Seasonal ARIMA (with or without regressors) for every series at once.

Models are fitted from sums of products, in the manner of Hannan and Rissanen, so no series is ever
gathered in one Python call:

1. Every series is differenced in each way that the orders ask for.
2. A long autoregression estimates the errors of each differenced series.
3. Lagged values and lagged errors are multiplied and summed per series. Every order is then solved
   from these sums: one small matrix serves all orders with the same differencing.

Regressors come first: least squares on the differenced columns, repeated after an autoregression has
taken the correlation out of the errors. The orders are fitted to what the regressors leave over.

All orders are scored on the same rows, so their AIC values compare. Rows without a target are left out;
missing regressors count as 0. Every fit carries a ``status``, so one degenerate series cannot fail the
job: 'too_short' (fewer than about ten weeks), 'constant', or 'not_converged' for a search that stopped
early, whose parameters still forecast. Autoregressive terms that would make forecasts explode are
shrunk to the unit circle.

Model comparison keeps the two evaluation protocols apart: the ARIMA forecast is made from one origin
for the whole holdout ('fixed_origin'), while seasonal naive sees actual values inside the holdout
('rolling_origin').
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.metrics import error_metrics
from tidecast.operators.baselines import rank_by_mae
from tidecast.operators.sarima_orders import Lags, Order, difference_poly, fit_products, forecast_weights
from tidecast.session import checkpoint_dir, ship_code

DEFAULT_ORDER = Order(2, 0, 2, 1, 1, 1, 7)
USABLE = ("ok", "not_converged")
MIN_SCORED = 20  # rows that a fit needs beside its parameters

# Order columns: non-seasonal p, d, q, seasonal P, D, Q (as sp, sd, sq, since
# Spark resolves column names case-insensitively) and the period s.
ORDER_COLS = ["p", "d", "q", "sp", "sd", "sq", "s"]

_NUMBERS = T.ArrayType(T.DoubleType())
# What a forecast needs: the last values and errors, and their weights in the next value.
_STATE = T.StructType([T.StructField(c, _NUMBERS) for c in ("values", "value_weights", "errors", "error_weights")])
FIT_FIELDS = [
    T.StructField("candidate", T.IntegerType()),
    T.StructField("model", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ORDER_COLS],
    T.StructField("status", T.StringType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("state", _STATE),
]


# Expressions of hundreds of terms are written as SQL text: built from columns one by one, they take
# the driver longer than the query.


def _product_sums(columns: list[str], used: str) -> Column:
    """Sums over the ``used`` rows of the products of all pairs of columns, row by row of the upper triangle."""
    pairs = [f"{a} * {b}" for i, a in enumerate(columns) for b in columns[i:]]
    return F.expr(f"array({', '.join(f'sum({pair}) FILTER (WHERE {used})' for pair in pairs)})")


def _square(sums, size: int) -> np.ndarray:
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = np.asarray(sums, float)
    return out + np.triu(out, 1).T


@F.pandas_udf(_NUMBERS)
def _regress(sums: pd.Series) -> pd.Series:
    """Least squares of the first column on the others from their product sums. Columns without
    variation get NULL, and so do all of them where no row was summed."""

    def solve(values) -> list:
        size = int(math.sqrt(2 * len(values)))
        if pd.isna(values[0]):
            return [None] * (size - 1)
        products = _square(values, size)
        spread = np.sqrt(np.maximum(np.diag(products), 0.0))
        kept = np.flatnonzero(spread[1:] > 1e-9) + 1
        scale = np.where(spread > 0, spread, 1.0)
        scaled = products / np.outer(scale, scale)
        beta = np.linalg.lstsq(scaled[np.ix_(kept, kept)], scaled[kept, 0], rcond=1e-10)[0]
        out = [None] * (size - 1)
        for column, b in zip(kept, beta):
            out[column - 1] = float(b * spread[0] / spread[column])
        return out

    return sums.map(solve)


def _explained(coefs: str, columns: list[str]) -> str:
    """What the columns explain by ``coefs``; missing coefficients and values add nothing."""
    return "(" + " + ".join(f"coalesce({coefs}[{i}] * {c}, 0D)" for i, c in enumerate(columns)) + ")"


def _lagged(columns: dict[str, tuple[str, int]], by: list[str]) -> list[str]:
    """For each ``name -> (column, lag)``, the column's value that many rows earlier in its series."""
    return [f"lag({c}, {lag}) OVER (PARTITION BY {', '.join(by)} ORDER BY pos) AS {name}" for name, (c, lag) in columns.items()]


def _training_rows(series: DataFrame, keys: tuple[str, ...], time: str, value: str, exog: tuple[str, ...], holdout: int) -> DataFrame:
    """Rows with ``pos``, their place in the series, ``n``, the length of its training part, the
    target ``y`` and the regressors ``x``; written once, since every pass reads them."""
    w, whole = Window.partitionBy(*keys).orderBy(time), Window.partitionBy(*keys)
    rows = series.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).select(
        *keys,
        F.col(time).alias("_time"),
        F.row_number().over(w).alias("pos"),
        F.greatest(F.count(F.lit(1)).over(whole) - holdout, F.lit(0)).alias("n"),
        F.col(value).cast("double").alias("y"),
        F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in exog]).cast("array<double>").alias("x"),
    )
    checkpoint_dir(series.sparkSession)
    return rows.checkpoint()


def _differenced(column: str, d: int, D: int, s: int, by: list[str]) -> str:
    over = f"OVER (PARTITION BY {', '.join(by)} ORDER BY pos)"
    return " + ".join(f"{c} * lag({column}, {lag}) {over}" for lag, c in enumerate(difference_poly(d, D, s)) if c)


def regressor_effects(rows: DataFrame, keys: tuple[str, ...], n_exog: int, order: Order) -> DataFrame:
    """Effects ``beta`` of the regressors of each series, by generalised least squares on columns
    differenced as ``order`` says. NULL for a regressor that vanishes in differencing."""
    by, s = list(keys), order.s
    names = [f"v{i}" for i in range(n_exog + 1)]
    levels = rows.selectExpr(*by, "pos", "n", "y AS v0", *[f"x[{i}] AS v{i + 1}" for i in range(n_exog)])
    changes = levels.selectExpr(*by, "pos", "n", *[f"{_differenced(c, order.d, order.D, s, by)} AS {c}" for c in names])
    first = order.d + s * order.D

    def fitted(table: DataFrame, columns: list[str], start: int, name: str) -> DataFrame:
        sums = table.groupBy(*by).agg(_product_sums(columns, f"pos > {start} AND pos <= n").alias("sums"))
        return sums.select(*by, _regress("sums").alias(name)).checkpoint()

    plain = fitted(changes, names, first, "beta")
    # The errors' dependence on the week before, taken out of the target and of every regressor alike.
    span = s + 1
    errors = changes.join(plain, by).selectExpr(*by, "pos", "n", f"v0 - {_explained('beta', names[1:])} AS u")
    lagged = {f"u{j}": ("u", j) for j in range(span + 1)}
    memory = fitted(errors.selectExpr(*by, "pos", "n", *_lagged(lagged, by)), list(lagged), first + span, "memory")
    lagged = {f"l{j}": ("v", j) for j in range(1, span + 1)}
    packed = changes.selectExpr(*by, "pos", "n", f"array({', '.join(names)}) AS v").selectExpr("*", *_lagged(lagged, by))
    whitened = packed.join(memory, by).selectExpr(
        *by, "pos", "n", *[f"v[{i}] - {_explained('memory', [f'{c}[{i}]' for c in lagged])} AS {name}" for i, name in enumerate(names)]
    )
    return fitted(whitened, names, first + span, "beta")


def _long_lags(s: int) -> list[int]:
    """Lags of the autoregression that estimates the errors: a period and a day, then the days around
    each further period up to the fourth."""
    return [*range(1, s + 2), *[j * s + i for j in (2, 3) for i in (-1, 0, 1)], 4 * s]


def fit_orders(
    series: DataFrame,
    keys: tuple[str, ...],
    time: str,
    value: str,
    orders: list[Order],
    holdout: int = 90,
    exog: tuple[str, ...] = (),
    max_iter: int = 60,
) -> DataFrame:
    """Fit every order to the training part (all but the last ``holdout`` rows) of every series: one
    row per series and order. With regressors, all orders must difference alike. Regressors that vanish
    after differencing have NULL in ``params``."""
    ship_code(series.sparkSession)
    lags, s = Lags.of(orders), orders[0].s
    ways = sorted({(o.d, o.D) for o in orders})
    rows = _training_rows(series, keys, time, value, exog, holdout)
    if exog:
        if len(ways) > 1:
            raise ValueError("orders with regressors must difference alike")
        rows = rows.join(regressor_effects(rows, keys, len(exog), orders[0]), list(keys))
        rows = rows.withColumn("y", F.expr(f"y - {_explained('beta', [f'x[{i}]' for i in range(len(exog))])}"))
    else:
        rows = rows.withColumn("beta", F.array().cast("array<double>"))

    by = [*keys, "d", "sd"]
    kept = ["pos", "n", "y", "beta"]
    changes = rows.selectExpr(*keys, *kept, *[f"{_differenced('y', d, D, s, list(keys))} AS w{d}_{D}" for d, D in ways])
    way = ", ".join(f"struct({d} AS d, {D} AS sd, w{d}_{D} AS w)" for d, D in ways)
    changes = changes.selectExpr(*keys, *kept, f"inline(array({way}))")
    long = _long_lags(s)
    first = max(d + s * D for d, D in ways) + long[-1]
    lagged = {f"w{j}": ("w", j) for j in long}
    changes = changes.selectExpr("*", *_lagged(lagged, by))
    inputs = ["1D", *lagged]
    memory = changes.groupBy(*by).agg(_product_sums(["w", *inputs], f"pos > {first} AND pos <= n").alias("sums"))
    memory = memory.select(*by, _regress("sums").alias("memory")).checkpoint()
    error = f"CASE WHEN pos > {first} THEN w - {_explained('memory', inputs)} END AS e"
    shocks = changes.join(memory, by).selectExpr(*by, *kept, "w", error)

    n_errors = max([0, *lags.errors])
    start = first + n_errors
    n_values = max(d + s * D for d, D in ways) + lags.values[-1]
    products = {f"w{j}": ("w", j) for j in lags.values} | {f"e{j}": ("e", j) for j in lags.errors}
    lagged = shocks.selectExpr(*by, *kept, "e", *_lagged(products, by))
    trained = F.col("pos") <= F.col("n")

    def last(column: str, count: int) -> Column:
        kept = F.when(trained & (F.col("pos") > F.col("n") - count), F.struct("pos", column))
        return F.transform(F.sort_array(F.collect_list(kept)), lambda r: r[column])

    summed = lagged.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("beta").alias("beta"),
        (F.min(F.when(trained, F.col("y"))) == F.max(F.when(trained, F.col("y")))).alias("flat"),
        F.var_pop(F.when(trained, F.col("y"))).alias("variance"),
        _product_sums(list(products), f"pos > {start} AND pos <= n").alias("sums"),
        last("y", n_values).alias("values"),
        last("e", n_errors).alias("errors"),
    )
    key_fields = [f for f in series.schema.fields if f.name in keys]
    numbered = list(enumerate(orders))
    names = list(exog)

    def solve(batches):
        for batch in batches:
            for (d, D), part in batch.groupby(["d", "sd"]):
                wanted = [(i, o) for i, o in numbered if (o.d, o.D) == (d, D)]
                yield _solved(part, keys, wanted, lags, start, names, max_iter, n_values, n_errors)

    schema = T.StructType(key_fields + FIT_FIELDS)
    return summed.mapInPandas(solve, schema)


def _solved(part: pd.DataFrame, keys, wanted, lags: Lags, start: int, exog: list[str], max_iter: int, n_values: int, n_errors: int) -> pd.DataFrame:
    """Fits of the ``wanted`` orders for the series of ``part``, which share one differencing."""
    size = len(lags.values) + len(lags.errors)
    rows = part.to_dict("records")
    for row in rows:
        flat = row["flat"] is not None and bool(row["flat"])
        row["status"] = "constant" if flat else "too_short" if row["n"] - start < MIN_SCORED + size + len(exog) else None
    healthy = [row for row in rows if row["status"] is None]
    products = np.array([_square(row["sums"], size) for row in healthy]).reshape(-1, size, size)
    out = []
    for candidate, o in wanted:
        about = dict(candidate=candidate, model=o.label, start=start, **dict(zip(ORDER_COLS, (o.p, o.d, o.q, o.P, o.D, o.Q, o.s))))
        out += [{k: row[k] for k in keys} | about | dict(status=row["status"], n_obs=0, params=None, state=None) for row in rows if row["status"]]
        for row, theta, squares, done in zip(healthy, *fit_products(products, o, lags, max_iter)):
            n = int(row["n"]) - start
            # A perfect fit would have an infinite likelihood; its error is kept above rounding.
            sigma2 = max(squares / n, 1e-12 * row["variance"])
            aic = n * (math.log(2 * math.pi * sigma2) + 1) + 2 * (o.n_arma + len(exog) + 1)
            params = {name: None if b is None or np.isnan(b) else float(b) for name, b in zip(exog, row["beta"])}
            params |= dict(zip(o.param_names(), map(float, theta))) | {"sigma2": float(sigma2)}
            value_weights, error_weights = forecast_weights(theta, o, n_values, n_errors)
            state = dict(values=row["values"], value_weights=value_weights, errors=row["errors"], error_weights=error_weights)
            fit = dict(status="ok" if done else "not_converged", aic=aic, sigma2=sigma2, n_obs=n, params=params, state=state)
            out.append({k: row[k] for k in keys} | about | fit)
    return pd.DataFrame(out, columns=[*keys, *[f.name for f in FIT_FIELDS]])


def best_fit(fits: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The lowest-AIC successful candidate per series (earliest candidate on ties),
    with the number of candidates tried and fitted. A series that no candidate fits keeps
    its row, with status 'not_fitted' and no model."""
    ok = F.col("status").isin(*USABLE)
    fields = [f.name for f in FIT_FIELDS]
    agg = fits.groupBy(*keys).agg(
        F.min_by(F.struct(*fields), F.when(ok, F.struct("aic", "candidate"))).alias("_b"),
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(ok).alias("n_fitted"),
    )
    best = {c: F.col("_b")[c] for c in fields}
    best["status"] = F.coalesce(best["status"], F.lit("not_fitted"))
    return agg.select(*keys, *[c.alias(name) for name, c in best.items()], "n_candidates", "n_fitted")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def forecasts(fits: DataFrame, steps: int) -> Column:
    """Array of the next ``steps`` values after the training part, regressors left out; NULL without a fit."""
    state = fits["state"]
    n_values, n_errors = F.size(state["value_weights"]), F.size(state["error_weights"])
    errors = F.concat(state["errors"], F.array_repeat(F.lit(0.0), steps))  # future errors are expected to be 0

    def extend(values: Column, step: Column) -> Column:
        known = _dot(F.slice(values, step, n_values), state["value_weights"])
        return F.concat(values, F.array(known + _dot(F.slice(errors, step, n_errors), state["error_weights"])))

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state["values"], extend)
    return F.slice(grown, n_values + 1, steps)


def forecast_holdout(
    series: DataFrame,
    fits: DataFrame,
    keys: tuple[str, ...],
    time: str,
    value: str,
    holdout: int = 90,
    exog: tuple[str, ...] = (),
    future_exog: DataFrame | None = None,
) -> DataFrame:
    """Forecasts of each series' last ``holdout`` rows, all made at the end of its training part:
    ``(keys, time, model, yhat)``. A series whose fit failed has no forecast.
    Regressor values for the holdout come from the series, or from ``future_exog``, which has
    ``keys``, ``time`` and the regressors, when supplied."""
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(time).desc()))
    known = series.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    test = known.withColumn("_back", back).where(F.col("_back") <= holdout)
    test = test.select(*keys, time, "_back", *([] if future_exog is not None else exog))
    if future_exog is not None:
        test = test.join(future_exog.select(*keys, time, *exog), [*keys, time], "left")
    usable = fits.where(F.col("status").isin(*USABLE))
    usable = usable.select(*keys, "model", "params", forecasts(usable, holdout).alias("_next"))
    effect = sum((F.coalesce(F.col("params")[c] * F.col(c), F.lit(0.0)) for c in exog), F.lit(0.0))
    yhat = F.get("_next", F.lit(holdout) - F.col("_back")) + effect
    return test.join(usable, list(keys)).select(*keys, time, "model", yhat.alias("yhat"))


def compare_with_seasonal_naive(
    series: DataFrame, forecasts: DataFrame, keys: tuple[str, ...], time: str, value: str, aic: DataFrame | None = None
) -> DataFrame:
    """Leaderboard of the fixed-origin forecast and seasonal naive (seven rows
    earlier, rolling origin) on the forecast rows, ranked by MAE per series."""
    w = Window.partitionBy(*keys).orderBy(time)
    actual = series.select(*keys, time, F.col(value).cast("double").alias("_y"), F.lag(value, 7).over(w).cast("double").alias("_sn"))
    joined = forecasts.join(actual, [*keys, time]).dropna(subset=["_y", "yhat", "_sn"])
    model_rows = joined.select(*keys, "model", F.lit("fixed_origin").alias("protocol"), "_y", F.col("yhat").alias("_f"))
    naive_rows = joined.select(
        *keys, F.lit("seasonal_naive_7").alias("model"), F.lit("rolling_origin").alias("protocol"), "_y", F.col("_sn").alias("_f")
    )
    scores = model_rows.unionByName(naive_rows).groupBy(*keys, "model", "protocol").agg(*error_metrics("_y", "_f"))
    board = rank_by_mae(scores, keys)
    if aic is not None:
        board = board.join(aic.select(*keys, "model", "aic"), [*keys, "model"], "left")
    else:
        board = board.withColumn("aic", F.lit(None).cast("double"))
    return board.select(*keys, "model", "protocol", "aic", "mae", "rmse", "mape_pct", "rank")


def top_coefficients(fits: DataFrame, keys: tuple[str, ...], k: int = 15) -> DataFrame:
    """Every fitted parameter (regressors, AR and MA terms and the error variance)
    ranked by absolute size per series, sign kept; the ``k`` largest."""
    terms = fits.select(*keys, F.explode("params").alias("term", "estimate")).where("estimate is not null")
    w = Window.partitionBy(*keys).orderBy(F.abs("estimate").desc(), F.col("term"))
    ranked = terms.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


