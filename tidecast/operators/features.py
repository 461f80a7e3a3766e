"""Leakage-safe features for one-step-ahead models, and the inputs of recursive
forecasts.

Every lag and rolling statistic looks strictly backwards over rows of the same
series (``w.rowsBetween(-n, -1)``), so changing a value on a date changes no
feature on that date or before. Features are computed before incomplete rows are
dropped, and all window expressions over one ``SeriesSpec`` share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import future_steps, weekday0
from tidecast.operators.series import SeriesSpec, lag_rows, prior_mean, prior_std

LAGS = (1, 7, 14, 28)
MEANS = (7, 28)
STDS = (7,)

# Chain-level and per-store drivers in model order (MarketingSpend is the
# regional marketing spend averaged over the series' rows).
DRIVERS = (
    "AvgDiscountPct",
    "PromoSKUShare",
    "StockoutSKUShare",
    "MarketingSpend",
    "TempC",
    "RainMM",
    "HumidityPct",
)
CALENDAR = ("IsHoliday", "DayOfWeek", "Month")
LAG_FEATURES = tuple(
    [f"lag_{k}" for k in LAGS] + [f"roll_mean_{n}" for n in MEANS] + [f"roll_std_{n}" for n in STDS]
)
FEATURES = LAG_FEATURES + DRIVERS + CALENDAR


def lag_features(spec: SeriesSpec) -> list[Column]:
    """``lag_1, lag_7, lag_14, lag_28, roll_mean_7, roll_mean_28, roll_std_7`` as
    doubles, each NULL unless enough earlier rows exist."""
    cols = [lag_rows(spec, k).cast("double").alias(f"lag_{k}") for k in LAGS]
    cols += [prior_mean(spec, n).cast("double").alias(f"roll_mean_{n}") for n in MEANS]
    cols += [prior_std(spec, n).cast("double").alias(f"roll_std_{n}") for n in STDS]
    return cols


def calendar_features(date: str = "Date") -> list[Column]:
    """Weekday (Monday = 0) and month of ``date`` as doubles."""
    return [weekday0(date).cast("double").alias("DayOfWeek"), F.month(date).cast("double").alias("Month")]


def feature_table(series: DataFrame, spec: SeriesSpec, marketing: str = "MarketingSpend") -> DataFrame:
    """The 17 features beside the target: lags and prior rolling statistics, the
    seven drivers, the holiday flag and the weekday and month columns, all doubles.
    Rows with a NULL among the target and the features are dropped afterwards."""
    out = series.select(
        *spec.keys,
        spec.time,
        F.col(spec.value).cast("double").alias(spec.value),
        *lag_features(spec),
        *[F.col(marketing if d == "MarketingSpend" else d).cast("double").alias(d) for d in DRIVERS],
        *[F.col(c).cast("double").alias(c) for c in CALENDAR],
    )
    return out.dropna(subset=[spec.value, *FEATURES])


def expanding_folds(rows: DataFrame, spec: SeriesSpec, horizon: int = 30, n_windows: int = 6) -> DataFrame:
    """``(keys, fold, time, role)``: for i = n_windows..1 (fold = n_windows + 1 - i)
    the first ``n - horizon * i`` rows of a series train and the next ``horizon``
    rows test. Folds without training rows are left out. One pass: each row is
    numbered once and exploded into the folds it belongs to."""
    w = spec.window()
    numbered = rows.select(
        *spec.keys,
        spec.time,
        (F.row_number().over(w) - 1).alias("_pos"),
        F.count(F.lit(1)).over(spec.whole()).alias("_n"),
    )
    folds = numbered.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_windows))))
    split = F.col("_n") - F.lit(horizon) * (F.lit(n_windows + 1) - F.col("fold"))
    role = F.when(F.col("_pos") < split, "train").when(F.col("_pos") < split + horizon, "test")
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull() & (split >= 1))
        .select(*spec.keys, F.col("fold").cast("int").alias("fold"), spec.time, "role")
    )


def weekday_indicators(df: DataFrame, col: str = "DayOfWeek", prefix: str = "DOW") -> tuple[DataFrame, list[str]]:
    """One 0/1 double column per observed level of ``col`` except the lowest
    (``DOW_1`` .. ``DOW_6`` when all weekdays occur); 0 where ``col`` is NULL. The
    level list is a tiny distinct aggregate, at most seven values."""
    levels = sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())
    names = [f"{prefix}_{lv}" for lv in levels[1:]]
    out = df.withColumns(
        {n: F.when(F.col(col) == lv, 1.0).otherwise(0.0) for n, lv in zip(names, levels[1:])}
    )
    return out, names


def regressor_matrix(daily: DataFrame, target: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Target, seven drivers, holiday flag and weekday indicators as doubles with
    every NULL (target included) set to 0: the design matrix of seasonal ARIMA with
    drivers."""
    with_dow, dow = weekday_indicators(daily)
    cols = [target, *DRIVERS, "IsHoliday"]
    return with_dow.select(
        *keys,
        "Date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
        *[F.col(c) for c in dow],
    )


def _array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr)


def project_mean_of_last(history: Column, horizon: int = 30, window: int = 7) -> Column:
    """Array of ``horizon`` projections, each the mean of the last ``window`` values
    of ``history`` extended by the earlier projections. NULL values in ``history``
    are skipped; an empty history projects NULL."""
    hist = F.filter(history, lambda x: x.isNotNull())

    def step(acc: Column, _s: Column) -> Column:
        tail = F.slice(acc, F.greatest(F.size(acc) - (window - 1), F.lit(1)), window)
        return F.concat(acc, F.array(_array_mean(tail)))

    grown = F.aggregate(future_steps(horizon), hist, step)
    return F.when(F.size(hist) == 0, F.array_repeat(F.lit(None).cast("double"), horizon)).otherwise(
        F.slice(grown, F.size(hist) + 1, horizon)
    )


def _field(name: str):
    return lambda r: r[name]


def last_rows(rows: DataFrame, spec: SeriesSpec, n: int, cols: list[str]) -> DataFrame:
    """Per series: ``last_date``, ``n_rows`` and, for each of ``cols``, an array of its
    values over the last ``n`` rows, oldest first. Only ``n`` rows per series reach
    the collect, so the arrays stay bounded however long the series is."""
    w_desc = Window.partitionBy(*spec.keys).orderBy(F.col(spec.time).desc())
    tail = rows.select(
        *spec.keys,
        spec.time,
        *cols,
        F.row_number().over(w_desc).alias("_rn"),
        F.count(F.lit(1)).over(spec.whole()).alias("_n"),
    ).where(F.col("_rn") <= n)
    packed = tail.groupBy(*spec.keys).agg(
        F.max(spec.time).alias("last_date"),
        F.max("_n").cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct(spec.time, *cols))).alias("_rows"),
    )
    return packed.select(
        *spec.keys,
        "last_date",
        "n_rows",
        *[F.transform("_rows", _field(c)).alias(c) for c in cols],
    )


def future_drivers(history: DataFrame, spec: SeriesSpec, horizon: int = 30, window: int = 7) -> DataFrame:
    """``(keys, step, Date, drivers..., IsHoliday, DayOfWeek, Month)``: each driver is
    the mean of its previous ``window`` values with projections included; the
    holiday flag is 0 and the calendar follows the date."""
    tails = last_rows(history, spec, window, list(DRIVERS))
    projected = tails.select(
        *spec.keys,
        "last_date",
        F.inline(
            F.arrays_zip(
                future_steps(horizon).alias("step"),
                *[project_mean_of_last(F.col(d), horizon, window).alias(d) for d in DRIVERS],
            )
        ),
    )
    date = F.date_add("last_date", F.col("step"))
    return projected.select(
        *spec.keys,
        F.col("step").cast("int").alias("step"),
        date.alias(spec.time),
        *DRIVERS,
        F.lit(0).cast("int").alias("IsHoliday"),
        weekday0(date).alias("DayOfWeek"),
        F.month(date).cast("int").alias("Month"),
    )


def tail_state(series: DataFrame, spec: SeriesSpec, n: int = 28) -> DataFrame:
    """Per series: last date, row count, the last ``n`` values oldest first, and the
    mean of the last 7 and 28 values and the sample std of the last 7 (NULL when the
    series is shorter than the window)."""
    tails = last_rows(series, spec, n, [spec.value]).withColumnRenamed(spec.value, "last_values")
    v = F.col("last_values")

    def tail_stat(k: int, stat: str) -> Column:
        part = F.slice(v, F.greatest(F.size(v) - (k - 1), F.lit(1)), k)
        mean = _array_mean(part)
        if stat == "mean":
            value = mean
        else:
            ss = F.aggregate(part, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
            value = F.sqrt(ss / (F.size(part) - 1))
        return F.when(F.size(v) >= k, value)

    return tails.select(
        *spec.keys,
        "last_date",
        "n_rows",
        F.col("last_values").cast("array<double>").alias("last_values"),
        tail_stat(7, "mean").alias("mean_7"),
        tail_stat(28, "mean").alias("mean_28"),
        tail_stat(7, "std").alias("std_7"),
    )
