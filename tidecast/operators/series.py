"""Series model and the row-counting window operators.

A *series* is a long DataFrame ``(keys..., time, value)`` with one row per key and
time. Order lives in ``Window.partitionBy(*keys).orderBy(time)``, so all window
features count **rows**, not calendar days: a lag of 7 is the seventh earlier row
whatever the gaps. With ``keys=()`` the window runs in one partition, which is only
safe after a rollup has reduced the data to one row per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.sources.tables import STORE_DRIVERS


@dataclass(frozen=True)
class SeriesSpec:
    """Names the key columns, the time column and the value column of a series."""

    keys: tuple[str, ...] = ()
    time: str = "Date"
    value: str = "y"

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def whole(self) -> WindowSpec:
        """All rows of the series, unordered (for counts and means per series)."""
        return Window.partitionBy(*self.keys)

    def with_value(self, value: str) -> "SeriesSpec":
        return SeriesSpec(self.keys, self.time, value)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def daily_rollup(
    df: DataFrame,
    keys: tuple[str, ...] = (),
    time: str = "Date",
    sums: dict[str, str] | None = None,
    means: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    mins: dict[str, str] | None = None,
    distinct_counts: dict[str, str] | None = None,
) -> DataFrame:
    """One row per ``(keys, time)``: sums (0 when nothing to add), means, maxes and
    mins of the mapped columns (``{output: input}``). NULLs are skipped, so NaN must
    already be NULL. Spark aggregates partially before the shuffle, so repeated
    rows and hot keys collapse map-side."""
    aggs: list[Column] = []
    for out, src in (sums or {}).items():
        aggs.append(_sum0(src).alias(out))
    for out, src in (means or {}).items():
        aggs.append(F.avg(src).alias(out))
    for out, src in (maxes or {}).items():
        aggs.append(F.max(src).alias(out))
    for out, src in (mins or {}).items():
        aggs.append(F.min(src).alias(out))
    for out, src in (distinct_counts or {}).items():
        aggs.append(F.count_distinct(src).alias(out))
    return df.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(*aggs)


def _driver_means(marketing_name: str) -> dict[str, str]:
    out = {}
    for c in STORE_DRIVERS:
        out[marketing_name if c == "MarketingSpendRegionDay" else c] = c
    return out


def chain_daily_rollup(store_daily: DataFrame) -> DataFrame:
    """Store-days to one chain-level row per day: summed sales and units, unweighted
    driver means, the holiday flag's max and the calendar fields' min."""
    return daily_rollup(
        store_daily,
        sums={"ChainNetSales": "StoreNetSales", "ChainUnits": "StoreUnits"},
        means=_driver_means("MarketingSpend"),
        maxes={"IsHoliday": "IsHoliday"},
        mins={"DayOfWeek": "DayOfWeek", "Month": "Month"},
    ).select(
        "Date",
        F.col("ChainNetSales").cast("double").alias("ChainNetSales"),
        F.col("ChainUnits").cast("bigint").alias("ChainUnits"),
        "AvgDiscountPct",
        "PromoSKUShare",
        "StockoutSKUShare",
        "MarketingSpend",
        "TempC",
        "RainMM",
        "HumidityPct",
        "IsHoliday",
        "DayOfWeek",
        "Month",
    )


def store_daily_rollup(store_daily: DataFrame) -> DataFrame:
    """Repeated and restated store-day rows collapsed to one row per (StoreID, Date)."""
    return daily_rollup(
        store_daily,
        keys=("StoreID",),
        sums={"StoreNetSales": "StoreNetSales", "StoreUnits": "StoreUnits"},
        means=_driver_means("MarketingSpendRegionDay"),
        maxes={"IsHoliday": "IsHoliday"},
        mins={"DayOfWeek": "DayOfWeek", "Month": "Month"},
    ).select(
        "StoreID",
        "Date",
        F.col("StoreNetSales").cast("double").alias("StoreNetSales"),
        F.col("StoreUnits").cast("bigint").alias("StoreUnits"),
        *STORE_DRIVERS,
        "IsHoliday",
        "DayOfWeek",
        "Month",
    )


def attach_region(store_rows: DataFrame, store_master: DataFrame) -> DataFrame:
    """Give each row its store's RegionID; rows of unknown stores drop out.

    The store master has one row per store, a dimension that grows with the number
    of stores, not with days; Spark's size-based join selection (and AQE) broadcasts
    it while it is small and falls back to a shuffle join beyond the threshold."""
    return store_rows.join(store_master.select("StoreID", "RegionID"), "StoreID", "inner")


def region_daily_rollup(store_daily: DataFrame, store_master: DataFrame) -> DataFrame:
    """Store-days to region-by-day series, plus the number of reporting stores."""
    rows = attach_region(store_daily, store_master)
    rolled = daily_rollup(
        rows,
        keys=("RegionID",),
        sums={"RegionNetSales": "StoreNetSales", "RegionUnits": "StoreUnits"},
        means=_driver_means("MarketingSpend"),
        maxes={"IsHoliday": "IsHoliday"},
        distinct_counts={"n_stores": "StoreID"},
    )
    return rolled.select(
        "RegionID",
        "Date",
        F.col("RegionNetSales").cast("double").alias("RegionNetSales"),
        F.col("RegionUnits").cast("bigint").alias("RegionUnits"),
        "AvgDiscountPct",
        "PromoSKUShare",
        "StockoutSKUShare",
        "MarketingSpend",
        "TempC",
        "RainMM",
        "HumidityPct",
        "IsHoliday",
        F.col("n_stores").cast("bigint").alias("n_stores"),
    )


# ---------------------------------------------------------------- window features


def lag_rows(spec: SeriesSpec, k: int, value: str | None = None) -> Column:
    """The value ``k`` rows earlier in the same series."""
    return F.lag(value or spec.value, k).over(spec.window())


def _full_frame(spec: SeriesSpec, agg, start: int, end: int, n: int, value: str | None) -> Column:
    frame = spec.window().rowsBetween(start, end)
    v = F.col(value or spec.value)
    return F.when(F.count(v).over(frame) == n, agg(v).over(frame))


def prior_mean(spec: SeriesSpec, n: int, value: str | None = None) -> Column:
    """Mean of the ``n`` rows before the current one; NULL unless all ``n`` exist."""
    return _full_frame(spec, F.avg, -n, -1, n, value)


def prior_std(spec: SeriesSpec, n: int, value: str | None = None) -> Column:
    """Sample standard deviation of the ``n`` rows before the current one."""
    return _full_frame(spec, F.stddev_samp, -n, -1, n, value)


def moving_average(spec: SeriesSpec, n: int, value: str | None = None) -> Column:
    """Trailing mean of the current row and the ``n - 1`` before it; NULL until full."""
    return _full_frame(spec, F.avg, 1 - n, 0, n, value)


def row_position(spec: SeriesSpec) -> Column:
    """1-based row number within the series."""
    return F.row_number().over(spec.window())


def series_length(spec: SeriesSpec) -> Column:
    return F.count(F.lit(1)).over(spec.whole())


def holdout_split(series: DataFrame, spec: SeriesSpec, test_size: int = 90) -> DataFrame:
    """Adds ``position`` (1-based) and ``split``: the last ``test_size`` rows of
    every series are 'test' (all rows when the series is that short)."""
    n = series_length(spec)
    return series.withColumn("position", row_position(spec).cast("int")).withColumn(
        "split", F.when(F.col("position") > n - test_size, F.lit("test")).otherwise(F.lit("train"))
    )


def differences(series: DataFrame, spec: SeriesSpec, out: str = "diff_1") -> DataFrame:
    """First differences within each series; the first row of each is dropped.
    ``gap_days`` is the number of calendar days between the two rows."""
    w = spec.window()
    prev_v = F.lag(spec.value).over(w)
    prev_t = F.lag(spec.time).over(w)
    return (
        series.select(
            *spec.keys,
            spec.time,
            (F.col(spec.value) - prev_v).alias(out),
            F.datediff(F.col(spec.time), prev_t).cast("int").alias("gap_days"),
            prev_t.isNotNull().alias("_has_prev"),
        )
        .where("_has_prev")
        .drop("_has_prev")
    )
