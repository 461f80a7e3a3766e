"""Exploratory jobs: weekday, month and holiday profiles, store statistics and
rankings, chain moving averages, and the per-store series views (moving averages,
differences, holdout split)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import profiles as P
from tidecast.operators import series as S
from tidecast.operators.quantiles import approx_quantiles, exact_quantiles
from tidecast.operators.series import SeriesSpec
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY, STORE_SERIES
from tidecast.session import checkpoint_dir
from tidecast.sources import read_store_daily, read_table

STORE = SeriesSpec(("StoreID",), "Date", "StoreNetSales")
CHAIN = SeriesSpec((), "Date", "ChainNetSales")


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean store-day net sales per weekday name, Monday first (``day_order``)."""
    return P.weekday_profile(read_store_daily(spark, data_dir))


def monthly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean store-day net sales per calendar month, years pooled."""
    return P.group_means(read_store_daily(spark, data_dir), "Month", {"AvgStoreSales": "StoreNetSales"})


def holiday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean store-day sales and units on holidays against other days."""
    return P.group_means(
        read_store_daily(spark, data_dir),
        "IsHoliday",
        {"AvgStoreSales": "StoreNetSales", "AvgStoreUnits": "StoreUnits"},
    )


def store_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stores with the highest and the five with the lowest mean daily
    sales, with their variability."""
    stats = P.store_stats(read_store_daily(spark, data_dir))
    return P.top_bottom(stats, "AvgStoreSales", "StoreID", 5).select(
        "side", "rank", "StoreID", "AvgStoreSales", "StdStoreSales"
    )


def store_sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: count, mean, spread, extremes and exact quartiles of daily sales."""
    return P.describe_by_key(read_store_daily(spark, data_dir).select("StoreID", "StoreNetSales"))


def approx_store_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store quartiles of daily sales from a fixed-size sketch (rank error at
    most n / 10000), for very many stores at low cost."""
    return approx_quantiles(
        read_store_daily(spark, data_dir), "StoreNetSales", P.QUARTILES, keys=("StoreID",), accuracy=10000
    )


def store_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's weekly pattern: mean sales per weekday and its ratio to the
    store's overall mean."""
    return P.weekday_index(read_store_daily(spark, data_dir))


def region_holiday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday against other-day mean store-day sales and units, per region."""
    rows = S.attach_region(read_store_daily(spark, data_dir), read_table(spark, data_dir, "store_master"))
    return (
        rows.where(F.col("IsHoliday").isNotNull())
        .groupBy("RegionID", "IsHoliday")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg("StoreNetSales").alias("AvgStoreSales"),
            F.avg("StoreUnits").alias("AvgStoreUnits"),
        )
    )


@dataclass
class EdaReport:
    """The exploratory views of the store-day table, each a lazy DataFrame."""

    daily: DataFrame
    weekday: DataFrame
    month: DataFrame
    holiday: DataFrame
    ranking: DataFrame


def store_level_report(spark: SparkSession, data_dir: str) -> EdaReport:
    """Chain daily totals with 7- and 28-row moving averages, and the weekday,
    month, holiday and store-ranking profiles."""
    chain = S.chain_daily_rollup(read_store_daily(spark, data_dir))
    daily = chain.select(
        "Date",
        "ChainNetSales",
        "ChainUnits",
        "AvgDiscountPct",
        "PromoSKUShare",
        "StockoutSKUShare",
        "MarketingSpend",
        "TempC",
        "IsHoliday",
        S.moving_average(CHAIN, 7).alias("Sales_7d_MA"),
        S.moving_average(CHAIN, 28).alias("Sales_28d_MA"),
    )
    return EdaReport(
        daily=daily,
        weekday=weekday_sales_profile(spark, data_dir),
        month=monthly_sales_profile(spark, data_dir),
        holiday=holiday_sales_profile(spark, data_dir),
        ranking=store_sales_ranking(spark, data_dir),
    )


def store_level_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain daily view of the exploratory report (see ``store_level_report``)."""
    return store_level_report(spark, data_dir).daily


def store_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-row moving averages of each store's daily sales."""
    series = S.store_daily_rollup(read_store_daily(spark, data_dir))
    return series.select(
        "StoreID",
        "Date",
        "StoreNetSales",
        S.moving_average(STORE, 7).alias("ma_7"),
        S.moving_average(STORE, 28).alias("ma_28"),
    )


def store_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of each store's daily sales, with the days between rows."""
    return S.differences(S.store_daily_rollup(read_store_daily(spark, data_dir)), STORE)


def store_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 90 rows of each store's series marked 'test', the rest 'train'."""
    series = S.store_daily_rollup(read_store_daily(spark, data_dir)).select("StoreID", "Date", "StoreNetSales")
    return S.holdout_split(series, STORE, 90)


def chain_daily_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of the chain's daily sales, units and discount,
    one row for each. All three are ranked in one distributed sort."""
    names = ["ChainNetSales", "ChainUnits", "AvgDiscountPct"]
    days = S.chain_daily_rollup(read_store_daily(spark, data_dir)).select(*[F.col(c).cast("double").alias(c) for c in names])
    checkpoint_dir(spark)
    long = days.unpivot([], names, "column_name", "value").checkpoint()
    value = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(value).alias("n"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.avg(value).alias("mean"),
        F.try_divide(F.stddev_samp(value), F.when(F.count(value) > 1, 1.0)).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ("column_name",)).drop("n")
    every = spark.createDataFrame([(c,) for c in names], "column_name string")
    found = every.join(stats, "column_name", "left").join(quartiles, "column_name", "left")
    return found.select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_missing")],
        *["mean", "std", "min", "p25", "p50", "p75", "max"],
    )


# ------------------------------------------------------------ reference SQL

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT dayname(Date) AS DayName, isodow(Date)::INTEGER AS day_order, avg(StoreNetSales) AS AvgStoreSales
FROM clean WHERE StoreNetSales IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_PROFILE_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT Month, avg(StoreNetSales) AS AvgStoreSales FROM clean WHERE Month IS NOT NULL GROUP BY Month
"""

HOLIDAY_SALES_PROFILE_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT IsHoliday, avg(StoreNetSales) AS AvgStoreSales, avg(StoreUnits) AS AvgStoreUnits
FROM clean WHERE IsHoliday IS NOT NULL GROUP BY IsHoliday
"""

STORE_SALES_RANKING_SQL = f"""
WITH {CLEAN_STORE_DAILY},
s AS (SELECT StoreID, avg(StoreNetSales) AS a, stddev_samp(StoreNetSales) AS sd
      FROM clean WHERE StoreNetSales IS NOT NULL GROUP BY StoreID),
r AS (SELECT *, row_number() OVER (ORDER BY a DESC, StoreID) AS t,
             row_number() OVER (ORDER BY a ASC, StoreID DESC) AS b FROM s)
SELECT 'top' AS side, t::INTEGER AS rank, StoreID, a AS AvgStoreSales, sd AS StdStoreSales FROM r WHERE t <= 5
UNION ALL
SELECT 'bottom', b::INTEGER, StoreID, a, sd FROM r WHERE b <= 5
"""

STORE_SALES_DESCRIBE_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT StoreID, count(StoreNetSales)::BIGINT AS n, avg(StoreNetSales) AS mean, stddev_samp(StoreNetSales) AS std,
       min(StoreNetSales) AS min, quantile_cont(StoreNetSales, 0.25) AS p25, quantile_cont(StoreNetSales, 0.5) AS p50,
       quantile_cont(StoreNetSales, 0.75) AS p75, max(StoreNetSales) AS max
FROM clean GROUP BY StoreID
"""

STORE_WEEKDAY_PROFILE_SQL = f"""
WITH {CLEAN_STORE_DAILY},
v AS (SELECT * FROM clean WHERE StoreNetSales IS NOT NULL),
m AS (SELECT StoreID, avg(StoreNetSales) AS overall FROM v GROUP BY StoreID)
SELECT v.StoreID, (isodow(v.Date) - 1)::INTEGER AS DayOfWeek, count(*)::BIGINT AS n,
       avg(v.StoreNetSales) AS avg_sales,
       CASE WHEN any_value(m.overall) <> 0 THEN avg(v.StoreNetSales) / any_value(m.overall) END AS index
FROM v JOIN m ON v.StoreID = m.StoreID GROUP BY 1, 2
"""

REGION_HOLIDAY_PROFILE_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT m.RegionID, c.IsHoliday, count(*)::BIGINT AS n, avg(c.StoreNetSales) AS AvgStoreSales,
       avg(c.StoreUnits) AS AvgStoreUnits
FROM clean c JOIN store_master m ON c.StoreID = m.StoreID
WHERE c.IsHoliday IS NOT NULL GROUP BY 1, 2
"""

STORE_LEVEL_EDA_SQL = f"""
WITH {CLEAN_STORE_DAILY},
d AS (
  SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS ChainNetSales,
         coalesce(sum(StoreUnits), 0)::BIGINT AS ChainUnits,
         avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
         avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpend,
         avg(TempC) AS TempC, max(IsHoliday) AS IsHoliday
  FROM clean GROUP BY Date)
SELECT *,
  CASE WHEN count(*) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(ChainNetSales) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS Sales_7d_MA,
  CASE WHEN count(*) OVER (ORDER BY Date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
       THEN avg(ChainNetSales) OVER (ORDER BY Date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS Sales_28d_MA
FROM d
"""

STORE_MOVING_AVERAGES_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES}
SELECT StoreID, Date, y AS StoreNetSales,
  CASE WHEN count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
  CASE WHEN count(*) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
       THEN avg(y) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS ma_28
FROM store_series WINDOW w AS (PARTITION BY StoreID ORDER BY Date)
"""

STORE_DIFFERENCES_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES},
p AS (SELECT StoreID, Date, y - lag(y) OVER w AS diff_1, (Date - lag(Date) OVER w)::INTEGER AS gap_days,
             row_number() OVER w AS pos
      FROM store_series WINDOW w AS (PARTITION BY StoreID ORDER BY Date))
SELECT StoreID, Date, diff_1, gap_days FROM p WHERE pos > 1
"""

STORE_HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES},
p AS (SELECT StoreID, Date, y AS StoreNetSales, row_number() OVER (PARTITION BY StoreID ORDER BY Date) AS position,
             count(*) OVER (PARTITION BY StoreID) AS n FROM store_series)
SELECT StoreID, Date, StoreNetSales, position::INTEGER AS position,
       CASE WHEN position > n - 90 THEN 'test' ELSE 'train' END AS split
FROM p
"""

CHAIN_DAILY_DESCRIBE_SQL = f"""
WITH {CLEAN_STORE_DAILY},
days AS (
  SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS s, coalesce(sum(StoreUnits), 0)::DOUBLE AS u, avg(AvgDiscountPct) AS d
  FROM clean GROUP BY Date),
long AS (
  SELECT 'ChainNetSales' AS column_name, s AS v FROM days
  UNION ALL SELECT 'ChainUnits', u FROM days
  UNION ALL SELECT 'AvgDiscountPct', d FROM days)
SELECT column_name, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""
