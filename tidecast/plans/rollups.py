"""Rollup jobs: the store-day fact summed to the chain, store or region level.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import series as S
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY
from tidecast.sources import read_store_daily, read_table


def chain_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One company-wide row per trading day: the series the chain-level models use."""
    return S.chain_daily_rollup(read_store_daily(spark, data_dir))


def store_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store and day, repeats and restatements aggregated: the series
    every per-store job works on."""
    return S.store_daily_rollup(read_store_daily(spark, data_dir))


def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-by-day series through the store master, for regional forecasting."""
    return S.region_daily_rollup(read_store_daily(spark, data_dir), read_table(spark, data_dir, "store_master"))


# ------------------------------------------------------------ reference SQL

CHAIN_DAILY_ROLLUP_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS ChainNetSales,
       coalesce(sum(StoreUnits), 0)::BIGINT AS ChainUnits,
       avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
       avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpend,
       avg(TempC) AS TempC, avg(RainMM) AS RainMM, avg(HumidityPct) AS HumidityPct,
       max(IsHoliday) AS IsHoliday, min(DayOfWeek) AS DayOfWeek, min(Month) AS Month
FROM clean GROUP BY Date
"""

STORE_DAILY_ROLLUP_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT StoreID, Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS StoreNetSales,
       coalesce(sum(StoreUnits), 0)::BIGINT AS StoreUnits,
       avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
       avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpendRegionDay,
       avg(TempC) AS TempC, avg(RainMM) AS RainMM, avg(HumidityPct) AS HumidityPct,
       max(IsHoliday) AS IsHoliday, min(DayOfWeek) AS DayOfWeek, min(Month) AS Month
FROM clean GROUP BY StoreID, Date
"""

REGION_DAILY_ROLLUP_SQL = f"""
WITH {CLEAN_STORE_DAILY}
SELECT m.RegionID, c.Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS RegionNetSales,
       coalesce(sum(StoreUnits), 0)::BIGINT AS RegionUnits,
       avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
       avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpend,
       avg(TempC) AS TempC, avg(RainMM) AS RainMM, avg(HumidityPct) AS HumidityPct,
       max(IsHoliday) AS IsHoliday, count(DISTINCT c.StoreID)::BIGINT AS n_stores
FROM clean c JOIN store_master m ON c.StoreID = m.StoreID
GROUP BY m.RegionID, c.Date
"""
