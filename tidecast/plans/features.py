"""Feature jobs: model inputs for the chain and every store, backtest folds, the
seasonal-ARIMA regressor matrix, and the future inputs of recursive forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.calendar import day_name, future_steps, weekday0
from tidecast.operators import features as X
from tidecast.operators import series as S
from tidecast.operators.audit import expected_holidays
from tidecast.operators.series import SeriesSpec
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY, STORE_SERIES
from tidecast.sources import read_store_daily, read_table

CHAIN = SeriesSpec((), "Date", "ChainNetSales")
STORE = SeriesSpec(("StoreID",), "Date", "StoreNetSales")


def chain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = S.chain_daily_rollup(read_store_daily(spark, data_dir))
    return X.feature_table(chain, CHAIN)


def features_of(store_daily: DataFrame) -> DataFrame:
    """The features of every store's series, from store-day rows without NaN."""
    return X.feature_table(S.store_daily_rollup(store_daily), STORE, marketing="MarketingSpendRegionDay")


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(read_store_daily(spark, data_dir))


def chain_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 leakage-safe features of chain daily sales, warm-up rows dropped."""
    return chain_features(spark, data_dir)


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 17 features for every store's series, for pooled or per-store models."""
    return store_features(spark, data_dir)


def chain_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain feature rows assigned to six expanding 30-row backtest windows."""
    return X.expanding_folds(chain_features(spark, data_dir), CHAIN, horizon=30, n_windows=6)


def sarimax_regressor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain target, seven drivers, holiday flag and weekday indicators, numeric and
    gap-filled: the design matrix of seasonal ARIMA with drivers."""
    chain = S.chain_daily_rollup(read_store_daily(spark, data_dir))
    return X.regressor_matrix(chain, "ChainNetSales")


def store_tail_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's recent history for starting a recursive forecast."""
    series = S.store_daily_rollup(read_store_daily(spark, data_dir)).select("StoreID", "Date", "StoreNetSales")
    return X.tail_state(series, STORE, 28)


def chain_future_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven chain drivers and calendar fields projected 30 days past the data."""
    return X.future_drivers(chain_features(spark, data_dir), CHAIN, horizon=30, window=7)


def store_future_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's drivers and calendar projected 30 days past its last feature row."""
    return X.future_drivers(store_features(spark, data_dir), STORE, horizon=30, window=7)


def latest_revisions(drivers: DataFrame, origin) -> DataFrame:
    """Per (RegionID, TargetDate) after ``origin``: the revision with the greatest
    IssuedAt among those issued on or before ``origin``, values as issued. A
    grouped ``max_by`` with map-side partial aggregation, so a region with many
    revisions costs no more than others."""
    origin = F.lit(origin) if isinstance(origin, (dt.date, str)) else origin
    cutoff = F.to_timestamp(F.date_add(origin, 1))
    cands = drivers.where((F.col("TargetDate") > origin) & (F.col("IssuedAt") < cutoff))
    values = ["IssuedAt", "MarketingSpendPlan", "TempC", "RainMM", "HumidityPct"]
    best = cands.groupBy("RegionID", "TargetDate").agg(F.max_by(F.struct(*values), "IssuedAt").alias("_b"))
    return best.select("RegionID", "TargetDate", *[F.col("_b")[c].alias(c) for c in values])


def region_driver_asof(spark: SparkSession, data_dir: str, origin=None) -> DataFrame:
    """Planned regional drivers as known at the forecast origin (by default the last
    day of store_daily): the latest revision issued on or before it, per region and
    future day."""
    if origin is None:
        origin = read_store_daily(spark, data_dir).select(F.max("Date")).scalar()
    return latest_revisions(read_table(spark, data_dir, "region_drivers"), origin)


def store_future_calendar(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """The 30 dates after each store's last reported day with weekday, month and the
    holiday flag of the store's region from the calendar."""
    last = read_store_daily(spark, data_dir).groupBy("StoreID").agg(F.max("Date").alias("_last"))
    steps = last.select("StoreID", "_last", F.explode(future_steps(horizon)).alias("_step"))
    days = steps.select("StoreID", F.date_add("_last", F.col("_step")).alias("Date"))
    flagged = expected_holidays(
        days, read_table(spark, data_dir, "store_master"), read_table(spark, data_dir, "holiday_calendar")
    )
    return flagged.select(
        "StoreID",
        "Date",
        weekday0("Date").alias("DayOfWeek"),
        day_name("Date").alias("DayName"),
        F.month("Date").cast("int").alias("Month"),
        F.col("expected").alias("IsHoliday"),
    )


# ------------------------------------------------------------ reference SQL


def _feature_sql(series: str, keys: str, target: str) -> str:
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys else ""
    drivers = ", ".join(f"{d}::DOUBLE AS {d}" for d in X.DRIVERS)
    return f"""
f AS (
  SELECT {keys} Date, {target}::DOUBLE AS {target},
    lag({target}, 1) OVER w AS lag_1, lag({target}, 7) OVER w AS lag_7,
    lag({target}, 14) OVER w AS lag_14, lag({target}, 28) OVER w AS lag_28,
    CASE WHEN count({target}) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg({target}) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
    CASE WHEN count({target}) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
         THEN avg({target}) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_mean_28,
    CASE WHEN count({target}) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN stddev_samp({target}) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_std_7,
    {drivers}, IsHoliday::DOUBLE AS IsHoliday, DayOfWeek::DOUBLE AS DayOfWeek, Month::DOUBLE AS Month
  FROM {series} WINDOW w AS ({part} ORDER BY Date)),
feat AS (SELECT * FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" for c in (target, *X.FEATURES))})"""


_CHAIN_ROLLUP = """chain AS (
  SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS ChainNetSales,
         avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
         avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpend,
         avg(TempC) AS TempC, avg(RainMM) AS RainMM, avg(HumidityPct) AS HumidityPct,
         max(IsHoliday) AS IsHoliday, min(DayOfWeek) AS DayOfWeek, min(Month) AS Month
  FROM clean GROUP BY Date)"""

_STORE_ROLLUP = """store AS (
  SELECT StoreID, Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS StoreNetSales,
         avg(AvgDiscountPct) AS AvgDiscountPct, avg(PromoSKUShare) AS PromoSKUShare,
         avg(StockoutSKUShare) AS StockoutSKUShare, avg(MarketingSpendRegionDay) AS MarketingSpend,
         avg(TempC) AS TempC, avg(RainMM) AS RainMM, avg(HumidityPct) AS HumidityPct,
         max(IsHoliday) AS IsHoliday, min(DayOfWeek) AS DayOfWeek, min(Month) AS Month
  FROM clean GROUP BY StoreID, Date)"""

CHAIN_FEATURE_TABLE_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {_CHAIN_ROLLUP}, {_feature_sql("chain", "", "ChainNetSales")}
SELECT * FROM feat
"""

STORE_FEATURE_TABLE_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {_STORE_ROLLUP}, {_feature_sql("store", "StoreID, ", "StoreNetSales")}
SELECT * FROM feat
"""

CHAIN_EXPANDING_FOLDS_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {_CHAIN_ROLLUP}, {_feature_sql("chain", "", "ChainNetSales")},
p AS (SELECT Date, row_number() OVER (ORDER BY Date) - 1 AS pos, count(*) OVER () AS n FROM feat),
folds AS (SELECT * FROM range(1, 7) t(fold)),
x AS (SELECT fold, Date, pos, n - 30 * (7 - fold) AS split FROM p, folds)
SELECT fold::INTEGER AS fold, Date, CASE WHEN pos < split THEN 'train' ELSE 'test' END AS role
FROM x WHERE split >= 1 AND pos < split + 30
"""

SARIMAX_REGRESSOR_MATRIX_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {_CHAIN_ROLLUP}
SELECT Date, {", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in ("ChainNetSales", *X.DRIVERS, "IsHoliday"))},
       {", ".join(f"CASE WHEN DayOfWeek = {k} THEN 1.0 ELSE 0.0 END AS DOW_{k}" for k in range(1, 7))}
FROM chain
"""

STORE_TAIL_STATE_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES},
r AS (SELECT *, row_number() OVER (PARTITION BY StoreID ORDER BY Date DESC) AS rn,
             count(*) OVER (PARTITION BY StoreID) AS n FROM store_series)
SELECT StoreID, max(Date) AS last_date, any_value(n)::BIGINT AS n_rows,
       list(y ORDER BY Date) FILTER (WHERE rn <= 28) AS last_values,
       CASE WHEN any_value(n) >= 7 THEN avg(y) FILTER (WHERE rn <= 7) END AS mean_7,
       CASE WHEN any_value(n) >= 28 THEN avg(y) FILTER (WHERE rn <= 28) END AS mean_28,
       CASE WHEN any_value(n) >= 7 THEN stddev_samp(y) FILTER (WHERE rn <= 7) END AS std_7
FROM r GROUP BY StoreID
"""

REGION_DRIVER_ASOF_SQL = """
WITH o AS (SELECT max(Date) AS origin FROM store_daily),
c AS (
  SELECT d.* FROM region_drivers d, o
  WHERE d.TargetDate > o.origin AND d.IssuedAt < (o.origin + 1)::TIMESTAMPTZ),
r AS (SELECT *, row_number() OVER (PARTITION BY RegionID, TargetDate ORDER BY IssuedAt DESC) AS rn FROM c)
SELECT RegionID, TargetDate, IssuedAt, MarketingSpendPlan, TempC, RainMM, HumidityPct FROM r WHERE rn = 1
"""

STORE_FUTURE_CALENDAR_SQL = """
WITH last AS (SELECT StoreID, max(Date) AS l FROM store_daily GROUP BY StoreID),
days AS (SELECT StoreID, (l + s::INTEGER)::DATE AS Date FROM last, range(1, 31) t(s))
SELECT d.StoreID, d.Date, (isodow(d.Date) - 1)::INTEGER AS DayOfWeek, dayname(d.Date) AS DayName,
       month(d.Date)::INTEGER AS Month,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.HolidayDate = d.Date
                         AND (h.RegionID IS NULL OR h.RegionID = m.RegionID)) THEN 1 ELSE 0 END::INTEGER AS IsHoliday
FROM days d LEFT JOIN store_master m ON d.StoreID = m.StoreID
"""
