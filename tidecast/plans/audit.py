"""Data-quality jobs on the store-day and SKU facts: audit, missing values, exact
repeats, restatements, coverage gaps, holiday flags and the SKU grain check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import audit as A
from tidecast.operators.sku import duplicate_keys_per_store
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY
from tidecast.sources import STORE_DAILY_COLUMNS, read_store_daily, read_table


def store_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of the raw store-day table: size, date range, repeated keys,
    missing values per column, a sales summary and stores lacking dates."""
    return A.audit_summary(read_store_daily(spark, data_dir, nan_as_null=False))


def store_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per store and column, to find feeds that drop fields."""
    raw = read_store_daily(spark, data_dir, nan_as_null=False)
    cols = [c for c in STORE_DAILY_COLUMNS if c not in ("Date", "StoreID")]
    return A.missing_by_key(raw, ("StoreID",), cols)


def dedupe_store_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-day table without exact repeated rows; values unchanged."""
    return read_store_daily(spark, data_dir, nan_as_null=False).distinct()


def store_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days reported more than once with differing values, and how far the
    versions' sales disagree."""
    raw = read_store_daily(spark, data_dir, nan_as_null=False)
    return A.conflicting_versions(raw, ["Date", "StoreID"], "StoreNetSales")


def store_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's runs of missing days between its first and last reported day."""
    return A.date_gaps(read_store_daily(spark, data_dir).select("StoreID", "Date"))


def holiday_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days whose reported holiday flag is missing or disagrees with the
    holiday calendar of the store's region."""
    days = read_store_daily(spark, data_dir).groupBy("Date", "StoreID").agg(F.max("IsHoliday").alias("reported"))
    checked = A.expected_holidays(
        days, read_table(spark, data_dir, "store_master"), read_table(spark, data_dir, "holiday_calendar")
    )
    return checked.where(F.col("reported").isNull() | (F.col("reported") != F.col("expected"))).select(
        "Date", "StoreID", F.col("reported").cast("int").alias("reported"), "expected"
    )


def sku_daily_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated store-day-SKU keys per store: the grain check on the largest table."""
    return duplicate_keys_per_store(read_table(spark, data_dir, "store_sku_daily").select("StoreID", "Date", "SKUID"))


# ------------------------------------------------------------ reference SQL

_DOUBLE_COLUMNS = (
    "StoreNetSales",
    "AvgDiscountPct",
    "PromoSKUShare",
    "StockoutSKUShare",
    "MarketingSpendRegionDay",
    "TempC",
    "RainMM",
    "HumidityPct",
)


def _missing_sql(c: str) -> str:
    nan = f" OR isnan({c})" if c in _DOUBLE_COLUMNS else ""
    return f"count(*) FILTER (WHERE {c} IS NULL{nan})::BIGINT"


_RAW_MISSING = ", ".join(f"'{c}': {_missing_sql(c)}" for c in STORE_DAILY_COLUMNS)

STORE_DAILY_AUDIT_SQL = f"""
WITH {CLEAN_STORE_DAILY},
dd AS (SELECT count(DISTINCT Date) AS n FROM store_daily),
per_store AS (SELECT StoreID, count(DISTINCT Date) AS n FROM store_daily GROUP BY StoreID),
lacking AS (
  SELECT list({{'StoreID': StoreID, 'missing_days': (dd.n - p.n)::BIGINT}} ORDER BY StoreID) AS a
  FROM per_store p, dd WHERE p.n < dd.n),
stats AS (
  SELECT count(StoreNetSales)::BIGINT AS c, avg(StoreNetSales) AS m, stddev_samp(StoreNetSales) AS s,
         min(StoreNetSales) AS mn, quantile_cont(StoreNetSales, 0.25) AS p25,
         quantile_cont(StoreNetSales, 0.5) AS p50, quantile_cont(StoreNetSales, 0.75) AS p75,
         max(StoreNetSales) AS mx
  FROM clean),
raw AS (
  SELECT count(*)::BIGINT AS n_rows, min(Date) AS first_date, max(Date) AS last_date,
         (count(*) - (SELECT count(*) FROM (SELECT DISTINCT Date, StoreID FROM store_daily)))::BIGINT AS duplicate_keys,
         MAP {{{_RAW_MISSING}}} AS null_counts
  FROM store_daily)
SELECT raw.n_rows, 14 AS n_columns, raw.first_date, raw.last_date, raw.duplicate_keys, raw.null_counts,
       stats.c AS sales_count, stats.m AS sales_mean, stats.s AS sales_std, stats.mn AS sales_min,
       stats.p25 AS sales_p25, stats.p50 AS sales_p50, stats.p75 AS sales_p75, stats.mx AS sales_max,
       dd.n::BIGINT AS distinct_dates,
       coalesce(lacking.a, []) AS stores_missing_dates
FROM raw, stats, dd, lacking
"""

_PER_STORE_MISSING = ",\n".join(f"{_missing_sql(c)} AS {c}" for c in STORE_DAILY_COLUMNS[2:])

STORE_NULL_COUNTS_SQL = f"""
WITH long AS (
  UNPIVOT (
    SELECT StoreID, count(*)::BIGINT AS n_rows, {_PER_STORE_MISSING}
    FROM store_daily GROUP BY StoreID
  ) ON COLUMNS(* EXCLUDE (StoreID, n_rows)) INTO NAME column_name VALUE n_missing)
SELECT StoreID, column_name, n_rows, n_missing::BIGINT AS n_missing, n_missing / n_rows AS missing_share FROM long
"""

DEDUPE_STORE_DAILY_SQL = "SELECT DISTINCT * FROM store_daily"

STORE_DAY_CONFLICTS_SQL = f"""
WITH {CLEAN_STORE_DAILY},
v AS (SELECT Date, StoreID, count(*) AS k FROM (SELECT DISTINCT * FROM store_daily) GROUP BY Date, StoreID)
SELECT c.Date, c.StoreID, count(*)::BIGINT AS n_rows, any_value(v.k)::BIGINT AS n_versions,
       min(c.StoreNetSales) AS min_sales, max(c.StoreNetSales) AS max_sales
FROM clean c JOIN v ON c.Date = v.Date AND c.StoreID = v.StoreID
WHERE v.k >= 2
GROUP BY c.Date, c.StoreID
"""

STORE_DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT StoreID, Date FROM store_daily),
p AS (SELECT StoreID, Date, lag(Date) OVER (PARTITION BY StoreID ORDER BY Date) AS prev FROM d)
SELECT StoreID, (prev + 1)::DATE AS gap_start, (Date - 1)::DATE AS gap_end, (Date - prev - 1)::INTEGER AS gap_days
FROM p WHERE Date - prev > 1
"""

HOLIDAY_FLAG_CHECK_SQL = """
WITH days AS (SELECT Date, StoreID, max(IsHoliday) AS reported FROM store_daily GROUP BY Date, StoreID),
e AS (
  SELECT d.Date, d.StoreID, d.reported,
         CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.HolidayDate = d.Date
                           AND (h.RegionID IS NULL OR h.RegionID = m.RegionID)) THEN 1 ELSE 0 END AS expected
  FROM days d LEFT JOIN store_master m ON d.StoreID = m.StoreID)
SELECT Date, StoreID, reported::INTEGER AS reported, expected::INTEGER AS expected
FROM e WHERE reported IS NULL OR reported <> expected
"""

SKU_DAILY_DUPLICATE_KEYS_SQL = """
WITH k AS (SELECT StoreID, Date, SKUID, count(*) AS c FROM store_sku_daily GROUP BY StoreID, Date, SKUID)
SELECT StoreID, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_keys, (sum(c) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE c > 1)::BIGINT AS dup_keys
FROM k GROUP BY StoreID
"""
