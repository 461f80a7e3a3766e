"""Late store-day records: parse the exported text feed, quarantine bad rows and
merge the good ones into the store-day table, the latest arrival winning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.upsert import latest_per_key, upsert
from tidecast.session import work_folder
from tidecast.sources import STORE_DAILY_COLUMNS, read_store_daily, read_table
from tidecast.sources.feed import feed_rows, parse_feed, quarantine

KEYS = ["Date", "StoreID"]
ARRIVAL_ORDER = ["received_at", "feed_row_id"]


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read with its all-text schema and parsed against the store master."""
    return parse_feed(read_table(spark, data_dir, "store_daily_feed"), read_table(spark, data_dir, "store_master"))


def parse_store_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row typed to the store-day schema, marked valid or invalid."""
    return feed_rows(parsed_feed(spark, data_dir))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that fail validation, with the first reason each fails."""
    return quarantine(parsed_feed(spark, data_dir))


def merge_feed(store_daily: DataFrame, parsed: DataFrame) -> DataFrame:
    """Valid feed rows merged into ``store_daily`` by (Date, StoreID): per key the
    latest arrival (then the larger feed_row_id) replaces every existing row; keys
    without feed rows keep their rows unchanged, repeats included."""
    valid = parsed.where("is_valid").select(*ARRIVAL_ORDER, *STORE_DAILY_COLUMNS)
    winners = latest_per_key(valid, KEYS, ARRIVAL_ORDER).select(*STORE_DAILY_COLUMNS)
    return upsert(store_daily, winners, KEYS)


@dataclass
class FeedLoad:
    """Where one feed load wrote its outputs."""

    valid_rows: str
    quarantine: str
    merged: str


def load_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> FeedLoad:
    """Parse the feed once, write valid rows as a typed table, quarantined rows to
    their own table and the merged store-day table. Each output is a fresh folder
    under ``out_dir`` (by default a new folder under the checkpoint directory);
    loading the same feed again yields the same merged table."""
    out = (out_dir or work_folder(spark, "feed-load")).rstrip("/")
    parsed = parsed_feed(spark, data_dir).persist()
    try:
        paths = FeedLoad(f"{out}/valid_rows", f"{out}/quarantine", f"{out}/merged")
        feed_rows(parsed).where("is_valid").drop("is_valid").write.mode("errorifexists").parquet(paths.valid_rows)
        quarantine(parsed).write.mode("errorifexists").parquet(paths.quarantine)
        merged = merge_feed(read_store_daily(spark, data_dir, nan_as_null=False), parsed)
        merged.write.mode("errorifexists").parquet(paths.merged)
    finally:
        parsed.unpersist()
    return paths


def upsert_feed_into_store_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the valid late feed records into the store-day table, write the merged
    table (with the valid and quarantined feed rows) and return it as written."""
    paths = load_feed(spark, data_dir, out_dir)
    return spark.read.parquet(paths.merged).select(*STORE_DAILY_COLUMNS)


# ------------------------------------------------------------ reference SQL

_INT_FIELDS = {"StoreID": "BIGINT", "StoreUnits": "BIGINT", "IsHoliday": "INTEGER", "DayOfWeek": "INTEGER", "Month": "INTEGER"}
_RANGES = {"IsHoliday": (0, 1), "DayOfWeek": (0, 6), "Month": (1, 12)}


def _field_sql(c: str) -> tuple[str, str]:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    missing = f"({c} IS NULL OR lower({t}) IN ('', 'null', 'nan', 'n/a'))"
    if c == "Date":
        parsed = f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
    elif c in _INT_FIELDS:
        parsed = f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {_INT_FIELDS[c]}) END"
        if c in _RANGES:
            lo, hi = _RANGES[c]
            parsed = f"CASE WHEN ({parsed}) BETWEEN {lo} AND {hi} THEN ({parsed}) END"
    else:
        parsed = (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END"
        )
    value = f"CASE WHEN NOT {missing} THEN {parsed} END AS {c}"
    failed = f"(NOT {missing} AND ({parsed}) IS NULL)"
    return value, failed


_VALUES = ",\n    ".join(_field_sql(c)[0] for c in STORE_DAILY_COLUMNS)
_OTHER_FAILED = " OR ".join(_field_sql(c)[1] for c in STORE_DAILY_COLUMNS if c not in ("Date", "StoreID"))

PARSED_FEED_CTE = f"""
typed AS (
  SELECT feed_row_id, received_at, source_file, Date AS raw_date, StoreID AS raw_store,
    {_VALUES},
    ({_OTHER_FAILED}) AS other_failed
  FROM store_daily_feed),
parsed AS (
  SELECT t.*,
    CASE WHEN t.Date IS NULL THEN 'bad_date'
         WHEN t.StoreID IS NULL THEN 'bad_store'
         WHEN NOT EXISTS (SELECT 1 FROM store_master m WHERE m.StoreID = t.StoreID) THEN 'unknown_store'
         WHEN t.other_failed THEN 'bad_field' END AS reason
  FROM typed t)"""

_COLS = ", ".join(STORE_DAILY_COLUMNS)

PARSE_STORE_DAILY_FEED_SQL = f"""
WITH {PARSED_FEED_CTE}
SELECT feed_row_id, received_at, {_COLS}, reason IS NULL AS is_valid FROM parsed
"""

QUARANTINE_FEED_ROWS_SQL = f"""
WITH {PARSED_FEED_CTE}
SELECT feed_row_id, received_at, source_file, raw_date, raw_store, reason FROM parsed WHERE reason IS NOT NULL
"""

UPSERT_FEED_INTO_STORE_DAILY_SQL = f"""
WITH {PARSED_FEED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Date, StoreID ORDER BY received_at DESC, feed_row_id DESC) AS rn
  FROM parsed WHERE reason IS NULL),
w AS (SELECT {_COLS} FROM ranked WHERE rn = 1)
SELECT {_COLS} FROM store_daily s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.Date = s.Date AND w.StoreID = s.StoreID)
UNION ALL
SELECT {_COLS} FROM w
"""
