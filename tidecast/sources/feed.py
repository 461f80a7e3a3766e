"""Parser for the exported store-day text feed.

Every field arrives as text. Parsing is strict and entirely in Spark expressions:

* every field is trimmed of leading and trailing white space;
* ``''``, ``NULL``, ``NaN`` and ``n/a`` (any case) are missing and become NULL;
* ``Date`` must be ``yyyy-MM-dd`` and name a real calendar day;
* integer fields must be optionally signed digits that fit their type, and the
  holiday flag, weekday and month must lie in their ranges;
* money, share and weather fields accept decimal or scientific notation.

A field that is neither missing nor parseable becomes NULL and invalidates the row.
A row is valid when no field failed, Date and StoreID are present, and the store
exists in the store master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.sources.tables import STORE_DAILY_SCHEMA

# Text that stands for a missing value, compared case-insensitively after trimming.
MISSING_TOKENS = ("", "null", "nan", "n/a")

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Inclusive ranges of the bounded integer fields.
RANGES = {"IsHoliday": (0, 1), "DayOfWeek": (0, 6), "Month": (1, 12)}

QUARANTINE_REASONS = ("bad_date", "bad_store", "unknown_store", "bad_field")


def trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def is_missing_token(t: Column) -> Column:
    return t.isNull() | F.lower(t).isin(*MISSING_TOKENS)


def _parse_field(name: str, t: Column) -> Column:
    kind = STORE_DAILY_SCHEMA[name].dataType.simpleString()
    if name == "Date":
        return F.when(t.rlike(DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))
    if kind in ("bigint", "int"):
        value = F.when(t.rlike(INTEGER_RE), t.try_cast(kind))
        if name in RANGES:
            lo, hi = RANGES[name]
            value = F.when(value.between(lo, hi), value)
        return value
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def parse_feed(feed: DataFrame, store_master: DataFrame) -> DataFrame:
    """Typed store-day rows with ``is_valid`` and the first failure ``reason``
    (NULL for valid rows), keeping ``feed_row_id``, ``received_at``, ``source_file``
    and the raw ``Date`` and ``StoreID`` text. The store master is joined by key
    (a broadcast while it is small)."""
    fields = [f.name for f in STORE_DAILY_SCHEMA.fields]
    exprs: list[Column] = []
    failed: dict[str, Column] = {}
    for name in fields:
        t = trimmed(name)
        parsed = _parse_field(name, t)
        missing = is_missing_token(t)
        failed[name] = ~missing & parsed.isNull()
        exprs.append(F.when(~missing, parsed).alias(name))
    other_failed = F.lit(False)
    for name in fields:
        if name not in ("Date", "StoreID"):
            other_failed = other_failed | failed[name]
    typed = feed.select(
        "feed_row_id",
        "received_at",
        "source_file",
        F.col("Date").alias("raw_date"),
        F.col("StoreID").alias("raw_store"),
        *exprs,
        other_failed.alias("_other_failed"),
    )
    known = store_master.select("StoreID", F.lit(True).alias("_known")).distinct()
    joined = typed.join(known, "StoreID", "left")
    reason = (
        F.when(F.col("Date").isNull(), "bad_date")
        .when(F.col("StoreID").isNull(), "bad_store")
        .when(F.col("_known").isNull(), "unknown_store")
        .when(F.col("_other_failed"), "bad_field")
    )
    return joined.select(
        "feed_row_id",
        "received_at",
        "source_file",
        "raw_date",
        "raw_store",
        *fields,
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def feed_rows(parsed: DataFrame) -> DataFrame:
    """The typed rows in store_daily layout with their validity flag."""
    fields = [f.name for f in STORE_DAILY_SCHEMA.fields]
    return parsed.select("feed_row_id", "received_at", *fields, "is_valid")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid rows with their first failure and the original Date and StoreID text."""
    return parsed.where(~F.col("is_valid")).select(
        "feed_row_id", "received_at", "source_file", "raw_date", "raw_store", "reason"
    )

