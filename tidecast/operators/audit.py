"""Data-quality audit of the store-day fact: size, grain, missing values, coverage.

These operators read the raw rows (NaN kept as NaN) and count NaN as missing
themselves, so a repeated row stays distinguishable from a restated one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.operators.quantiles import exact_quantiles


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def null_counts_map(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Aggregate: ``{column name: missing rows}`` over ``cols`` (default all)."""
    cols = cols or df.columns
    parts: list[Column] = []
    for c in cols:
        parts += [F.lit(c), F.count_if(is_missing(df, c)).cast("bigint")]
    return F.create_map(*parts)


def missing_by_key(df: DataFrame, keys: tuple[str, ...], cols: list[str]) -> DataFrame:
    """``(keys, column_name, n_rows, n_missing, missing_share)``: one pass over the
    rows, then an unpivot of the per-key counts."""
    counts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[F.count_if(is_missing(df, c)).cast("bigint").alias(c) for c in cols],
    )
    long = counts.unpivot([*keys, "n_rows"], cols, "column_name", "n_missing")
    return long.select(
        *keys,
        "column_name",
        "n_rows",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.col("n_missing") / F.col("n_rows")).cast("double").alias("missing_share"),
    )


def key_day_counts(df: DataFrame, key: str = "StoreID", time: str = "Date") -> DataFrame:
    """Per key: ``n_days``, its distinct non-NULL days, and ``extra_rows``, its rows
    beyond the first for each ``(time, key)`` pair (NULLs equal). Two partially
    aggregated shuffles: to store-days, then to keys; the NULL key keeps its group."""
    pairs = df.groupBy(time, key).agg(F.count(F.lit(1)).alias("_c"))
    return pairs.groupBy(key).agg(
        F.count(time).cast("bigint").alias("n_days"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("extra_rows"),
    )


def store_coverage(df: DataFrame, key: str = "StoreID", time: str = "Date") -> DataFrame:
    """Per key: distinct days reported and the shortfall against the days seen
    anywhere in the table (a day absent for every key is not counted)."""
    all_days = df.select(F.count_distinct(time)).scalar()
    per_key = key_day_counts(df, key, time).where(F.col(key).isNotNull())
    return per_key.select(key, "n_days", (all_days - F.col("n_days")).cast("bigint").alias("missing_days"))


def audit_summary(df: DataFrame, value: str = "StoreNetSales", key: str = "StoreID", time: str = "Date") -> DataFrame:
    """One row: size, date range, repeated keys, missing values per column, a
    summary of ``value`` with exact quartiles, distinct days and keys lacking days.

    Three reads of the table: one aggregate for the counts and the value summary
    (its only distinct aggregate is the day count, so no row expansion), the
    per-key day counts (which also give the repeated keys), and the distributed
    sort behind the quartiles. The last two enter as one scalar subquery each;
    only keys that lack days are listed."""
    quart = exact_quantiles(df.select(clean_value(df, value).alias(value)), value, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    quartiles = quart.select(F.struct("p25", "p50", "p75")).scalar()
    all_days = df.select(F.count_distinct(time)).scalar()
    per_key = key_day_counts(df, key, time).withColumn("missing_days", all_days - F.col("n_days"))
    lacks_days = F.col(key).isNotNull() & (F.col("missing_days") > 0)
    coverage = per_key.select(
        F.struct(
            F.coalesce(F.sum("extra_rows"), F.lit(0)).cast("bigint").alias("extra_rows"),
            F.sort_array(
                F.collect_list(F.when(lacks_days, F.struct(F.col(key), F.col("missing_days"))))
            ).alias("lacking"),
        )
    ).scalar()
    v = clean_value(df, value)
    summary = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
        null_counts_map(df).alias("null_counts"),
        F.count(v).cast("bigint").alias("sales_count"),
        F.avg(v).alias("sales_mean"),
        F.stddev_samp(v).alias("sales_std"),
        F.min(v).alias("sales_min"),
        F.max(v).alias("sales_max"),
        F.count_distinct(time).cast("bigint").alias("distinct_dates"),
    ).select("*", quartiles.alias("_q"), coverage.alias("_cov"))
    return summary.select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "first_date",
        "last_date",
        F.col("_cov.extra_rows").alias("duplicate_keys"),
        "null_counts",
        "sales_count",
        "sales_mean",
        "sales_std",
        "sales_min",
        F.col("_q.p25").alias("sales_p25"),
        F.col("_q.p50").alias("sales_p50"),
        F.col("_q.p75").alias("sales_p75"),
        "sales_max",
        "distinct_dates",
        F.col("_cov.lacking").alias("stores_missing_dates"),
    )


def conflicting_versions(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys reported by at least two distinct rows: row and version counts and the
    spread of ``value``. Rows compare on every column, NULL equal to NULL and NaN
    equal to NaN (Spark's grouping semantics)."""
    v = clean_value(df, value)
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).cast("bigint").alias("n_versions"),
        F.min(v).alias("min_sales"),
        F.max(v).alias("max_sales"),
    )
    return grouped.where(F.col("n_versions") >= 2)


def date_gaps(df: DataFrame, key: str = "StoreID", time: str = "Date") -> DataFrame:
    """Maximal runs of calendar days missing between a key's first and last day."""
    days = df.select(key, time).distinct()
    w = Window.partitionBy(key).orderBy(time)
    prev = F.lag(time).over(w)
    return (
        days.select(key, F.col(time).alias("_cur"), prev.alias("_prev"))
        .where(F.datediff("_cur", "_prev") > 1)
        .select(
            key,
            F.date_add("_prev", 1).alias("gap_start"),
            F.date_sub("_cur", 1).alias("gap_end"),
            (F.datediff("_cur", "_prev") - 1).cast("int").alias("gap_days"),
        )
    )


def expected_holidays(store_days: DataFrame, store_master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``expected``: 1 when the calendar lists a nationwide holiday on the day,
    or one of the store's region; a store unknown to the master gets nationwide
    holidays only. Calendar names and repeated entries play no part."""
    national = calendar.where(F.col("RegionID").isNull()).select(F.col("HolidayDate").alias("Date")).distinct()
    regional = (
        calendar.where(F.col("RegionID").isNotNull())
        .select(F.col("HolidayDate").alias("Date"), "RegionID")
        .distinct()
    )
    with_region = store_days.join(store_master.select("StoreID", "RegionID"), "StoreID", "left")
    flagged = (
        with_region.join(national.withColumn("_nat", F.lit(1)), "Date", "left")
        .join(regional.withColumn("_reg", F.lit(1)), ["Date", "RegionID"], "left")
    )
    return flagged.withColumn(
        "expected", F.when(F.col("_nat").isNotNull() | F.col("_reg").isNotNull(), 1).otherwise(0).cast("int")
    ).drop("_nat", "_reg")
