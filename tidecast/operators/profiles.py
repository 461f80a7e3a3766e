"""Exploratory profiles of store-day sales: weekday, month and holiday patterns,
per-store statistics and rankings. Means are over store-day rows (repeats count),
with NULL (and NaN, read as NULL) skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import day_name, weekday0
from tidecast.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def weekday_profile(df: DataFrame, value: str = "StoreNetSales", time: str = "Date") -> DataFrame:
    """Mean of ``value`` per weekday of ``time``: full English name, Monday = 1."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(
        day_name(time).alias("DayName"), (weekday0(time) + 1).cast("int").alias("day_order")
    ).agg(F.avg(value).alias("AvgStoreSales"))


def group_means(df: DataFrame, by: str, values: dict[str, str]) -> DataFrame:
    """Mean of each mapped column per non-NULL value of ``by``."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*[F.avg(src).alias(out) for out, src in values.items()])


def store_stats(df: DataFrame, key: str = "StoreID", value: str = "StoreNetSales") -> DataFrame:
    """Mean and sample standard deviation per key over non-NULL values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias("AvgStoreSales"), F.stddev_samp(value).alias("StdStoreSales"))
    )


def top_bottom(stats: DataFrame, by: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` best and ``k`` worst keys by ``by`` (ties by key ascending),
    ``side`` 'top' ranked from the highest and 'bottom' from the lowest. Each side is
    a distributed top-k (``TakeOrderedAndProject``), never a full sort."""
    top = stats.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k).withColumn("side", F.lit("top"))
    bottom = stats.orderBy(F.col(by).asc(), F.col(key).desc()).limit(k).withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    w_top = Window.partitionBy("side").orderBy(F.col(by).desc(), F.col(key).asc())
    w_bottom = Window.partitionBy("side").orderBy(F.col(by).asc(), F.col(key).desc())
    rank = F.when(F.col("side") == "top", F.row_number().over(w_top)).otherwise(F.row_number().over(w_bottom))
    return both.withColumn("rank", rank.cast("int"))


def describe_by_key(df: DataFrame, key: str = "StoreID", value: str = "StoreNetSales") -> DataFrame:
    """Per key: n, mean, sample std, min, exact quartiles and max over non-NULL
    values; a key without values gets n = 0 and NULLs."""
    base = df.groupBy(key).agg(
        F.count(value).cast("bigint").alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quart = exact_quantiles(df.select(key, value), value, QUARTILES, keys=(key,)).drop("n")
    return base.join(quart, key, "left").select(key, "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def weekday_index(df: DataFrame, key: str = "StoreID", value: str = "StoreNetSales", time: str = "Date") -> DataFrame:
    """Per key and weekday (Monday = 0): rows, mean and its ratio to the key's mean
    over all weekdays, computed from the per-weekday sums without a join."""
    per_day = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, weekday0(time).alias("DayOfWeek"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(value).alias("_s"), F.avg(value).alias("avg_sales"))
    )
    w = Window.partitionBy(key)
    overall = F.sum("_s").over(w) / F.sum("n").over(w)
    return per_day.select(
        key,
        "DayOfWeek",
        "n",
        "avg_sales",
        F.when(overall != 0, F.col("avg_sales") / overall).alias("index"),
    )
