"""Typed readers for the retail tables.

Every table is read with a declared schema, so a file with a drifted type fails at
the scan instead of deep inside a job, and the scan only reads the columns a job
uses (Parquet column pruning and filter pushdown stay intact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven external drivers of a store-day, in the order models list them.
STORE_DRIVERS = (
    "AvgDiscountPct",
    "PromoSKUShare",
    "StockoutSKUShare",
    "MarketingSpendRegionDay",
    "TempC",
    "RainMM",
    "HumidityPct",
)

STORE_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("StoreID", T.LongType()),
        T.StructField("StoreNetSales", T.DoubleType()),
        T.StructField("StoreUnits", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in STORE_DRIVERS],
        T.StructField("IsHoliday", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
    ]
)

STORE_DAILY_COLUMNS = tuple(f.name for f in STORE_DAILY_SCHEMA.fields)

STORE_SKU_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("StoreID", T.LongType()),
        T.StructField("SKUID", T.LongType()),
        T.StructField("UnitsSold", T.LongType()),
        T.StructField("NetSales", T.DoubleType()),
        T.StructField("DiscountPct", T.DoubleType()),
        T.StructField("OnPromo", T.IntegerType()),
        T.StructField("StockedOut", T.IntegerType()),
    ]
)

STORE_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("StoreID", T.LongType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("RegionID", T.LongType()),
        T.StructField("StoreFormat", T.StringType()),
        T.StructField("OpenDate", T.DateType()),
        T.StructField("CloseDate", T.DateType()),
        T.StructField("FloorAreaSqm", T.DoubleType()),
    ]
)

SKU_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("SKUID", T.LongType()),
        T.StructField("SKUName", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("LaunchDate", T.DateType()),
    ]
)

REGION_DRIVERS_SCHEMA = T.StructType(
    [
        T.StructField("RegionID", T.LongType()),
        T.StructField("TargetDate", T.DateType()),
        T.StructField("IssuedAt", T.TimestampType()),
        T.StructField("MarketingSpendPlan", T.DoubleType()),
        T.StructField("TempC", T.DoubleType()),
        T.StructField("RainMM", T.DoubleType()),
        T.StructField("HumidityPct", T.DoubleType()),
    ]
)

REGION_PROMO_PLANS_SCHEMA = T.StructType(
    [
        T.StructField("RegionID", T.LongType()),
        T.StructField("TargetDate", T.DateType()),
        T.StructField("IssuedAt", T.TimestampType()),
        T.StructField("AvgDiscountPct", T.DoubleType()),
        T.StructField("PromoSKUShare", T.DoubleType()),
        T.StructField("StockoutSKUShare", T.DoubleType()),
    ]
)

HOLIDAY_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("HolidayDate", T.DateType()),
        T.StructField("RegionID", T.LongType()),
        T.StructField("HolidayName", T.StringType()),
    ]
)

# The feed carries the 14 store-day fields as text, exactly as exported.
STORE_DAILY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in STORE_DAILY_COLUMNS],
    ]
)

SCHEMAS = {
    "store_daily": STORE_DAILY_SCHEMA,
    "store_sku_daily": STORE_SKU_DAILY_SCHEMA,
    "store_master": STORE_MASTER_SCHEMA,
    "sku_master": SKU_MASTER_SCHEMA,
    "region_drivers": REGION_DRIVERS_SCHEMA,
    "region_promo_plans": REGION_PROMO_PLANS_SCHEMA,
    "holiday_calendar": HOLIDAY_CALENDAR_SCHEMA,
    "store_daily_feed": STORE_DAILY_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that every aggregate skips it like any missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column, keeping names and order."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_store_daily(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The store-by-day fact. NaN is read as NULL unless ``nan_as_null`` is False,
    which keeps values bit-for-bit (for jobs that must return rows unchanged)."""
    df = read_table(spark, data_dir, "store_daily")
    return missing_as_null(df) if nan_as_null else df


def read_store_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_as_null(read_table(spark, data_dir, "store_sku_daily"))
