"""What the sales tables don't say directly: a gap-free panel of store sales with errors replaced,
what moves sales, and what stock-outs cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators.effects import within_effects
from tidecast.operators.series import store_daily_rollup
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY, DISTINCT_SKU_ROWS
from tidecast.sources import read_store_daily, read_store_sku_daily, read_table
from tidecast.sources.tables import STORE_DRIVERS

# A value this many times above or below what its weekday suggests is taken for an error.
SUSPICIOUS = 5
# Days before a stock-out that tell how much would have been sold.
DEMAND_DAYS = 28


def store_daily_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales value per store and calendar day, for models that need every day.

    Repeats and restatements of a day are averaged. What a day should bring is the median of the same
    weekday in the four weeks before and after; it fills missing days and replaces values far from it.
    Replaced values never count for another day."""
    sales = read_store_daily(spark, data_dir)
    values = sales.select("StoreID", "Date", "StoreNetSales").distinct()
    reported = values.groupBy("StoreID", "Date").agg(F.avg("StoreNetSales").alias("reported_sales"))
    spans = reported.groupBy("StoreID").agg(F.min("Date").alias("a"), F.max("Date").alias("b"))
    days = spans.select("StoreID", F.explode(F.sequence("a", "b")).alias("Date"))
    # With a row for every day, seven rows are seven days.
    w = Window.partitionBy("StoreID").orderBy("Date")
    near = [f("reported_sales", 7 * i).over(w) for f in (F.lag, F.lead) for i in range(1, 5)]
    rows = days.join(reported, ["StoreID", "Date"], "left").withColumn("_near", F.array_sort(F.array_compact(F.array(*near))))
    n = F.size("_near")
    middle = (F.get("_near", F.floor((n - 1) / 2).cast("int")) + F.get("_near", F.floor(n / 2).cast("int"))) / 2
    rows = rows.withColumn("expected_sales", F.when(n > 0, middle))
    got, expected = F.col("reported_sales"), F.col("expected_sales")
    far = (expected > 0) & ((got > SUSPICIOUS * expected) | (got < expected / SUSPICIOUS))
    status = F.when(got.isNull() & expected.isNull(), "unknown").when(got.isNull(), "filled").when(far, "repaired").otherwise("reported")
    value = F.when(status == "reported", got).when(status != "unknown", expected)
    return rows.select("StoreID", "Date", value.alias("StoreNetSales"), "reported_sales", "expected_sales", status.alias("status"))


def sales_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far discounts, promotions, stock-outs, marketing, weather and holidays move store sales, apart
    from store, weekday and month. Effects are on the logarithm of sales, so 0.1 is about 10%."""
    sales = store_daily_clean_panel(spark, data_dir).where("status = 'reported' and StoreNetSales > 0")
    sales = sales.select("StoreID", "Date", F.ln("StoreNetSales").alias("log_sales"))
    inputs = [*STORE_DRIVERS, "IsHoliday"]
    days = store_daily_rollup(read_store_daily(spark, data_dir)).select("StoreID", "Date", *inputs, "DayOfWeek", "Month")
    return within_effects(sales.join(days, ["StoreID", "Date"]), "log_sales", inputs, ["StoreID", "DayOfWeek", "Month"])


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue that each store lost to stock-outs, per product.

    A stock-out is worth what the product sold per trading day in the four weeks before, days on which
    it was out as well left aside. Without such days it isn't estimated."""
    keys = ["StoreID", "SKUID", "Date"]
    rows = read_store_sku_daily(spark, data_dir).select(*keys, "UnitsSold", "StockedOut").dropDuplicates(keys)
    day = F.unix_date("Date")

    def before(*by: str):
        return Window.partitionBy(*by).orderBy(day).rangeBetween(-DEMAND_DAYS, -1)

    # One row per store and trading day.
    open_days = rows.select("StoreID", "Date").distinct()
    open_days = open_days.withColumn("_open", F.count(F.lit(1)).over(before("StoreID")))
    w, out = before("StoreID", "SKUID"), F.col("StockedOut") == 1
    sold = F.coalesce(F.sum(F.when(~out, F.col("UnitsSold"))).over(w), F.lit(0))
    stockouts = rows.select(*keys, "StockedOut", sold.alias("_sold"), F.count_if(out).over(w).alias("_out")).where(out)
    stockouts = stockouts.join(open_days, ["StoreID", "Date"]).withColumn("_days", F.col("_open") - F.col("_out"))
    lost = F.when(F.col("_days") > 0, F.greatest(F.col("_sold") / F.when(F.col("_days") > 0, F.col("_days")), F.lit(0.0)))
    found = stockouts.groupBy("StoreID", "SKUID").agg(
        F.count(F.lit(1)).alias("stockout_days"), F.count(lost).alias("estimated_days"), F.sum(lost).alias("lost_units")
    )
    prices = read_table(spark, data_dir, "sku_master").select("SKUID", "UnitPrice")
    value = (F.col("lost_units") * F.col("UnitPrice")).alias("lost_sales")
    return found.join(prices, "SKUID", "left").select("StoreID", "SKUID", "stockout_days", "estimated_days", "lost_units", value)


# ------------------------------------------------------------ reference SQL

STORE_DAILY_CLEAN_PANEL_SQL = f"""
WITH {CLEAN_STORE_DAILY},
r AS (SELECT StoreID, Date, avg(DISTINCT StoreNetSales) AS v FROM clean GROUP BY StoreID, Date),
days AS (
  SELECT StoreID, unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY))::DATE AS Date FROM r GROUP BY StoreID),
e AS (
  SELECT d.StoreID, d.Date, median(o.v) AS expected
  FROM days d JOIN r o ON o.StoreID = d.StoreID AND abs(o.Date - d.Date) IN (7, 14, 21, 28) GROUP BY d.StoreID, d.Date),
s AS (
  SELECT d.StoreID, d.Date, r.v AS reported_sales, e.expected AS expected_sales,
    CASE WHEN r.v IS NULL AND e.expected IS NULL THEN 'unknown' WHEN r.v IS NULL THEN 'filled'
         WHEN e.expected > 0 AND (r.v > 5 * e.expected OR r.v < e.expected / 5) THEN 'repaired' ELSE 'reported' END AS status
  FROM days d LEFT JOIN r USING (StoreID, Date) LEFT JOIN e USING (StoreID, Date))
SELECT StoreID, Date, CASE status WHEN 'reported' THEN reported_sales WHEN 'unknown' THEN NULL ELSE expected_sales END AS StoreNetSales,
       reported_sales, expected_sales, status
FROM s
"""

STOCKOUT_LOST_SALES_SQL = f"""
WITH {DISTINCT_SKU_ROWS},
trading AS (SELECT DISTINCT StoreID, Date FROM sku),
outs AS (SELECT StoreID, SKUID, Date FROM sku WHERE StockedOut = 1),
expected AS (
  SELECT o.StoreID, o.SKUID, o.Date, greatest(sum(coalesce(k.UnitsSold, 0)) / count(t.Date), 0) AS units, count(t.Date) AS n
  FROM outs o
  LEFT JOIN trading t ON t.StoreID = o.StoreID AND t.Date BETWEEN o.Date - 28 AND o.Date - 1
    AND NOT EXISTS (SELECT 1 FROM outs x WHERE x.StoreID = o.StoreID AND x.SKUID = o.SKUID AND x.Date = t.Date)
  LEFT JOIN sku k ON k.StoreID = o.StoreID AND k.SKUID = o.SKUID AND k.Date = t.Date
  GROUP BY o.StoreID, o.SKUID, o.Date),
lost AS (
  SELECT StoreID, SKUID, count(*) AS stockout_days, count(*) FILTER (WHERE n > 0) AS estimated_days,
         (sum(units) FILTER (WHERE n > 0))::DOUBLE AS lost_units
  FROM expected GROUP BY StoreID, SKUID)
SELECT StoreID, SKUID, stockout_days, estimated_days, lost_units, lost_units * UnitPrice AS lost_sales
FROM lost LEFT JOIN sku_master USING (SKUID)
"""
