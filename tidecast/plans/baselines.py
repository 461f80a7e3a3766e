"""Benchmark forecast jobs: which naive forecast is hardest to beat, and where.

Every model a team ships has to beat these; they are scored per chain, store,
region and store-SKU series on each series' last 90 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import baselines as B
from tidecast.operators import series as S
from tidecast.operators.series import SeriesSpec
from tidecast.operators.sku import store_sku_series
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY, DISTINCT_SKU_ROWS, STORE_SERIES, baseline_scores
from tidecast.sources import read_store_daily, read_store_sku_daily, read_table

HOLDOUT_ROWS = 90

STORE = SeriesSpec(("StoreID",), "Date", "StoreNetSales")


def chain_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, seasonal-naive and 7-row rolling-mean forecasts of chain daily sales,
    scored on the last 90 days and ranked by MAE."""
    chain = S.chain_daily_rollup(read_store_daily(spark, data_dir))
    return B.chain_leaderboard(spark, chain, SeriesSpec((), "Date", "ChainNetSales"), HOLDOUT_ROWS)


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.store_daily_rollup(read_store_daily(spark, data_dir))


def store_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three benchmark forecasts for every day of every store's series."""
    return B.baseline_forecasts(store_series(spark, data_dir), STORE)


def store_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three benchmarks scored on each store's last 90 rows, ranked per store."""
    return B.baseline_leaderboard(store_series(spark, data_dir), STORE, HOLDOUT_ROWS)


def store_best_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's benchmark: its lowest-MAE naive forecast and the margin to the next."""
    return B.best_baseline(store_baseline_leaderboard(spark, data_dir), ("StoreID",))


def region_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three benchmarks on the last 90 days of each region's daily sales."""
    region = S.region_daily_rollup(read_store_daily(spark, data_dir), read_table(spark, data_dir, "store_master"))
    return B.baseline_leaderboard(region, SeriesSpec(("RegionID",), "Date", "RegionNetSales"), HOLDOUT_ROWS)


def store_sku_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three benchmarks of daily units for every store-SKU series."""
    series = store_sku_series(read_store_sku_daily(spark, data_dir))
    return B.baseline_leaderboard(series, SeriesSpec(("StoreID", "SKUID"), "Date", "y"), HOLDOUT_ROWS)


def forecast_accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and benchmark: stores scored, mean and median MAE and wins, to show
    where naive benchmarks are weakest."""
    board = store_baseline_leaderboard(spark, data_dir)
    with_region = S.attach_region(board, read_table(spark, data_dir, "store_master"))
    return with_region.groupBy("RegionID", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stores"),
        F.avg("mae").alias("mean_mae"),
        F.median("mae").alias("median_mae"),
        F.count_if(F.col("rank") == 1).cast("bigint").alias("wins"),
    )


# ------------------------------------------------------------ reference SQL

CHAIN_BASELINE_LEADERBOARD_SQL = f"""
WITH {CLEAN_STORE_DAILY},
chain AS (SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS y FROM clean GROUP BY Date),
{baseline_scores("chain", "")},
models AS (SELECT * FROM (VALUES ('naive'), ('seasonal_naive_7'), ('rolling_mean_7')) t(model))
SELECT m.model, s.mae, s.rmse, s.mape_pct,
       row_number() OVER (ORDER BY s.mae NULLS LAST, m.model)::INTEGER AS rank
FROM models m LEFT JOIN scores s ON m.model = s.model
"""

STORE_BASELINE_FORECASTS_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES}
SELECT StoreID, Date, y,
       lag(y, 1) OVER w AS naive,
       lag(y, 7) OVER w AS seasonal_naive_7,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7
FROM store_series
WINDOW w AS (PARTITION BY StoreID ORDER BY Date)
"""

STORE_BASELINE_LEADERBOARD_SQL = f"""
WITH {CLEAN_STORE_DAILY}, {STORE_SERIES},
{baseline_scores("store_series", "StoreID, ")}
SELECT StoreID, model, mae, rmse, mape_pct,
       row_number() OVER (PARTITION BY StoreID ORDER BY mae NULLS LAST, model)::INTEGER AS rank, n_test
FROM scores
"""

STORE_BEST_BASELINE_SQL = f"""
WITH board AS ({STORE_BASELINE_LEADERBOARD_SQL}),
nxt AS (SELECT *, lead(mae) OVER (PARTITION BY StoreID ORDER BY rank) AS next_mae FROM board)
SELECT StoreID, model, mae, mape_pct, next_mae - mae AS mae_gap FROM nxt WHERE rank = 1
"""

REGION_BASELINE_LEADERBOARD_SQL = f"""
WITH {CLEAN_STORE_DAILY},
region_series AS (
  SELECT m.RegionID, c.Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS y
  FROM clean c JOIN store_master m ON c.StoreID = m.StoreID GROUP BY m.RegionID, c.Date),
{baseline_scores("region_series", "RegionID, ")}
SELECT RegionID, model, mae, rmse, mape_pct,
       row_number() OVER (PARTITION BY RegionID ORDER BY mae NULLS LAST, model)::INTEGER AS rank, n_test
FROM scores
"""

STORE_SKU_BASELINE_LEADERBOARD_SQL = f"""
WITH {DISTINCT_SKU_ROWS},
sku_series AS (SELECT StoreID, SKUID, Date, sum(UnitsSold)::DOUBLE AS y FROM sku GROUP BY StoreID, SKUID, Date),
{baseline_scores("sku_series", "StoreID, SKUID, ")}
SELECT StoreID, SKUID, model, mae, rmse, mape_pct,
       row_number() OVER (PARTITION BY StoreID, SKUID ORDER BY mae NULLS LAST, model)::INTEGER AS rank, n_test
FROM scores
"""

FORECAST_ACCURACY_BY_REGION_SQL = f"""
WITH board AS ({STORE_BASELINE_LEADERBOARD_SQL})
SELECT m.RegionID, b.model, count(*)::BIGINT AS n_stores, avg(b.mae) AS mean_mae,
       quantile_cont(b.mae, 0.5) AS median_mae, count(*) FILTER (WHERE b.rank = 1)::BIGINT AS wins
FROM board b JOIN store_master m ON b.StoreID = m.StoreID
GROUP BY m.RegionID, b.model
"""
