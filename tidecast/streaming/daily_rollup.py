"""Streaming chain-level daily totals that absorb late rows for earlier dates.

Store-day files arrive as a stream in any order. A native streaming aggregate keeps
running sums per date and store, so a batch that holds one single day is still spread
over all tasks and the state of a key has a fixed size. No watermark is set, so a row for
any earlier date still counts. Each batch writes the new sums of the keys it touched to
``updates/batch=<id>``; the current table sums the latest update of every key to dates.
A replayed batch overwrites its own output, and state is restored from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.upsert import latest_per_key
from tidecast.session import work_folder
from tidecast.sources.tables import STORE_DAILY_SCHEMA, nan_to_null
from tidecast.streaming.files import parquet_stream

KEYS = ["Date", "StoreID"]


def store_day_totals(rows: DataFrame) -> DataFrame:
    """Running sums and row counts per date and store; missing values add nothing."""
    return rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum(nan_to_null("StoreNetSales")), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("StoreUnits"), F.lit(0)).alias("units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def run_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str = "store_daily.parquet*",
    files_per_batch: int | None = None,
) -> str:
    """Consume every store-day file available now; returns the output folder.

    ``pattern`` matches files or folders of part files in ``source_dir``. Rerun with the
    same ``out_dir`` to resume."""
    out = (out_dir or work_folder(spark, "daily-rollup")).rstrip("/")
    source = parquet_stream(spark, STORE_DAILY_SCHEMA, f"{(source_dir or data_dir).rstrip('/')}/{pattern}", files_per_batch)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    query = (
        store_day_totals(source)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per date, from the latest sums of every date and store."""
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/updates")
    return (
        latest_per_key(updates, KEYS, ["batch"])
        .groupBy("Date")
        .agg(
            F.sum("sales").alias("ChainNetSales"),
            F.sum("units").alias("ChainUnits"),
            F.sum("n_rows").alias("n_rows"),
            F.count("StoreID").alias("n_stores"),
        )
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain daily sales and unit totals maintained while store-day files stream in."""
    return read_totals(spark, run_daily_rollup(spark, data_dir))


# DuckDB SQL of the final table, equal to the batch computation.
STREAM_DAILY_ROLLUP_SQL = """
SELECT Date, coalesce(sum(CASE WHEN isnan(StoreNetSales) THEN NULL ELSE StoreNetSales END), 0)::DOUBLE AS ChainNetSales,
       coalesce(sum(StoreUnits), 0)::BIGINT AS ChainUnits, count(*)::BIGINT AS n_rows,
       count(DISTINCT StoreID)::BIGINT AS n_stores
FROM store_daily GROUP BY Date
"""
