"""Streaming validity counts of the late-record feed per export file.

A native streaming aggregation keyed by ``source_file`` (state in the checkpoint's
state store); every micro-batch writes the new counts of the files it touched to
``updates/batch=<id>`` and the current table is the latest update per file. Re-sent
rows are counted each time they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.upsert import latest_per_key
from tidecast.plans.feed import PARSED_FEED_CTE
from tidecast.session import work_folder
from tidecast.sources import read_table
from tidecast.sources.feed import parse_feed
from tidecast.streaming.feed_upsert import feed_stream

COLUMNS = ["source_file", "n_rows", "n_valid", "n_invalid", "first_received", "last_received"]


def file_quality(parsed: DataFrame) -> DataFrame:
    """Per export file: rows, valid and invalid rows, first and last arrival."""
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if("is_valid").cast("bigint").alias("n_valid"),
        F.count_if(~F.col("is_valid")).cast("bigint").alias("n_invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def run_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str = "store_daily_feed*.parquet",
    files_per_batch: int | None = None,
) -> str:
    """Consume every feed file available now; returns the output folder. Rerun with
    the same ``out_dir`` to resume from the checkpoint."""
    out = (out_dir or work_folder(spark, "feed-quality")).rstrip("/")
    parsed = parse_feed(feed_stream(spark, source_dir or data_dir, pattern, files_per_batch), read_table(spark, data_dir, "store_master"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    query = (
        file_quality(parsed)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def read_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/updates")
    return latest_per_key(updates, ["source_file"], ["batch"]).select(*COLUMNS)


def stream_feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid feed records per export file, counted as the feed streams in."""
    return read_quality(spark, run_feed_quality(spark, data_dir))


# DuckDB SQL of the final table (validity as in the feed parser's reference SQL).
STREAM_FEED_QUALITY_COUNTS_SQL = f"""
WITH {PARSED_FEED_CTE}
SELECT source_file, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed GROUP BY source_file
"""
