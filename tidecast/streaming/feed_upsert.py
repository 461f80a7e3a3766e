"""Streaming merge of the late-record feed into the store-day table.

Feed files are read as a stream. Each micro-batch, identified by its batch id:

1. parses and validates its rows (a stream-static join with the store master);
2. writes its invalid rows to ``quarantine/batch=<id>``;
3. writes its valid rows to ``candidates/batch=<id>``, partitioned by month
   (``load_month``);
4. rebuilds only the months it touched in ``merged/`` (dynamic partition
   overwrite): store-day rows of those months whose key has no candidate, plus the
   latest candidate per key over all batches so far.

Outputs of a batch depend only on the immutable inputs and on earlier batches'
candidate files, so a batch replayed after a crash rewrites exactly what it wrote
before: progress lives in the checkpoint, nothing is applied twice or lost, and no
row is dropped for arriving late. The first batch writes every month, so the
merged table always covers the whole store-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.calendar import month_start
from tidecast.operators.upsert import latest_per_key, upsert
from tidecast.plans.feed import UPSERT_FEED_INTO_STORE_DAILY_SQL
from tidecast.session import work_folder
from tidecast.sources import STORE_DAILY_COLUMNS, read_store_daily, read_table
from tidecast.sources.feed import parse_feed, quarantine
from tidecast.sources.tables import STORE_DAILY_FEED_SCHEMA, STORE_DAILY_SCHEMA
from tidecast.streaming.files import parquet_stream

KEYS = ["Date", "StoreID"]
ARRIVAL_ORDER = ["received_at", "feed_row_id"]
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed_row_id", T.LongType()),
        *STORE_DAILY_SCHEMA.fields,
        T.StructField("batch", T.LongType()),
        T.StructField("load_month", T.DateType()),
    ]
)


def feed_stream(
    spark: SparkSession, source_dir: str, pattern: str = "store_daily_feed*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The feed files of ``source_dir``, or folders of part files, matching ``pattern`` as a stream."""
    return parquet_stream(spark, STORE_DAILY_FEED_SCHEMA, f"{source_dir.rstrip('/')}/{pattern}", files_per_batch)


class FeedUpsertBatch:
    """The per-batch work of the streaming merge (see the module docstring)."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out_dir.rstrip("/")
        self.store_master = read_table(spark, data_dir, "store_master")

    @property
    def merged_path(self) -> str:
        return f"{self.out}/merged"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch, self.store_master).persist()
        try:
            quarantine(parsed).write.mode("overwrite").parquet(f"{self.out}/quarantine/batch={batch_id}")
            valid = parsed.where("is_valid").select(*ARRIVAL_ORDER, *STORE_DAILY_COLUMNS)
            valid = valid.withColumn("load_month", month_start("Date"))
            valid.write.mode("overwrite").partitionBy("load_month").parquet(f"{self.out}/candidates/batch={batch_id}")
            months = [r[0] for r in valid.select("load_month").distinct().collect()]
        finally:
            parsed.unpersist()
        self._rebuild(batch_id, None if batch_id == 0 else months)

    def _candidates(self, batch_id: int) -> DataFrame:
        # A declared schema, since batches of invalid rows alone leave no file to infer one from.
        rows = self.spark.read.schema(CANDIDATE_SCHEMA).parquet(f"{self.out}/candidates")
        return rows.where(F.col("batch") <= batch_id)

    def _rebuild(self, batch_id: int, months: list | None) -> None:
        if months == []:
            return
        base = read_store_daily(self.spark, self.data_dir, nan_as_null=False)
        if months is not None:  # a plain range of dates reaches the scan, the months do not
            base = base.where(F.col("Date").between(F.lit(min(months)), F.last_day(F.lit(max(months)))))
        base = base.withColumn("load_month", month_start("Date"))
        cands = self._candidates(batch_id)
        if months is not None:
            base = base.where(F.col("load_month").isin(months))
            cands = cands.where(F.col("load_month").isin(months))
        winners = latest_per_key(cands.select(*ARRIVAL_ORDER, *STORE_DAILY_COLUMNS), KEYS, ARRIVAL_ORDER)
        winners = winners.select(*STORE_DAILY_COLUMNS).withColumn("load_month", month_start("Date"))
        merged = upsert(base, winners, KEYS)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_month")
            .parquet(self.merged_path)
        )


def run_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str = "store_daily_feed*.parquet",
    files_per_batch: int | None = None,
) -> str:
    """Consume every feed file available now, merging batch by batch; returns the
    output folder. Run again with the same ``out_dir`` to resume from the
    checkpoint after a stop or crash, or to pick up files that arrived since."""
    out = (out_dir or work_folder(spark, "feed-upsert")).rstrip("/")
    batch = FeedUpsertBatch(spark, data_dir, out)
    query = (
        feed_stream(spark, source_dir or data_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/merged").select(*STORE_DAILY_COLUMNS)


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed as a stream to the store-day table and return the merged
    table once everything available has been consumed."""
    return read_merged(spark, run_feed_upsert(spark, data_dir))


# The merged table after the whole feed equals the batch upsert's.
STREAM_FEED_UPSERT_SQL = UPSERT_FEED_INTO_STORE_DAILY_SQL
