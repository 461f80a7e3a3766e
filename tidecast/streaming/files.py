"""Parquet files as a stream of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files that wait are taken in batches of about this size. Every batch runs tasks on all partitions
# of the state, so many small batches cost more than the rows they bring.
BATCH_BYTES = 1 << 30


def parquet_stream(spark: SparkSession, schema: T.StructType, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The files matching ``path`` as a stream, in batches by size or of ``files_per_batch`` files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
