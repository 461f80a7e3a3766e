"""Reading the corpus and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.session import work_folder
from tidecast.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and every
    later pass sees the same rows. Parquet keeps the passes columnar, and its known
    size lets Spark decide by itself which side of a join is small enough to broadcast.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
