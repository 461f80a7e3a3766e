"""Load store-day sales from CSV exports whose columns differ in order and number.

Spark's reader takes the header of one file for all files of a folder. Here each file is bound
by its own header: files are sorted by their header line, and those with equal headers are read
together, with declared types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.session import work_folder
from tidecast.sources.tables import STORE_DAILY_SCHEMA, missing_as_null

# Header lines read at the same time.
READERS = 16


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of ``path`` by their header, as lists of trimmed column names. Empty files have
    none and are left out. Only the start of each file is read."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]

    def header(file: str) -> tuple[str, ...]:
        # Spark's own parser, so that quoted names come out right.
        first = spark.read.option("header", False).csv(file).head()
        return tuple((name or "").strip().lstrip("\ufeff") for name in first) if first else ()

    with ThreadPoolExecutor(READERS) as pool:
        headers = list(pool.map(header, files))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, headers, strict=True):
        if names:
            found.setdefault(names, []).append(file)
    return found


def _typed(name: str, kind: T.DataType) -> F.Column:
    """A field as its type, NULL where it is empty or doesn't parse. Dates are yyyy-MM-dd."""
    text = F.trim(F.col(name))
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast(kind))
    return text.try_cast(kind)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The store-day rows of all CSV files in ``path``, typed as the store-day table.

    Columns are found by name; others are ignored and missing ones NULL. A value that doesn't
    parse as its column's type is NULL, and so is NaN. Repeated lines stay."""
    rows = spark.createDataFrame([], STORE_DAILY_SCHEMA)
    for names, files in csv_layouts(spark, path).items():
        # The first of several columns of one name counts; the names only mark positions.
        positions = {name: f"c{i}" for i, name in reversed(list(enumerate(names)))}
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        raw = spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(files)
        columns = [
            (_typed(positions[f.name], f.dataType) if f.name in positions else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in STORE_DAILY_SCHEMA.fields
        ]
        rows = rows.unionByName(raw.select(*columns))
    return missing_as_null(rows)


def load_sales_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the exports in ``path``, write them as a typed Parquet table to ``out`` (by default a
    new folder beside the checkpoints) and return that table."""
    out = out or work_folder(spark, "store-daily")
    read_sales_csv(spark, path).write.mode("errorifexists").parquet(out)
    return spark.read.schema(STORE_DAILY_SCHEMA).parquet(out)
