"""Clean a text corpus and pack it into training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it
kept and returns documents with the same columns; the last returns packed pieces.
``run`` applies them to the ``documents`` table, writing each result before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.decontamination import benchmark_leaks
from tidecast.llm.near_duplicates import near_duplicates
from tidecast.llm.packing import pack_documents
from tidecast.llm.personal_data import redact_personal_data
from tidecast.llm.tables import read_corpus, stored
from tidecast.llm.toxicity import drop_toxic, fit_toxicity


# Tells rows apart that have no doc_id or share one.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written so that every pass sees the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first row."""
    rows = _numbered(docs)
    found = near_duplicates(rows, id_col=ROW, width=5, threshold=0.8)
    dropped = found.filter("not kept").select(F.col("id").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table, verbatim or restated."""
    rows = _numbered(docs)
    leaks = benchmark_leaks(rows, read_corpus(spark, sf_dir, "benchmark"), id_col=ROW)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card, phone and account numbers by their kind."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
