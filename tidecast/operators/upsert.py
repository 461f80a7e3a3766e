"""Keyed upserts: the latest version of each key replaces every older row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns
    break ties). A grouped ``max_by`` that aggregates partially before the shuffle,
    so a key with many versions never gathers them in one place."""
    value_cols = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order])).alias("_b")
    )
    return best.select(*keys, *[F.col("_b")[c].alias(c) for c in value_cols]).select(*rows.columns)


def upsert(base: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` rows whose key has no winner, unchanged and with their repeats, plus
    the winners. The anti join sends only the winners' keys across the cluster when
    they are small (broadcast), and shuffles both sides by key otherwise."""
    kept = base.join(winners.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(winners.select(*base.columns))
