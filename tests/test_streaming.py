"""Streaming jobs: any batching, a stop and restart in the middle, and re-sent
records all end in the batch result."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidecast.plans.feed import merge_feed, parsed_feed
from tidecast.sources import read_store_daily
from tidecast.streaming import daily_rollup, feed_quality, feed_upsert


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    rows = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _split(src: str, dest: str, prefix: str, n: int, sort_key: str | None = None) -> list[str]:
    """Write ``src`` as ``n`` parquet files ``<prefix>-<i>.parquet`` in ``dest``."""
    table = pq.read_table(src)
    if sort_key:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_key, "descending")]))
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(dest, f"{prefix}-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed_parts(sf001):
    staging = tempfile.mkdtemp(prefix="tidecast-feed-parts-")
    return _split(os.path.join(sf001, "store_daily_feed.parquet"), staging, "store_daily_feed", 3)


def test_feed_upsert_survives_restart_and_matches_batch(spark, sf001, feed_parts):
    source = tempfile.mkdtemp(prefix="tidecast-feed-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-feed-out-"), "run")
    for p in feed_parts[:2]:
        shutil.copy(p, source)
    feed_upsert.run_feed_upsert(spark, sf001, out, source_dir=source)
    shutil.copy(feed_parts[2], source)
    feed_upsert.run_feed_upsert(spark, sf001, out, source_dir=source)
    expected = merge_feed(read_store_daily(spark, sf001, nan_as_null=False), parsed_feed(spark, sf001))
    merged = feed_upsert.read_merged(spark, out)
    assert _rows(merged) == _rows(expected)
    # re-sending a file with identical content changes nothing
    resent = os.path.join(source, "store_daily_feed-resent.parquet")
    shutil.copy(feed_parts[0], resent)
    feed_upsert.run_feed_upsert(spark, sf001, out, source_dir=source)
    assert _rows(feed_upsert.read_merged(spark, out)) == _rows(expected)


def test_daily_rollup_stream_handles_late_rows_and_restart(spark, sf001):
    staging = tempfile.mkdtemp(prefix="tidecast-sd-parts-")
    # newest dates first, so later files carry rows for dates already seen
    parts = _split(os.path.join(sf001, "store_daily.parquet"), staging, "store_daily", 3, sort_key="Date")
    source = tempfile.mkdtemp(prefix="tidecast-sd-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-sd-out-"), "run")
    shutil.copy(parts[0], source)
    daily_rollup.run_daily_rollup(spark, sf001, out, source_dir=source, pattern="store_daily-*.parquet")
    for p in parts[1:]:
        shutil.copy(p, source)
    daily_rollup.run_daily_rollup(spark, sf001, out, source_dir=source, pattern="store_daily-*.parquet")
    got = {r["Date"]: r for r in daily_rollup.read_totals(spark, out).collect()}
    from pyspark.sql import functions as F

    sd = read_store_daily(spark, sf001)
    want = sd.groupBy("Date").agg(
        F.coalesce(F.sum("StoreNetSales"), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum("StoreUnits"), F.lit(0)).alias("u"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("StoreID").alias("k"),
    )
    want = {r["Date"]: r for r in want.collect()}
    assert got.keys() == want.keys()
    for d, r in want.items():
        g = got[d]
        assert g["ChainNetSales"] == pytest.approx(r["s"], rel=1e-9)
        assert (g["ChainUnits"], g["n_rows"], g["n_stores"]) == (r["u"], r["n"], r["k"])


def test_feed_quality_stream_counts_every_arrival(spark, sf001, feed_parts):
    source = tempfile.mkdtemp(prefix="tidecast-fq-src-")
    for p in feed_parts:
        shutil.copy(p, source)
    shutil.copy(feed_parts[1], os.path.join(source, "store_daily_feed-resent.parquet"))
    out = feed_quality.run_feed_quality(spark, sf001, source_dir=source)
    got = {r["source_file"]: tuple(r)[1:] for r in feed_quality.read_quality(spark, out).collect()}
    parts = [spark.read.parquet(p) for p in feed_parts + [feed_parts[1]]]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    from tidecast.sources import read_table
    from tidecast.sources.feed import parse_feed

    want_df = feed_quality.file_quality(parse_feed(union, read_table(spark, sf001, "store_master")))
    want = {r["source_file"]: tuple(r)[1:] for r in want_df.collect()}
    assert got == want


@pytest.fixture()
def folder_tables(sf0001):
    """Tables stored as folders of part files. The first feed file has only rows that are
    made invalid for the test."""
    root = tempfile.mkdtemp(prefix="tidecast-folders-")
    for name in ("store_daily", "store_daily_feed", "store_master"):
        folder = os.path.join(root, f"{name}.parquet")
        os.mkdir(folder)
        _split(os.path.join(sf0001, f"{name}.parquet"), folder, "part", 3)
    feed = os.path.join(root, "store_daily_feed.parquet")
    first = pq.read_table(os.path.join(feed, "part-0.parquet"))
    at = first.schema.get_field_index("StoreID")
    broken = first.set_column(at, first.schema.field(at), pa.array(["none"] * len(first), first.schema.field(at).type))
    pq.write_table(broken, os.path.join(feed, "part-0.parquet"))
    for i in range(3):
        os.utime(os.path.join(feed, f"part-{i}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    return root


def test_streams_read_tables_stored_as_folders(spark, sf0001, folder_tables):
    merged = merge_feed(read_store_daily(spark, folder_tables, nan_as_null=False), parsed_feed(spark, folder_tables))
    assert _rows(feed_upsert.stream_feed_upsert(spark, folder_tables)) == _rows(merged)
    counts = {r["source_file"]: tuple(r)[1:] for r in feed_quality.file_quality(parsed_feed(spark, folder_tables)).collect()}
    found = feed_quality.stream_feed_quality_counts(spark, folder_tables)
    assert {r["source_file"]: tuple(r)[1:] for r in found.collect()} == counts
    totals = daily_rollup.stream_daily_rollup(spark, folder_tables).select("Date", "ChainUnits", "n_rows", "n_stores")
    whole = daily_rollup.stream_daily_rollup(spark, sf0001).select("Date", "ChainUnits", "n_rows", "n_stores")
    assert _rows(totals) == _rows(whole)


def test_small_files_share_a_batch(spark, folder_tables, scratch):
    runs = {"updates": (daily_rollup.run_daily_rollup, feed_quality.run_feed_quality), "quarantine": (feed_upsert.run_feed_upsert,)}
    for written, jobs in runs.items():
        for run in jobs:
            out = run(spark, folder_tables, os.path.join(scratch, run.__name__))
            assert [f for f in os.listdir(os.path.join(out, written)) if f.startswith("batch=")] == ["batch=0"]


def test_feed_upsert_takes_a_first_batch_of_invalid_rows_alone(spark, folder_tables):
    merged = merge_feed(read_store_daily(spark, folder_tables, nan_as_null=False), parsed_feed(spark, folder_tables))
    out = feed_upsert.run_feed_upsert(spark, folder_tables, files_per_batch=1)
    assert _rows(feed_upsert.read_merged(spark, out)) == _rows(merged)
