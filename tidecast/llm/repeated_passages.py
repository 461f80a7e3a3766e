"""Remove every passage of 200 bytes or more that occurs more than once in a corpus.

Each 200-byte string has one anchor: the 100-byte string in it with the smallest hash.
Equal strings have equal anchors, so only strings whose anchor occurs again are candidates.
Neighbouring strings mostly share one anchor and form a run, which leaves about two rows for
every hundred bytes of text.

1. Copies of whole texts are found first; one of them goes on.
2. Runs with equal bytes are repeated as a whole.
3. Where runs share an anchor but not all bytes, at the ends of a passage, their strings are
   compared one by one by hash.

No step gathers the runs of an anchor or the copies of a passage in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.shingles import MIX, powers, text_bytes
from tidecast.llm.tables import read_corpus, stored
from tidecast.session import ship_code

PASSAGE = 200
ANCHOR = 100
# Rows that a Python worker hands over at once.
ROWS_TOGETHER = 100_000

_BASE = 0xA24BAED4963EE407
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(104_729).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(2**28 - 1)  # low bits that hold a position


def _sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``raw`` follows."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return sums


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def string_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes."""
    return _mixed((sums[length:] - sums[:-length]) * powers(_BASE_INVERSE, len(sums) - length))


def anchored_runs(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte strings with one anchor: hashes of the anchor and of all bytes of the
    run, and where its first and last string start. ``raw`` holds at least 200 bytes."""
    sums = _sums(raw)
    hashes = string_hashes(sums, ANCHOR)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    wide, width = PASSAGE - ANCHOR + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: len(least) - (wide - width)], least[wide - width :])
    at = (least & _PLACE).astype(np.int64)
    last = np.append(np.flatnonzero(at[1:] != at[:-1]), len(at) - 1)
    first = np.append(0, last[:-1] + 1)
    content = _mixed((sums[last + PASSAGE] - sums[first]) * powers(_BASE_INVERSE, len(raw))[first])
    return hashes[at[last]].view(np.int64), content.view(np.int64), first, last


def _frames(found: Iterable[tuple[int, tuple[np.ndarray, ...]]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Arrays of many texts, each with its key, as frames of bounded size."""

    def frame() -> pd.DataFrame:
        keys = np.repeat(np.array([k for k, _ in parts], np.int64), [len(arrays[0]) for _, arrays in parts])
        joined = [np.concatenate(arrays) for arrays in zip(*(arrays for _, arrays in parts), strict=True)]
        return pd.DataFrame(dict(zip(columns, [keys, *joined], strict=True)))

    parts, size = [], 0
    for key, arrays in found:
        parts.append((key, arrays))
        size += len(arrays[0])
        if size >= ROWS_TOGETHER:
            yield frame()
            parts, size = [], 0
    if parts:
        yield frame()


def _candidate_runs(texts: DataFrame) -> DataFrame:
    """``(key, first, last, copies, anchored, leads)`` for runs whose anchor occurs again:
    how many runs have the same bytes and how many the same anchor. Of runs with the same
    bytes, one leads."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((k, anchored_runs(text_bytes(t))) for k, t in zip(batch["key"], batch["text"], strict=True))
            yield from _frames(found, ["key", "anchor", "content", "first", "last"])

    runs = texts.mapInPandas(run, "key long, anchor long, content long, first int, last int")
    by_anchor = Window.partitionBy("anchor")
    ordered = by_anchor.orderBy("content")
    runs = runs.select(
        "key",
        "first",
        "last",
        F.count("*").over(ordered.rangeBetween(Window.currentRow, Window.currentRow)).alias("copies"),
        F.count("*").over(by_anchor).alias("anchored"),
        F.coalesce(F.lag("content").over(ordered) != F.col("content"), F.lit(True)).alias("leads"),
    )
    return runs.filter("anchored > 1")


def _strings(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``(key, start, alone, string)``: the hash of each 200-byte string in ``runs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _frames(map(strings, *(batch[c] for c in batch.columns)), ["key", "start", "alone", "string"])

    def strings(key: int, text: str, first: np.ndarray, last: np.ndarray, alone: np.ndarray) -> tuple:
        sizes = last - first + 1
        starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = string_hashes(_sums(text_bytes(text)), PASSAGE)[starts]
        return key, (starts, np.repeat(alone, sizes), hashes.view(np.int64))

    listed = F.collect_list(F.struct("first", "last", (F.col("copies") == 1).alias("alone"))).alias("runs")
    wanted = runs.groupBy("key").agg(listed).select("key", "runs.first", "runs.last", "runs.alone")
    return texts.join(wanted, "key").mapInPandas(run, "key long, start int, alone boolean, string long")


def repeated_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(key, copies, first, last)`` for texts with repeated passages.

    ``key`` is the text's xxhash64, ``copies`` how many rows have the text if several do.
    The arrays ``first`` and ``last`` tell where ranges of repeated 200-byte strings start."""
    keyed = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    keyed = keyed.filter(F.octet_length("text") >= PASSAGE)
    copies = stored(keyed.groupBy("key").agg(F.count("*").alias("copies")).filter("copies > 1"), "copied-texts")
    texts = keyed.join(copies, "key", "left_anti").union(
        keyed.join(copies.select("key"), "key", "left_semi").dropDuplicates(["key"])
    )
    ship_code(docs.sparkSession)
    runs = stored(_candidate_runs(texts), "repeated-anchors")
    strings = _strings(texts, runs.filter("leads and anchored > copies"))
    strings = strings.withColumn("times", F.count("*").over(Window.partitionBy("string")))
    found = strings.filter("times > 1 and alone").select("key", F.col("start").alias("first"), F.col("start").alias("last"))
    found = found.union(runs.filter("copies > 1").select("key", "first", "last"))
    spans = found.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return spans.select("key", "runs.first", "runs.last").join(copies, "key", "full")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the bytes that repeated passages cover.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)``, ``kept`` being the remaining
    UTF-8 bytes. Strings are judged on the input, in the same text too, and overlaps count.
    NULL texts count as empty. A text with a copy elsewhere goes whole if it has 200 bytes.
    """

    def cut(key: object, text: str | None, copied: bool, first: np.ndarray | None, last: np.ndarray | None) -> tuple:
        raw = text_bytes(text or "")
        gone = np.full(len(raw), copied and len(raw) >= PASSAGE)
        if first is not None:
            size = len(raw) + 1
            edges = np.bincount(first, minlength=size) - np.bincount(last + PASSAGE, minlength=size)
            gone |= np.cumsum(edges[:-1]) > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return key, len(raw), int(gone.sum()), spans, raw[~gone].tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(map(cut, *(batch[c] for c in batch.columns)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stored(repeated_spans(docs, text_col), "repeated-spans")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    texts = texts.join(spans, "key", "left")
    texts = texts.select("doc_id", "text", F.col("copies").isNotNull().alias("copied"), "first", "last")
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeated passages cover, and a digest of what remains."""
    found = remove_repeats(read_corpus(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
