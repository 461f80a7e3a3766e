"""Benchmark passages in training documents, verbatim or with other numbers, names and units.

Texts become templates: small letters, no punctuation, and a typed placeholder for each
number, name and unit of measure. Windows of template words are hash-joined between
documents and benchmark; a window of mostly placeholders is joined together with the words
beside it. Items too short for that are looked up whole, with their own values. Where windows of a document and an item meet in the same order, their
placeholders must agree: within this passage, one value of the item always stands where the
document has one and the same value. Chance matches of templates fail this; a question with exchanged values passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.shingles import range_hashes, text_bytes, word_bounds, word_hashes
from tidecast.llm.tables import read_corpus, stored
from tidecast.session import ship_code

WINDOW_WORDS = 5
# Words that must be no placeholders in a window and what is compared beside it.
PLAIN_WORDS = 3
# Items of fewer written words are looked up nowhere: a single word is no question.
SHORTEST_ITEM = 2
# An item leaks when one passage shares this share of its words, or this many of them.
LEAKED_SHARE = 0.8
LEAKED_WORDS = 13
# A passage ends where more words than these in a row are not shared.
LONGEST_GAP = 10
# Size of the bitmap that tells tasks which windows may be in the benchmark: 2 MB.
BITMAP_BITS = 24

# Units of measure that questions are restated in.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons
ml l liter liters litre litres gallon gallons ms s sec second seconds min minute minutes h hour hours day days week
weeks month months year years mph kmh kph percent dollar dollars euro euros cent cents usd eur degree degrees""".split()

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_SEPARATES = ~(_DIGIT | _UPPER | _LOWER | (_BYTES >= 128))
_ENDS_SENTENCE = np.isin(_BYTES, [ord(c) for c in '.!?:;"\n'])
_WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _hashed(words: list[str]) -> np.ndarray:
    raw = text_bytes(" ".join(words))
    return np.sort(word_hashes(raw, *word_bounds(raw)))


_UNIT_HASHES = _hashed(UNITS)


def template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The template of a text and what each of its words was: two arrays of hashes.

    A number is a word that starts with a digit; numbers next to each other, such as the
    parts of 1,234.5, are one. A name starts with a capital and goes on in small letters
    within a sentence.
    """
    raw = text_bytes(text)
    starts, ends = word_bounds(raw, _SEPARATES)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    values = word_hashes(raw, starts, ends)
    first = raw[starts]
    number = _DIGIT[first]
    second = raw[np.minimum(starts + 1, len(raw) - 1)]
    name = _UPPER[first] & _LOWER[second] & (ends - starts > 1)
    if name.any():
        stops = np.concatenate(([0], np.cumsum(_ENDS_SENTENCE[raw])))
        name[0] = False
        name[1:] &= stops[starts[1:]] == stops[ends[:-1]]
    unit = np.zeros(len(values), bool)
    if number.any():
        unit[1:] = number[:-1] & np.isin(values[1:], _UNIT_HASHES)
    words = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, values)))
    single = np.ones(len(words), bool)
    single[1:] = ~(number[1:] & number[:-1])
    if single.all():
        return words, values
    return words[single], np.add.reduceat(values, np.flatnonzero(single))


def template_windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of a template, and where the windows start.

    A window with too few plain words is hashed with the words after it, and again with
    those before it, up to the plain word that makes them enough.
    """
    at = np.arange(max(0, len(words) - WINDOW_WORDS + 1))
    plain = np.flatnonzero(words > _UNIT)
    if not len(at) or len(plain) < PLAIN_WORDS:
        return np.empty(0, np.uint64), at[:0]
    before = np.concatenate(([0], np.cumsum(words > _UNIT)))
    last = before[at] + PLAIN_WORDS - 1
    ahead = last < len(plain)
    ends = np.maximum(at[ahead] + WINDOW_WORDS, plain[last[ahead]] + 1)
    first = before[at + WINDOW_WORDS] - PLAIN_WORDS
    back = (first >= 0) & (plain[np.maximum(first, 0)] < at)
    starts = np.concatenate((at[ahead], plain[first[back]]))
    ends = np.concatenate((ends, at[back] + WINDOW_WORDS))
    return range_hashes(words, starts, ends), np.concatenate((at[ahead], at[back]))


def written_words(text: str) -> np.ndarray:
    """Hashes of the words of a text, each followed by the sign between it and the next if
    both are numbers, else by 0: 48 + 27 and 48 - 27 differ."""
    raw = text_bytes(text)
    starts, ends = word_bounds(raw, _SEPARATES)
    out = np.zeros(2 * len(starts), np.uint64)
    if len(starts):
        out[::2] = word_hashes(raw, starts, ends)
        number = _DIGIT[raw[starts]]
        solid = np.maximum.accumulate(np.where(_WHITE[raw], 0, np.arange(len(raw))))[starts[1:] - 1]
        out[1:-1:2] = np.where(number[1:] & number[:-1] & (solid >= ends[:-1]), raw[solid], 0)
    return out


def whole_windows(written: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words of ``written_words``."""
    starts = np.arange(0, len(written) - 2 * size + 1, 2)
    return range_hashes(written, starts, starts + 2 * size - 1)


def _slots(words: np.ndarray, values: np.ndarray, at: int) -> list[int]:
    """Values of the placeholders in the window at ``at``."""
    window = slice(at, at + WINDOW_WORDS)
    return values[window][words[window] <= _UNIT].view(np.int64).tolist()


_WINDOWS = "id long, at int, size int, word_count int, window long, slots array<long>"


def _item_windows(text: str) -> list[tuple]:
    words, values = template(text)
    found, at = template_windows(words)
    if len(found):
        slots = [_slots(words, values, i) for i in at]
        return [(i, WINDOW_WORDS, len(words), w, s) for i, w, s in zip(at, found.view(np.int64), slots, strict=True)]
    written = written_words(text)
    size = len(written) // 2
    return [(0, size, size, whole_windows(written, size).view(np.int64)[0], [])] if size >= SHORTEST_ITEM else []


def _document_windows(text: str, bitmap: np.ndarray, sizes: list[int]) -> list[tuple]:
    """The windows of a text that ``bitmap`` has, and its runs of ``sizes`` words."""

    def known(found: np.ndarray) -> np.ndarray:
        bit = found >> np.uint64(64 - BITMAP_BITS)
        return np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)

    words, values = template(text)
    found, at = template_windows(words)
    hit = known(found)
    rows = [(at[i], WINDOW_WORDS, len(words), found[i].view(np.int64), _slots(words, values, at[i])) for i in hit]
    written = written_words(text) if sizes else None
    for size in sizes:
        found = whole_windows(written, size)
        rows += [(i, size, len(words), found[i].view(np.int64), []) for i in known(found)]
    return rows


def _window_rows(texts: DataFrame, windows_of: Callable[[str], list[tuple]]) -> DataFrame:
    """One row for each of the windows of ``texts(id, text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *row) for k, text in zip(batch["id"], batch["text"], strict=True) for row in windows_of(text)]
            yield pd.DataFrame(rows, columns=["id", "at", "size", "word_count", "window", "slots"])

    ship_code(texts.sparkSession)
    return texts.filter("id is not null and text is not null").mapInPandas(run, _WINDOWS)


def _bitmap(windows_of_items: DataFrame) -> np.ndarray:
    """A bit for each window hash that occurs; its size is fixed, however large the benchmark."""
    bit = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    byte = windows_of_items.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(window, {64 - BITMAP_BITS}) & 7 as int))")).alias("bits")
    )
    found = byte.toPandas()
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    out[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return out


def _covered(windows: Column) -> Column:
    """How many words of the item ``windows(at, size)`` cover."""
    words = F.transform(windows, lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))
    return F.size(F.array_distinct(F.flatten(words)))


@dataclass
class _Run:
    """Windows that a document and an item share at one distance: where the first and the
    last start in both, the item words covered, and the document's value for each item value."""

    place: int
    at: int
    last_place: int
    last_at: int
    last_size: int
    covered: int
    values: dict[int, int]

    def agrees(self, values: dict[int, int]) -> bool:
        return all(self.values.get(of_item, value) == value for of_item, value in values.items())

    def leads_to(self, other: _Run) -> bool:
        """Whether ``other`` can go on with the same passage after a few other words."""
        step, item_step = other.place - self.last_place, other.at - self.last_at
        near = step > 0 and item_step > 0 and max(step, item_step) <= self.last_size + LONGEST_GAP
        return near and self.agrees(other.values)


def _runs(hits: list[dict]) -> list[_Run]:
    runs: list[_Run] = []
    for hit in sorted(hits, key=lambda h: (h["place"] - h["at"], h["place"])):
        place, at, size = hit["place"], hit["at"], hit["size"]
        slots = set(zip(hit["of_item"], hit["slots"], strict=True))
        values = dict(slots)
        if len(values) < len(slots):
            continue
        run = runs[-1] if runs else None
        beside = run and run.place - run.at == place - at and place - run.last_place <= size + LONGEST_GAP
        if beside and run.agrees(values):
            run.covered += min(size, at - run.last_at)
            run.last_place, run.last_at = place, at
            run.values.update(values)
        else:
            runs.append(_Run(place, at, place, at, size, size, values))
    return runs


def longest_passage(hits: list[dict]) -> tuple[int, bool]:
    """How many item words the longest passage with agreeing placeholders covers, and whether
    it is verbatim. ``hits`` are the windows that one document and one item share."""
    best = (0, False)
    passages: list[_Run] = []
    for run in sorted(_runs(hits), key=lambda r: r.place):
        passages = [p for p in passages if run.place - p.last_place <= p.last_size + LONGEST_GAP]
        longest = run
        for before in passages:
            if before.leads_to(run):
                covered = before.covered + run.covered - max(0, before.last_at + before.last_size - run.at)
                if covered > longest.covered:
                    ends = (run.last_place, run.last_at, run.last_size)
                    longest = _Run(before.place, before.at, *ends, covered, before.values | run.values)
        passages.append(longest)
        best = max(best, (longest.covered, all(k == v for k, v in longest.values.items())))
    return best


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a document and an item with a long enough passage."""
    for batch in batches:
        rows = []
        for pair in batch.to_pylist():
            hits, needed = pair.pop("hits"), pair.pop("needed")
            covered, verbatim = longest_passage(hits)
            if covered < needed:
                covered, verbatim = longest_passage([h for h in hits if h["slots"] == h["of_item"]])
            if covered >= needed:
                rows.append(pair | {"covered_words": covered, "restated": not verbatim})
        yield pa.RecordBatch.from_pylist(rows, _LEAKS)


_LEAKS = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "covered_words": pa.int32(), "item_words": pa.int32(), "restated": pa.bool_()}
)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Pairs of documents and benchmark items whose passage the document holds.

    Returns ``(doc_id, item_id, covered_words, item_words, restated)``; ``restated`` tells
    that placeholders hold other values than in the benchmark. Clean documents have no row.
    NULL and empty texts, and items of a single word, match nothing. Items without a window,
    such as short sums, must stand in the document with their own values. Repeated rows
    count once. ``benchmark`` has its text in ``text``; other columns are ignored.
    """
    items = _window_rows(benchmark.select(F.col(item_col).cast("long").alias("id"), "text"), _item_windows)
    items = stored(items.distinct(), "benchmark-windows")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bitmap = _bitmap(items)
    sizes = [r["size"] for r in items.filter("size = word_count and at = 0").select("size").distinct().collect()]
    found = _window_rows(texts, lambda text: _document_windows(text, bitmap, sizes))
    item = items.select("window", F.col("id").alias("item_id"), "at", "size", "word_count", F.col("slots").alias("of_item"))
    met = found.select("window", F.col("id").alias("doc_id"), F.col("at").alias("place"), "slots").join(item, "window")
    met = stored(met.drop("window").distinct(), "benchmark-hits")

    pairs = met.groupBy("doc_id", "item_id").agg(
        _covered(F.collect_set(F.struct("at", "size"))).alias("covered_words"),
        F.max("word_count").alias("item_words"),
        F.collect_list(F.struct("place", "at", "size", "slots", "of_item")).alias("hits"),
    )
    needed = F.least(F.lit(LEAKED_WORDS), F.ceil(LEAKED_SHARE * F.col("item_words")))
    # Most pairs share too few words wherever they stand.
    pairs = pairs.withColumn("needed", needed).filter("covered_words >= needed")
    return pairs.mapInArrow(_judged, "doc_id long, item_id long, covered_words int, item_words int, restated boolean")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which passages of the benchmark, verbatim or restated."""
    return benchmark_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
