"""Fill-in-the-middle training examples: a document's middle moves behind its end.

A text is cut between units: runs of the letters A to Z, and single other characters. Units
are found on the UTF-8 bytes, eight at a time in 64-bit words: arithmetic on whole words marks
each byte that ends a unit, a running sum of marks per word finds the word that holds the
n-th unit, and the place within the word follows from the running marks of its eight bytes.
One pass serves all texts of an Arrow batch, so its cost does not depend on their lengths.

The draws come from a hash of the document's id: the same document is cut alike in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus
from tidecast.session import ship_code

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Shares in percent: documents left as they are, and examples that start with the suffix.
PLAIN_PCT, SUFFIX_FIRST_PCT = 10, 20

# Every byte 1, and the highest bit of every byte.
_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_BYTE = np.uint64(8)
# Words marked at once, to keep the working arrays small.
_BLOCK = 1 << 16


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """For each byte of all words but the last, the mark of the byte after it."""
    return (marks[:-1] >> _BYTE) | (marks[1:] << np.uint64(56))


def unit_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that ends a unit, for all words but the last."""
    folded = (words | _ONES * np.uint64(0x20)) & ~_TOPS
    from_a = folded + _ONES * np.uint64(0x80 - ord("a"))
    past_z = folded + _ONES * np.uint64(0x80 - ord("z") - 1)
    letter = from_a & ~past_z & ~words & _TOPS
    inner = words & ~(words << np.uint64(1)) & _TOPS  # 10xxxxxx: a later byte of a character
    return _TOPS & ~_next_byte(inner) & ~(letter[:-1] & _next_byte(letter))


class UnitIndex:
    """Counts and finds units in texts that follow each other in ``data``, UTF-8 bytes."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        """``ends``: where each text ends; a unit never reaches into the next text."""
        size = len(data) // 8 + 1
        padded = np.zeros((size + 1) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        self.marks = np.zeros(size + 1, "<u8")
        for i in range(0, size, _BLOCK):
            self.marks[i : min(i + _BLOCK, size)] = unit_ends(words[i : min(i + _BLOCK, size) + 1])
        as_bytes = self.marks.view(np.uint8)
        as_bytes[len(data) :] = 0
        as_bytes[ends[ends > 0] - 1] = 0x80
        self.before = np.zeros(size + 2, np.int64)
        np.cumsum(np.bitwise_count(self.marks), out=self.before[1:])

    def count(self, place: np.ndarray) -> np.ndarray:
        """How many units end before each byte ``place``."""
        word, byte = place // 8, (place % 8).astype("<u8")
        lower = (np.uint64(1) << (byte * _BYTE)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The byte after the ``number``-th unit of all texts, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        rest = (number - self.before[word]).astype("<u8")
        running = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = (running | _TOPS) - rest * _ONES
        return word * 8 + np.bitwise_count(~reached & _TOPS) + 1


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Per text its number of units ``n`` and the bytes before its middle and up to the
    middle's end. Both cuts come from draws, taken modulo ``n + 1``."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    index = UnitIndex(data, ends[ends > starts])
    before = index.count(starts)
    n = index.count(ends) - before
    draws = [d.to_numpy(zero_copy_only=False) % (n + 1) for d in (first, second)]
    cuts = []
    for units in (np.minimum(*draws), np.maximum(*draws)):
        inside, cut = units > 0, np.zeros(len(texts), np.int64)
        cut[inside] = index.find((before + units)[inside]) - starts[inside]
        cuts.append(cut)
    columns = [pa.array(c, pa.int64()) for c in (n, *cuts)]
    return pa.StructArray.from_arrays(columns, ["n", "start", "end"])


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    plain_pct: int = PLAIN_PCT,
    suffix_first_pct: int = SUFFIX_FIRST_PCT,
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row per row of ``docs``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain'.
    Empty and NULL texts stay plain, and so do texts that hold a marker themselves: every
    output can be turned back by ``restored``. A NULL id draws like an empty one. Rows with
    equal ids are cut at the same draws. Other columns of ``docs`` play no part.
    """
    ship_code(docs.sparkSession)
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)],
    )
    cut = F.arrow_udf(cut_texts, "struct<n: bigint, start: bigint, end: bigint>")
    rows = rows.withColumn("cut", cut("text", "h1", "h2"))
    held = [F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | (F.col("h3") % 100 >= 100 - plain_pct)
    spm = F.col("h4") % 100 < suffix_first_pct
    data, start, end = F.col("text").cast("binary"), F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    rows = rows.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        F.when(plain, "plain").when(spm, "spm").otherwise("psm").alias("form"),
        "text",
        F.substring(data, F.lit(1), start).cast("string").alias("prefix"),
        F.substring(data, start + 1, end - start).cast("string").alias("middle"),
        F.substring(data, end + 1, F.octet_length("text")).cast("string").alias("suffix"),
    )
    psm = F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle")
    spm = F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")
    form, moved = F.col("form"), F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"),
        F.when(form == "psm", psm).when(form == "spm", spm).otherwise(F.col("text")).alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from."""
    second = F.when(F.col(form) == "psm", SUFFIX).otherwise(PREFIX)
    data = F.col(output)
    at_second, at_middle = F.locate(SUFFIX, data), F.locate(MIDDLE, data)
    at_second = F.when(F.col(form) == "psm", at_second).otherwise(F.locate(PREFIX, data))
    size = F.length(second)
    head = F.substring(data, F.lit(len(PREFIX) + 1), at_second - len(PREFIX) - 1)
    tail = F.substring(data, at_second + size, at_middle - at_second - size)
    middle = F.substring(data, at_middle + len(MIDDLE), F.length(data))
    return (
        F.when(F.col(form) == "psm", F.concat(head, middle, tail))
        .when(F.col(form) == "spm", F.concat(tail, middle, head))
        .otherwise(data)
    )


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text
    rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, data_dir))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
