"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths is planned centrally. It has at most as many rows as
a sequence has tokens, however large the corpus is:

1. Exact complements: for the longest length left, the gap in its sequence is looked up
   among single lengths, then sums of two, then sums of three. A combination that fills
   the gap exactly is used as often as all of its lengths are available.
2. Best fit: what has no exact complement goes, longest first, where it leaves the least room.

The plan says how many sequences hold which lengths. Pieces are numbered within each length:
every task numbers its own while it makes them, and the counts of the tasks before it are
added. A piece's number gives its place, so token ids never move between machines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus, stored
from tidecast.llm.tokens import WordEncoder, tokenizer_file
from tidecast.session import ship_code

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Most counts of pieces, per task and length, that are sent to every executor: about 20 MB.
SENT_COUNTS = 500_000
# Bytes of token ids that a Python worker hands over at once.
HANDED_OVER = 4_000_000


def _complement(left: np.ndarray, gap: int, parts: int) -> tuple[int, ...] | None:
    """``parts`` available lengths, longest first, that sum to ``gap``."""
    if parts == 1:
        return (gap,) if left[gap] else None
    for a in np.flatnonzero(left[:gap])[::-1]:
        if a * parts < gap:
            return None
        left[a] -= 1
        rest = _complement(left, gap - int(a), parts - 1) if parts > 2 else None
        if parts == 2 and left[gap - a]:
            rest = (gap - int(a),)
        left[a] += 1
        if rest:
            return (int(a), *rest)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled that way."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    residual = np.zeros_like(left)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            found = next((f for k in (1, 2, 3) if (f := _complement(left, capacity - length, k))), None)
            left[length] += 1
            if found is None:
                residual[length], left[length] = left[length], 0
                break
            combination = (length, *found)
            times = min(int(left[x]) // combination.count(x) for x in combination)
            for x in combination:
                left[x] -= times
            plan.append((combination, times))

    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(residual)[::-1].tolist():
        n = int(residual[length])
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                fit = capacity // length
                whole, rest = divmod(n, fit)
                for lengths, times in (((length,) * fit, whole), ((length,) * rest, int(rest > 0))):
                    if times:
                        open_by_gap.setdefault(capacity - sum(lengths), []).append((lengths, times))
                break
            lengths, times = open_by_gap[gap].pop()
            used = min(n, times)
            if times > used:
                open_by_gap[gap].append((lengths, times - used))
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            open_by_gap.setdefault(gap - length, []).append(((*lengths, length), used))
            n -= used
    return plan + [x for group in open_by_gap.values() for x in group]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, the runs of pieces that the plan places alike: number of the first piece,
    sequence of the first piece, offset in the sequence. Later pieces take the next sequences."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    numbered: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = numbered.get(length, 0)
            runs.setdefault(length, []).append((first, sequence, offset))
            numbered[length] = first + times
            offset += length
        sequence += times
    return {length: np.array(found, np.int64) for length, found in runs.items()}


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize whole texts, end each with the id 0 and cut only those longer than ``capacity``.

    Returns ``(id, piece, start, length, nth, ids)`` per piece; ``ids`` holds little-endian
    unsigned 32-bit numbers, ``nth`` counts the pieces of equal length that the same task made
    before. A NULL text counts as empty and gives the end mark alone.
    """

    columns = ["id", "piece", "start", "length", "nth", "ids"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        made: Counter[int] = Counter()
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch["id"].astype("Int64").to_numpy(object), batch["text"], strict=True):
                ids = encoder.encode(text or "") + end
                for start in range(0, len(ids) // 4, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((key, start // capacity, start, length, made[length], part))
                    made[length] += 1
                size += len(ids)
                if size > HANDED_OVER:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    ship_code(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id long, piece int, start long, length long, nth long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` comes from ``token_pieces``: ``length`` is from 1 to ``capacity``, and ``nth``
    numbers the pieces of one length in a partition from 0. Other columns are carried.
    Sequences are gapless from offset 0 and never longer than ``capacity``. Equal rows are
    packed one by one.
    """
    pieces = stored(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    made = stored(pieces.groupBy("length", "_part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = made.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    if made.count() <= SENT_COUNTS:
        earlier = F.broadcast(earlier)
    numbered = pieces.join(earlier, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("nth"))

    # At most one row per length, so its size is bounded by the capacity.
    runs = [(length, found.tolist()) for length, found in places.items()]
    runs = pieces.sparkSession.createDataFrame(runs, "length long, _runs array<array<long>>")
    numbered = numbered.join(F.broadcast(runs), "length")
    run = F.element_at(F.filter("_runs", lambda r: r[0] <= F.col("_rank")), -1)
    placed = numbered.withColumn("_run", run)
    return placed.select(
        *pieces.drop("_part", "nth").columns,
        (F.col("_run")[1] + F.col("_rank") - F.col("_run")[0]).alias("sequence_id"),
        F.col("_run")[2].alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True
) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces into as few sequences as the plan finds.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` and, with
    ``keep_ids``, the token ids of each piece. Sorting a sequence's pieces by offset and
    joining their ids gives the sequence.
    """
    pieces = token_pieces(docs, tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), capacity=capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    placed = pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity).withColumnRenamed("id", "doc_id")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(*columns, *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, data_dir), keep_ids=False)
