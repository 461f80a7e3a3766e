"""Cut a corpus into shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id. Splitters are
found before any text moves: each round counts the exact bytes in cells of the key space
and opens only cells that still hold a wanted splitter, until every splitter is within
its tolerance. Then the documents are exchanged once, each straight to its place.

Equal texts are neighbours in this order, and a splitter goes between texts wherever the
tolerance allows it. Only a group too large for that is divided.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus, stored

SHARDS = 8
# How far a shard's end may be from its place, and that of a task's share of a shard, as
# shares of their own size.
SHARD_TOLERANCE = 0.002
TASK_TOLERANCE = 0.1
# The key bits that each round adds: first of the text's hash, then of the id's.
TEXT_BITS = (12, 24, 64)
ID_BITS = (12, 24, 64)
_LOWEST = -(2**63)


def _keys(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, Column, Column]:
    """Text key, id key and size of a document. Rows without a text have size 1."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    return F.xxhash64(text_col), F.xxhash64(F.col(id_col), F.lit(1)), size


def find_splitters(keys: DataFrame, parts: int, tasks: int) -> list[tuple[int, int]]:
    """Splitters that cut ``keys(text_key, id_key, size)`` into ``parts * tasks`` ranges.

    A range holds the keys from its splitter on. Each round collects sums for a bounded
    number of cells: at most 4096 for each splitter whose cell is still too coarse.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if total is None:
        return []
    ranges = parts * tasks
    wanted = {i: total * i / ranges for i in range(1, ranges)}
    share = {i: total / (parts if i % tasks == 0 else ranges) for i in wanted}
    slack = {i: share[i] * (SHARD_TOLERANCE if i % tasks == 0 else TASK_TOLERANCE) for i in wanted}
    found: dict[int, tuple[int, int]] = {}
    # An open cell: its key bounds so far -> bytes before it and the splitters in it.
    cells: dict[tuple[int, int], tuple[float, list[int]]] = {(_LOWEST, _LOWEST): (0.0, list(wanted))}
    levels = [("text_key", b) for b in TEXT_BITS] + [("id_key", b) for b in ID_BITS]
    done = 0
    for level, (key, bits) in enumerate(levels):
        if not cells:
            break
        outer = _floor("text_key", 64 if key == "id_key" else done), _floor("id_key", done if key == "id_key" else 0)
        rows = keys
        if level:
            names = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in cells]
            rows = keys.filter(F.struct(outer[0].alias("a"), outer[1].alias("b")).isin(names))
        inner = _floor(key, bits).alias("inner")
        sums = rows.groupBy(outer[0].alias("a"), outer[1].alias("b"), inner).agg(F.sum("size").alias("size")).collect()
        by_cell: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for r in sums:
            by_cell.setdefault((r["a"], r["b"]), []).append((r["inner"], r["size"]))
        opened: dict[tuple[int, int], tuple[float, list[int]]] = {}
        for (a, b), (before, inside) in cells.items():
            parts_of = sorted(by_cell[a, b])
            starts = [before, *(before + s for s in accumulate(size for _, size in parts_of))]
            for i in inside:
                near = min(max(bisect_left(starts, wanted[i]), 1), len(parts_of))
                place = min((near - 1, near), key=lambda n: abs(starts[n] - wanted[i]))
                cell = parts_of[near - 1][0]
                bound = (cell, _LOWEST) if key == "text_key" else (a, cell)
                last = level == len(levels) - 1
                if place < len(parts_of) and (last or abs(starts[place] - wanted[i]) <= slack[i]):
                    at = parts_of[place][0]
                    found[i] = (at, _LOWEST) if key == "text_key" else (a, at)
                else:
                    opened.setdefault(bound, (starts[near - 1], []))[1].append(i)
        cells, done = opened, 0 if key == "text_key" and bits == 64 else bits
    for (a, b), (_, inside) in cells.items():
        found |= {i: (a, b) for i in inside}
    return [found[i] for i in sorted(found)]


def _floor(key: str, bits: int) -> Column:
    """The lowest key that shares the first ``bits`` bits."""
    if bits == 0:
        return F.lit(_LOWEST)
    return F.col(key) if bits == 64 else F.shiftleft(F.shiftright(key, 64 - bits), 64 - bits)


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to ``docs``.

    NULL texts count one byte, like empty ones. Rows equal in id and text stay together
    and take neighbouring slots. ``docs`` must have no columns of these two names.
    """
    text_key, id_key, size = _keys(docs, id_col, text_col)
    keys = docs.select(text_key.alias("text_key"), id_key.alias("id_key"), size.alias("size"))
    keys = stored(keys, "shard-keys")
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    splitters = find_splitters(keys, shards, tasks)

    def part(text_key: Column, id_key: Column) -> Column:
        """The number of splitters at or before a key."""
        if not splitters:
            return F.lit(0)
        bounds = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in splitters])
        own = F.struct(text_key.alias("a"), id_key.alias("b"))
        # Binary search by steps that halve; beyond the last splitter there is nothing to pass.
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(bounds, at + step - 1) <= own, step).otherwise(0))

    counts = keys.groupBy(part(F.col("text_key"), F.col("id_key")).alias("part")).count().collect()
    rows = {r["part"]: r["count"] for r in counts}
    before = [sum(rows.get(p, 0) for p in range(i - i % tasks, i)) for i in range(shards * tasks)]
    placed = docs.withColumn("_part", part(text_key, id_key))
    order = Window.partitionBy("_part").orderBy(text_key, id_key)
    slot = F.row_number().over(order) - 1 + F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_part"))
    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns], F.floor(F.col("_part") / tasks).cast("int").alias("shard"), slot.alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in eight shards of nearly equal bytes."""
    found = shard(read_corpus(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
