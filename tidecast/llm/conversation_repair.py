"""Repair the structure of chat conversations at the least cost.

A sound conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. Blank and repeated turns have to go; turns can be
deleted, given the other role or inserted empty. ``edit_audit`` finds the cheapest edits.

The work has two parts, so that texts are never gathered. ``plan_repairs`` looks at roles and
faults only, a few bytes for each turn, and returns one row for each conversation.
``apply_repairs`` sends the texts once, sorted, behind the plan of their conversation, and
rewrites them one turn after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.edit_audit import DELETE, INSERT, REROLE, cheapest_edits, next_role
from tidecast.llm.tables import stored
from tidecast.session import ship_code

# ASCII whitespace; anything else counts as text.
BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ("su", "ua", "au")
# Repaired turns handed over at once.
_BATCH = 1000


def _turns(turns: DataFrame) -> DataFrame:
    """The columns in use, with NULL roles and texts read as empty."""
    return turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )


def _order() -> list[Column]:
    """Turns by number, those without one first. Equal numbers follow role and text, so that the
    order doesn't depend on how the table is stored."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 32), F.md5("text")]


def _search(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    rows = []
    for r, f in zip(roles, faults, strict=True):
        illegal = sum(r[i : i + 2] not in LEGAL_PAIRS for i in range(len(r) - 1))
        rows.append((illegal, *cheapest_edits(r, f)))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns(conv_id, turn, role, text)``:
    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``.

    Each turn counts under its first fault: blank; duplicate, when role and text occurred
    earlier; truncated, when its text ends without ``.``, ``!`` or ``?``. ``gaps`` are missing
    turn numbers, ``illegal`` neighbours that no sound conversation has. ``audit`` holds one
    letter for each edit: Keep, Rerole, Delete, Insert. An empty table gives no rows, and rows
    without a ``conv_id`` form one conversation.
    """
    ship_code(turns.sparkSession)
    text = F.rtrim("text", F.lit(BLANKS))
    narrow = _turns(turns).select(
        "conv_id",
        "turn",
        F.struct("role", F.substring("text", 1, 32).alias("start"), F.md5("text").alias("digest")).alias("tie"),
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?").alias("initial"),
        (text == "").alias("is_blank"),
        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("is_cut"),
    )
    seen = Window.partitionBy("conv_id", "tie").orderBy(F.col("turn").asc_nulls_first())
    # One exchange by conversation serves the window and the aggregate after it.
    marked = narrow.repartition("conv_id").withColumn("copy", F.row_number().over(seen) > 1)
    blank, copy, cut = F.col("is_blank"), F.col("copy"), F.col("is_cut")
    fault = F.when(blank, "b").when(copy, "d").when(cut, "t").otherwise(".")
    rows = marked.withColumn("fault", fault).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *[F.count_if(F.col("fault") == k).alias(n) for k, n in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.sort_array(F.collect_list(F.struct("turn", "tie", "copy", "initial", "fault"))).alias("turns"),
    )
    faults = F.translate(F.array_join("turns.fault", ""), "bd", "xx")
    search = F.pandas_udf(_search, "struct<illegal: bigint, cost: bigint, audit: string>")
    found = rows.withColumn("found", search(F.array_join("turns.initial", ""), faults))
    gaps = F.col("span") - F.size(F.array_distinct(F.array_compact("turns.turn")))
    return found.select("conv_id", F.coalesce(gaps, F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "found.*")


class _Transcript:
    """Applies a conversation's edits to its turns as they come, and digests the result."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.audit, self.at = conv_id, audit, 0
        self.position, self.role = 0, None
        self.digest = hashlib.sha256()

    def _write(self, edit: str, role: str, text: str) -> tuple:
        line = f"{role}:{text}"
        self.digest.update((f"\n{line}" if self.position else line).encode())
        self.position, self.role = self.position + 1, role
        return self.conv_id, self.position, edit, role, text, self.digest.hexdigest()

    def inserts(self) -> Iterator[tuple]:
        while self.at < len(self.audit) and self.audit[self.at] == INSERT:
            self.at += 1
            yield self._write(INSERT, next_role(self.role), "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._write(edit, next_role(self.role) if edit == REROLE else role, text)
        yield from self.inserts()


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "edit", "role", "text", "transcript_sha256"]
    current, rows, kind = None, [], None

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        types = [kind, pa.int64(), *[pa.string()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for part in batches:
        kind = part.schema.field("conv_id").type
        for conv_id, audit, role, text in zip(*(part[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                current = _Transcript(conv_id, audit)
                rows.extend(current.inserts())
            else:
                rows.extend(current.turn(role, text))
            if len(rows) >= _BATCH:
                yield batch()
                rows = []
    if rows:
        yield batch()


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``(conv_id, position, edit, role, text,
    transcript_sha256)``.

    ``transcript_sha256`` digests the lines ``role:text`` up to this one, so that the last turn
    carries the digest of its whole conversation. ``plans`` come from ``plan_repairs`` over the
    same ``turns``; a conversation whose turns all go has no rows.
    """
    ship_code(turns.sparkSession)
    heads = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    body = _turns(turns).withColumn("kind", F.lit(1))
    rows = heads.unionByName(body, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "kind", *_order()).select("conv_id", "audit", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, position bigint, edit string, role string, text string, transcript_sha256 string"
    return rows.mapInArrow(_rewrite, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the digest of the repaired conversation's lines
    ``role:text``; that of an empty string where nothing is left."""
    plans = stored(plan_repairs(turns), "repair-plans")
    lines = apply_repairs(turns, plans)
    last = lines.groupBy("conv_id").agg(F.max_by("transcript_sha256", "position").alias("repaired_sha256"))
    joined = plans.join(last.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return joined.select(*plans.columns, digest)
