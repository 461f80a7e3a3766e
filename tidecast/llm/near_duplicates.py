"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has many registers; each keeps,
on an exponential scale, the smallest of the random values that the shingles draw for
it. Registers of two documents are equal about as often as a random shingle of their
union is in both (the Jaccard similarity), and the sketch of a union is the registerwise
maximum, so sketches merge.

1. Documents with equal sets form one class, which goes on as a single node.
2. Bands of a few registers are hashed; classes that agree in a band are candidates.
3. Within a bucket, classes are compared with a hub (the class that shares most buckets)
   instead of with each other. What hubs link is contracted, and only classes that no
   hub links are then compared with the rest of their buckets.
4. A likelihood test on the two sketches drops hopeless candidates; the rest are
   confirmed on their full sets of shingles.
5. Documents joined by a chain of links form a group, named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from tidecast.llm.components import connected_components
from tidecast.llm.shingles import MIX, shingles
from tidecast.llm.tables import read_corpus, stored
from tidecast.session import ship_code

# 32 bands of 5 registers miss a pair of similarity 0.8 about three times in a million.
BANDS = 32
BAND_REGISTERS = 5
# Ratio between neighbouring register values, and the rate of the exponential draws.
BASE = 1.001
RATE = 20.0
# A pair is dropped unread when its sketches are e^8 times likelier under their best
# similarity than under the threshold.
LOG_LIKELIHOOD_MARGIN = 8.0
# Buckets beyond this size are compared in blocks, each of about so many classes a side.
LARGE_BUCKET = 32
BLOCK = 1000

_REGISTERS = BANDS * BAND_REGISTERS
_DRAWS = np.random.default_rng(20_240_607).integers(0, 2**32, size=(2, _REGISTERS, 1), dtype=np.uint32)
_FLIP, _MULTIPLY = _DRAWS[0], _DRAWS[1] | np.uint32(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: the largest ``1 - log_BASE(draw)`` per register,
    where every element draws an exponential value of rate ``RATE`` for each register."""
    elements = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(_REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(elements), 256):
        drawn = elements[start : start + 256] ^ _FLIP
        drawn *= _MULTIPLY
        np.minimum(low, drawn.min(axis=1), out=low)
    draws = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1.0 - np.log(draws) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal for sketches that agree in the whole band."""
    bands = registers.reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(BAND_REGISTERS):
        out = ((out ^ (out >> np.uint64(29))) * MIX) + bands[:, j]
    out = (out ^ (out >> np.uint64(32))) * MIX
    return out.view(np.int64)


_SKETCHED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("registers", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, n_shingles, set_key, registers, bands)`` for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingles(text or "", width)
                if len(s):
                    r = sketch(s)
                    rows.append((len(s), xxh3_128_digest(s.tobytes()), r.tobytes(), band_keys(r)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=_SKETCHED.names[1:])
            out.insert(0, "id", batch["id"].astype("Int64").to_numpy(object))
            yield out

    ship_code(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, _SKETCHED
    )


def _log_likelihood(u: Column, v: Column, j: Column) -> Column:
    """Log-likelihood of similarity ``j`` for two sketches whose ``equal`` registers agree
    and whose ``above`` and ``below`` ones differ upwards and downwards; u + v = 1 are the
    shares of the two set sizes. With a base so near 1, one register is the larger with the
    share of the union that only its own set holds."""
    only_a = F.greatest(u - v * j, F.lit(1e-9))
    only_b = F.greatest(v - u * j, F.lit(1e-9))
    return F.col("equal") * F.log(j) + F.col("above") * F.log(only_a) + F.col("below") * F.log(only_b)


def _compare_registers(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """How many registers of two sketches are equal, larger in a, and larger in b."""
    x = np.frombuffer(b"".join(a), np.uint16).reshape(len(a), -1)
    y = np.frombuffer(b"".join(b), np.uint16).reshape(len(b), -1)
    return pd.DataFrame({"equal": (x == y).sum(1), "above": (x > y).sum(1), "below": (x < y).sum(1)})


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Drop those of ``pairs(a, b)`` that set sizes or sketches rule out."""
    compare = F.pandas_udf(_compare_registers, "equal long, above long, below long")
    for c in ("a", "b"):
        side = classes.select(
            F.col("class").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"registers_{c}")
        )
        pairs = pairs.join(side, c)
    pairs = pairs.filter(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
    pairs = pairs.select("a", "b", "n_a", "n_b", compare("registers_a", "registers_b").alias("d"))
    pairs = pairs.select("a", "b", "n_a", "n_b", "d.*")
    u, v = F.col("n_a") / (F.col("n_a") + F.col("n_b")), F.col("n_b") / (F.col("n_a") + F.col("n_b"))
    best = F.greatest(F.col("equal") / _REGISTERS, F.lit(1e-3))
    lead = _log_likelihood(u, v, best) - _log_likelihood(u, v, F.lit(threshold))
    return pairs.filter((F.col("equal") >= threshold * _REGISTERS) | (lead <= LOG_LIKELIHOOD_MARGIN)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets reach the threshold, in whole hundredths."""
    for c in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class").alias(c), F.col("shingles").alias(f"shingles_{c}")), c)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    sizes = F.size("shingles_a") + F.size("shingles_b")
    pairs = pairs.select("a", "b", common.alias("common"), sizes.alias("sizes"))
    return pairs.filter(F.col("common") * 100 >= round(threshold * 100) * (F.col("sizes") - F.col("common"))).select(
        "a", "b"
    )


def _shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int, classes: DataFrame) -> DataFrame:
    """``(class, shingles)`` for the documents that stand for a class."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, width).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"class": batch["class"], "shingles": sets})

    texts = docs.select(F.col(id_col).cast("long").alias("class"), F.col(text_col).alias("text")).filter(
        "text is not null"
    )
    return texts.join(classes.select("class"), "class", "left_semi").mapInPandas(run, "class long, shingles array<long>")


def _pairs_with_hub(members: DataFrame) -> DataFrame:
    """Pair every class of a bucket with the one that shares most buckets with others."""
    hub = F.max_by("class", F.struct("degree", -F.col("class"))).alias("hub")
    hubs = members.groupBy("bucket").agg(hub)
    pairs = members.join(hubs, "bucket").filter("class <> hub")
    return pairs.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()


def _compare_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The links between the groups of one block, on full sets: each class marks its own
    shingles and counts the marks in all others at once."""
    sizes = block["shingles"].map(len).to_numpy()
    codes = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    names, groups, sides = (block[c].to_numpy() for c in ("class", "component", "side"))
    marked = np.zeros(codes.max() + 1, bool)
    found = []
    for i in np.flatnonzero(sides == block["i"].iloc[0]):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        close = common * 100 >= round(threshold * 100) * (sizes + sizes[i] - common)
        found += [(names[i], names[k]) for k in np.flatnonzero(close & (groups != groups[i]))]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})


def _links_in_large(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the groups of large buckets, compared in blocks of bounded size.

    Only confirmed links become rows, never the pairs of a bucket."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return _compare_block(block, threshold)

    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    large = members.filter(F.col("size") > LARGE_BUCKET).join(sets, "class")
    large = large.withColumn("side", F.pmod(F.xxhash64("class"), parts).cast("int"))
    large = large.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = large.select(
        "bucket",
        F.least("side", "with").alias("i"),
        F.greatest("side", "with").alias("j"),
        *("side", "class", "component", "shingles"),
    )
    ship_code(members.sparkSession)
    return blocks.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def _pairs_in_small(members: DataFrame) -> DataFrame:
    """Pair the classes of small buckets that are in different groups so far."""
    small = members.filter(F.col("size") <= LARGE_BUCKET)
    a, b = (
        small.select("bucket", F.col("class").alias(c), F.col("component").alias(f"component_{c}")) for c in ("a", "b")
    )
    return a.join(b, "bucket").filter("a < b and component_a <> component_b").select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: ``(id, n_shingles, component_id, kept)``, where
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    document that stays.

    Texts that are NULL or without words have no shingles, are linked with nothing and are
    kept. Rows that repeat an id are one document and share its verdict. A row without an
    id belongs to the group of its text; without such a group its ``component_id`` is NULL
    and it is kept. Other columns of ``docs`` are ignored, whatever their names.
    """
    sketched = stored(sketch_documents(docs, id_col, text_col, width), "sketches")
    first = F.min(F.struct("id", "n_shingles", "registers", "bands"))
    classes = sketched.filter("set_key is not null and id is not null").groupBy("set_key").agg(first.alias("c"))
    classes = stored(
        classes.select("set_key", F.col("c.id").alias("class"), "c.n_shingles", "c.registers", "c.bands"), "classes"
    )

    banded = classes.select("class", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(banded.join(buckets, "bucket"), "buckets")
    degrees = shared.groupBy("class").agg(F.sum(F.col("size") - 1).alias("degree"))
    shared = stored(shared.join(degrees, "class"), "buckets")
    sets = stored(_shingle_sets(docs, id_col, text_col, width, degrees), "shingle-sets")

    pairs = _likely(stored(_pairs_with_hub(shared), "hub-pairs"), classes, threshold)
    links = stored(_confirmed(pairs, sets, threshold), "links")
    groups = connected_components(links).withColumnRenamed("node", "class")
    members = shared.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    members = stored(members.join(mixed.filter("x < y").select("bucket"), "bucket"), "mixed-buckets")
    pairs = _likely(stored(_pairs_in_small(members), "pairs"), classes, threshold)
    links = links.union(_confirmed(pairs, sets, threshold)).union(_links_in_large(members, sets, threshold))

    groups = connected_components(links).withColumnRenamed("node", "class")
    classes = classes.select("set_key", "class").join(groups, "class", "left")
    found = sketched.select("id", "n_shingles", "set_key").join(
        classes.select("set_key", F.coalesce("component", "class").alias("component_id")), "set_key", "left"
    )
    component = F.coalesce("component_id", "id")
    return found.select(
        "id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``, on shingles of two words: per document the
    size of its set, the group it belongs to and whether it is the one that stays."""
    found = near_duplicates(read_corpus(spark, data_dir), width=2)
    return found.withColumnRenamed("id", "doc_id")
