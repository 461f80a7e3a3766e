"""Gradient-boosted regression trees grown from histograms, many models in the same passes.

Every feature is cut once into at most ``BINS`` bins, so that a training row takes one byte
for each feature. A level of a tree needs only sums: how many rows, and how much is left to
explain, by tree node, feature and bin. Each task sums its own rows, the sums are added up
between tasks, and the driver picks the splits. What travels does not grow with the rows.

Four things keep a pass short. Rows are counted by the bins of several features at once, and
the table of those counts is then added up for each feature. Counts and residuals share one sum.
Of two sibling nodes only the one with fewer rows is summed; the other is the rest of their
parent. And rows find their node by comparing whole columns, without looking up single rows.

* ``fit_pooled`` trains several models on one table at once: other depths, learning rates and
  features, and other periods. A row belongs to a ``part`` (a small number), and a model learns
  from the parts below its own limit, as the windows of a backtest do. A pass over the rows
  serves all models.
* ``fit_by_series`` trains one model for each series from that series alone, all within the
  task that holds its rows; a series is as long as the calendar at most.

The passes are RDD jobs: they reduce arrays over blocks of rows that stay in memory, for which
DataFrames have no operation. Rows arrive and predictions leave as DataFrames.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import ship_code

BINS = 64
# Rows of a block; its working arrays take about 150 bytes a row.
BLOCK_ROWS = 1 << 16
# Rows of the pieces in which they are dealt to tasks.
PIECE_ROWS = 1 << 13
# Fewer rows than this aren't worth another task.
TASK_ROWS = 1 << 13
# Size of the blocks that one task holds.
TASK_BYTES = 1 << 27
# Trees after which the blocks store their residuals anew; passes apply younger trees again.
REFRESH = 2
# Bits of the number that joins the bins of several features.
WIDE = 12
# The same as REFRESH for a series trained on its own, whose rows are few.
LOCAL_REFRESH = 10
# Sums of all tasks up to this size go to the driver as they are; larger ones are added up before.
DIRECT_BYTES = 1 << 20


@dataclass(frozen=True)
class Settings:
    """One model to train: squared loss, learning from rows whose part is below ``parts``."""

    parts: int = 1
    depth: int = 3
    rate: float = 0.1
    trees: int = 100
    features: tuple[str, ...] | None = None


@dataclass
class Tree:
    """A full binary tree: splits in heap order, then the values of its leaves, left to right.
    Rows whose bin is above ``cut`` go right."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, bins: np.ndarray, levels: int | None = None) -> np.ndarray:
        """The node of each row (a column of ``bins``) after ``levels`` splits."""
        node = np.zeros(bins.shape[1], np.uint16)
        turns: list[np.ndarray] = []
        depth = int(np.log2(len(self.value)))
        for level in range(depth if levels is None else levels):
            nodes = range((1 << level) - 1, (2 << level) - 1)
            right = [bins[self.feature[at]] > int(self.cut[at]) for at in nodes]
            # Neighbouring nodes differ in the last turn, pairs of them in the one before.
            for turn in reversed(turns):
                right = [a ^ ((a ^ b) & turn) for a, b in zip(right[::2], right[1::2], strict=True)]
            turns.append(right[0])
            node = node + node + right[0]
        return node


@dataclass
class Boosted:
    """A trained model. ``edges[f]`` holds the upper bounds of all bins of feature ``f`` but the last."""

    features: tuple[str, ...]
    edges: list[np.ndarray]
    base: float
    trees: list[Tree] = field(default_factory=list)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predictions for ``values``, one row for each feature."""
        bins = binned(values, self.edges)
        return self.base + sum((t.value[t.leaves(bins)] for t in self.trees), np.zeros(bins.shape[1]))

    def sql(self, values: str) -> str:
        """The prediction as a SQL expression; ``values`` names an array of the features."""

        def node(tree: Tree, at: int) -> str:
            if at >= len(tree.feature):
                return f"{float(tree.value[at - len(tree.feature)])!r}D"
            f, cut = int(tree.feature[at]), int(tree.cut[at])
            if cut >= len(self.edges[f]):
                return node(tree, 2 * at + 1)
            edge = f"{float(self.edges[f][cut])!r}D"
            return f"if({values}[{f}] <= {edge}, {node(tree, 2 * at + 1)}, {node(tree, 2 * at + 2)})"

        return f"({float(self.base)!r}D + " + " + ".join(["0D", *(node(t, 0) for t in self.trees)]) + ")"


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers of ``values`` (features by rows). NaN falls into the last bin."""
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values, strict=True)]).astype(np.uint8)


def quantile_edges(values: np.ndarray) -> np.ndarray:
    """Bounds that cut ``values`` into bins of about equal counts, each a value that occurs."""
    ordered = np.sort(values[~np.isnan(values)])
    if not len(ordered):
        return np.zeros(0)
    picked = np.unique(ordered[(np.arange(1, BINS) * len(ordered)) // BINS])
    return picked[picked < ordered[-1]]


# Features that are counted together, each with the bits that its bin takes.
Group = list[tuple[int, int]]


def joined_features(edges: list[np.ndarray], room: int) -> list[Group]:
    """Features dealt to groups of up to ``room`` bits."""
    groups: list[Group] = []
    for f, e in enumerate(edges):
        bits = len(e).bit_length()
        group = next((g for g in groups if sum(b for _, b in g) + bits <= room), None)
        if group is None:
            groups.append(group := [])
        group.append((f, bits))
    return groups


def joined(bins: np.ndarray, groups: list[Group]) -> np.ndarray:
    """One number for each group and row: the bins of the group's features, side by side."""
    codes = np.zeros((len(groups), bins.shape[1]), np.uint16)
    for code, group in zip(codes, groups, strict=True):
        for f, bits in group:
            code[:] = (code << bits) | bins[f]
    return codes


class Bins:
    """Reads the bins of single features back from joined numbers."""

    def __init__(self, codes: np.ndarray, groups: list[Group]):
        self.codes, self.shape = codes, codes.shape
        self.place = {}
        for g, group in enumerate(groups):
            shift = sum(b for _, b in group)
            for f, bits in group:
                shift -= bits
                self.place[f] = g, shift, (1 << bits) - 1

    def __getitem__(self, f: int) -> np.ndarray:
        g, shift, mask = self.place[int(f)]
        return (self.codes[g] >> shift) & mask


@dataclass
class Pass:
    """What the tasks must know to sum one level of the growing trees of all models. ``small`` marks
    the nodes to sum, one of each pair of siblings; the root has none. ``counted`` says that the
    rows at the root are known from an earlier tree."""

    young: list[list[Tree]]
    growing: list[Tree]
    level: int
    small: list[np.ndarray]
    counted: bool


@dataclass
class Block:
    """Training rows ordered by part, with what each model has yet to explain. ``ends[p]`` rows
    have a part below ``p``. Between tasks only the arrays travel."""

    codes: np.ndarray
    left: np.ndarray
    ends: np.ndarray

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.codes, self.left, self.ends

    def residuals(self, m: int, bins: Bins, young: list[Tree]) -> np.ndarray:
        left = self.left[m, : bins.shape[1]]
        for tree in young:
            left = left - tree.value.astype(np.float32)[tree.leaves(bins)]
        return left

    def sums(self, models: list[Settings], allowed: list[np.ndarray], groups: list[Group], job: Pass) -> list[np.ndarray]:
        """For each model that still splits at this level: counts (unless known) and residual sums,
        by pair of siblings, feature and bin."""
        found = []
        for m, model in enumerate(models):
            if job.level >= model.depth:
                found.append(np.zeros(0))
                continue
            n = self.ends[model.parts]
            bins = Bins(self.codes[:, :n], groups)
            left = self.residuals(m, bins, job.young[m]).astype(float)
            codes, pairs, pair = self.codes[:, :n], 1, None
            if job.level:
                node = job.growing[m].leaves(bins, job.level)
                rows = np.flatnonzero(job.small[m][node])
                left, codes, pairs = left.take(rows), codes.take(rows, axis=1), len(job.small[m]) // 2
                pair = (node.take(rows) >> 1).astype(np.uint32) if pairs > 1 else None
            # More than all residuals together, so that one sum holds them and the number of rows.
            unit = 0.0 if job.counted else 2.0 ** np.ceil(np.log2(2 * np.abs(left).sum() or 1.0))
            left += unit
            sums = np.zeros((pairs, len(allowed[m]), BINS))
            for code, group in zip(codes, groups, strict=True):
                if not any(allowed[m][f] for f, _ in group):
                    continue
                bits = [b for _, b in group]
                place = code if pair is None else code + (pair << sum(bits))
                table = np.bincount(place, left, pairs << sum(bits)).reshape(pairs, *[1 << b for b in bits])
                for i, (f, b) in enumerate(group, start=1):
                    others = tuple(j for j in range(1, table.ndim) if j != i)
                    sums[:, f, : 1 << b] = table.sum(axis=others)
            if job.counted:
                found.append(sums[None])
            else:
                counts = np.rint(sums / unit)
                found.append(np.stack([counts, sums - counts * unit]))
        return found

    def learned(self, young: list[list[Tree]], groups: list[Group]) -> Block:
        """The block with the ``young`` trees taken off its residuals."""
        bins = Bins(self.codes, groups)
        return replace(self, left=np.stack([self.residuals(m, bins, trees) for m, trees in enumerate(young)]))


@dataclass
class Series:
    """The rows of one series and their predictions so far. They are few, so that all features
    and nodes are summed in one step."""

    bins: np.ndarray
    target: np.ndarray
    known: np.ndarray

    def sums(self, job: Pass) -> np.ndarray:
        """Counts and residual sums by node, feature and bin."""
        n_features = len(self.bins)
        left = self.target - self.known
        for tree in job.young[0]:
            left = left - tree.value[tree.leaves(self.bins)]
        node = job.growing[0].leaves(self.bins, job.level).astype(np.int64)
        place = ((node * n_features + np.arange(n_features)[:, None]) * BINS + self.bins).ravel()
        size = (n_features * BINS) << job.level
        weights = np.broadcast_to(left, self.bins.shape).ravel()
        both = np.bincount(place, minlength=size), np.bincount(place, weights, minlength=size)
        return np.stack(both).reshape(2, 1 << job.level, n_features, BINS).astype(float)

    def learned(self, young: list[Tree]) -> Series:
        added = sum((t.value[t.leaves(self.bins)] for t in young), np.zeros(len(self.target)))
        return replace(self, known=self.known + added)


def with_siblings(sums: np.ndarray, parents: np.ndarray, small: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level from those of the ``small`` ones and of their parents."""
    rest = parents - sums
    # Rounding must not leave anything in a bin without rows.
    rest[1][rest[0] == 0] = 0
    both = np.empty((2, len(small), *sums.shape[2:]))
    both[:, small], both[:, ~small] = sums, rest
    return both


def split(tree: Tree, sums: np.ndarray, level: int, rate: float, allowed: np.ndarray) -> np.ndarray:
    """Give the nodes of ``level`` the split that explains most; the last level sets the leaves.
    Returns which of the new nodes have fewer rows than their sibling."""
    counts, totals = sums.cumsum(axis=-1)
    # Every row is in some bin of every feature, so any allowed feature knows the totals.
    known = int(np.argmax(allowed))
    n, s = counts[:, known, -1][:, None, None], totals[:, known, -1][:, None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = totals**2 / counts + (s - totals) ** 2 / (n - counts) - s**2 / n
        gain[(counts == 0) | (counts == n) | ~allowed[None, :, None]] = -np.inf
        nodes = len(gain)
        best = gain.reshape(nodes, -1).argmax(axis=1)
        feature, cut = np.divmod(best, BINS)
        # A node that no split improves sends all its rows left.
        none = ~(gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-12 * np.abs(s[:, 0, 0]))
        feature, cut = np.where(none, known, feature), np.where(none, BINS - 1, cut)
        start = (1 << level) - 1
        tree.feature[start : start + nodes], tree.cut[start : start + nodes] = feature, cut
        pick = np.arange(nodes), feature, cut
        low_n, low_s, n, s = counts[pick], totals[pick], n[:, 0, 0], s[:, 0, 0]
        if start + nodes == len(tree.feature):
            means = np.stack([low_s / low_n, (s - low_s) / (n - low_n)], axis=1).ravel()
            tree.value[:] = rate * np.nan_to_num(means)
    fewer_left = low_n < n - low_n
    return np.stack([fewer_left, ~fewer_left], axis=1).ravel()


def allowed_features(models: list[Settings], features: tuple[str, ...]) -> list[np.ndarray]:
    return [np.isin(features, m.features or features) for m in models]


def boost(
    models: list[Settings],
    features: tuple[str, ...],
    add_up: Callable[[Pass], list[np.ndarray]],
    store: Callable[[list[list[Tree]]], None],
    refresh: int = REFRESH,
) -> list[list[Tree]]:
    """Grow the trees of all ``models`` side by side. ``add_up`` returns the sums of all training
    rows for one level, of all nodes or of the small ones; every ``refresh`` trees, ``store`` keeps the residuals of trees that are no
    longer passed on."""
    allowed = allowed_features(models, features)
    grown: list[list[Tree]] = [[] for _ in models]
    young: list[list[Tree]] = [[] for _ in models]
    roots: list[np.ndarray] = []
    for number in range(max(m.trees for m in models)):
        nodes = [(1 << m.depth) - 1 for m in models]
        new = [Tree(np.zeros(n, np.int64), np.full(n, BINS - 1), np.zeros(n + 1)) for n in nodes]
        small = [np.zeros(0, bool) for _ in models]
        whole: list[np.ndarray] = []
        for level in range(max(m.depth for m in models)):
            counted = level == 0 and number > 0
            sums = add_up(Pass(young, new, level, small, counted))
            if level == 0:
                roots = roots or [s[:1] for s in sums]
                whole = [np.concatenate([r, s]) for r, s in zip(roots, sums, strict=True)] if len(sums[0]) == 1 else sums
            for m, model in enumerate(models):
                if level < model.depth:
                    if level:
                        complete = sums[m].shape[1] == len(small[m])
                        whole[m] = sums[m] if complete else with_siblings(sums[m], whole[m], small[m])
                    small[m] = split(new[m], whole[m], level, model.rate, allowed[m])
        for m, model in enumerate(models):
            if number < model.trees:
                grown[m].append(new[m])
                young[m].append(new[m])
        if (number + 1) % refresh == 0:
            store(young)
            young = [[] for _ in models]
    return grown


def _pieces(target: str, features: tuple[str, ...], edges: list[np.ndarray], groups: list[Group], size: int):
    """Packs rows into pieces of up to ``size`` rows: joined bins, target and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                rows = batch.slice(start, size)
                codes = joined(binned([rows[f].to_numpy(zero_copy_only=False) for f in features], edges), groups)
                y = rows[target].to_numpy(zero_copy_only=False).astype(float)
                piece = pickle.dumps((codes, y, rows["part"].to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.binary())})

    return run


def _blocks(pieces: Iterator[bytes], starts: list[float], last: int) -> Iterator[Block]:
    """Joins pieces to blocks. ``starts`` are the first predictions of the models, which learn from
    parts below ``last`` at most."""
    held: list[tuple[np.ndarray, ...]] = []

    def block() -> Block:
        codes, y, part = (np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
        order = np.argsort(part, kind="stable")
        left = np.stack([(y[order] - start).astype(np.float32) for start in starts])
        return Block(codes[:, order], left, np.searchsorted(part[order], np.arange(last + 1)))

    for piece in pieces:
        held.append(pickle.loads(piece))
        if sum(len(y) for _, y, _ in held) >= BLOCK_ROWS:
            yield block()
            held.clear()
    if held:
        yield block()


def _added(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    return [x + y for x, y in zip(a, b, strict=True)]


def fit_pooled(rows: DataFrame, target: str, features: tuple[str, ...], models: list[Settings]) -> list[Boosted | None]:
    """Train all ``models`` on ``rows``, which hold ``target``, ``features`` and an int ``part``.

    Bins come from the rows of the lowest part, which every model may see, so a later period
    changes nothing in the model of an earlier one. A model without training rows is None.
    """
    spark = rows.sparkSession
    ship_code(spark)
    rows = rows.filter(F.col("part") < max(m.parts for m in models)).filter(F.col(target).isNotNull())
    first = F.col("part") == rows.agg(F.min("part")).scalar()
    shares = [i / BINS for i in range(1, BINS)] + [1.0]
    cuts = rows.filter(first).agg(*[F.percentile_approx(f, shares).alias(f) for f in features]).first()
    totals = {r["part"]: (r["n"], r["s"]) for r in rows.groupBy("part").agg(F.count("*").alias("n"), F.sum(target).alias("s")).collect()}
    trained = [i for i, m in enumerate(models) if any(p < m.parts for p in totals)]
    if not trained:
        return [None] * len(models)
    known = [models[i] for i in trained]
    starts = []
    for m in known:
        seen = [t for p, t in totals.items() if p < m.parts]
        starts.append(sum(s for _, s in seen) / sum(n for n, _ in seen))
    edges = []
    for f in features:
        values = np.unique(np.array(cuts[f] or [], float))
        edges.append(values[:-1])
    n_rows, cores = sum(n for n, _ in totals.values()), spark.sparkContext.defaultParallelism
    # Every core gets the same number of tasks, and every task the same share of the rows.
    rounds = 1 + n_rows * (len(features) + 4 * len(known)) // (cores * TASK_BYTES)
    tasks = min(cores * rounds, n_rows // TASK_ROWS + 1)
    allowed, groups = allowed_features(known, features), joined_features(edges, WIDE)
    pack = _pieces(target, features, edges, groups, min(PIECE_ROWS, n_rows // (16 * tasks) + 1))
    packed = rows.select("part", target, *features).mapInArrow(pack, "piece binary").repartition(tasks)
    last = max(m.parts for m in known)

    blocks = packed.rdd.mapPartitions(lambda rows: (b.arrays() for b in _blocks((r["piece"] for r in rows), starts, last)))
    held = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]

    def add_up(job: Pass) -> list[np.ndarray]:
        def summed(blocks: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, np.ndarray]]:
            found = [Block(*b).sums(known, allowed, groups, job) for b in islice(blocks, 1)]
            for b in blocks:
                found[0] = _added(found[0], Block(*b).sums(known, allowed, groups, job))
            return ((m, sums) for each in found for m, sums in enumerate(each))

        sums = held[-1].mapPartitions(summed)
        size = tasks * sum(len(features) * BINS * 16 << max(job.level - 1, 0) for m in known if job.level < m.depth)
        if size > DIRECT_BYTES:
            sums = sums.reduceByKey(np.add, min(len(known), tasks))
        total: dict[int, np.ndarray] = {}
        for m, found in sums.collect():
            total[m] = total[m] + found if m in total else found
        # Older residuals are needed until the first pass over the new ones.
        while len(held) > 1:
            held.pop(0).unpersist()
        return [total[m] for m in range(len(known))]

    def store(young: list[list[Tree]]) -> None:
        held.append(held[-1].map(lambda b: Block(*b).learned(young, groups).arrays()).persist(StorageLevel.MEMORY_AND_DISK))

    grown = boost(known, features, add_up, store)
    for h in held:
        h.unpersist()
    out: list[Boosted | None] = [None] * len(models)
    for i, start, trees in zip(trained, starts, grown, strict=True):
        out[i] = Boosted(features, edges, start, trees)
    return out


def fit_local(values: np.ndarray, target: np.ndarray, features: tuple[str, ...], settings: Settings) -> Boosted:
    """Train one model on rows at hand; ``values`` holds one row for each feature."""
    edges = [quantile_edges(v) for v in values]
    start = float(target.mean())
    held = [Series(binned(values, edges), target, np.full(len(target), start))]

    def store(young: list[list[Tree]]) -> None:
        held[0] = held[0].learned(young[0])

    trees = boost([settings], features, lambda job: [held[0].sums(job)], store, LOCAL_REFRESH)
    return Boosted(features, edges, start, trees[0])


def predict_parts(rows: DataFrame, models: dict[str, dict[int, Boosted | None]]) -> DataFrame:
    """``rows`` with a column for each name: the prediction of that name's model for the row's
    ``part``, NULL where there is none."""
    ship_code(rows.sparkSession)
    names = sorted({f for by_part in models.values() for m in by_part.values() if m for f in m.features})

    def run(part: pa.Array, *columns: pa.Array) -> pa.Array:
        part = part.to_numpy(zero_copy_only=False)
        values = dict(zip(names, (c.to_numpy(zero_copy_only=False) for c in columns), strict=True))
        found = []
        for by_part in models.values():
            guess = np.full(len(part), np.nan)
            for number in np.unique(part):
                if (model := by_part.get(int(number))) is not None:
                    here = part == number
                    guess[here] = model.predict(np.stack([values[f][here] for f in model.features]))
            found.append(pa.array(guess, mask=np.isnan(guess)))
        return pa.StructArray.from_arrays(found, list(models))

    kinds = ", ".join(f"`{name}` double" for name in models)
    scored = rows.withColumn("_found", F.arrow_udf(run, f"struct<{kinds}>")("part", *names))
    return scored.select(*rows.columns, *[F.col(f"_found.`{name}`").alias(name) for name in models])


def predict(rows: DataFrame, models: dict[str, Boosted | None]) -> DataFrame:
    """``rows`` with a column of predictions for each named model."""
    scored = predict_parts(rows.withColumn("part", F.lit(0)), {name: {0: m} for name, m in models.items()})
    return scored.drop("part")


def predict_by_series(
    rows: DataFrame, keys: tuple[str, ...], time: str, target: str, features: tuple[str, ...], settings: Settings, out: str
) -> DataFrame:
    """Train one model for each series on its rows without ``is_test`` and predict the others:
    ``(keys, time, out)``. A series without training rows gives NULL. Rows of other series
    play no part. The rows of one series must fit in memory."""
    ship_code(rows.sparkSession)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        test = series["is_test"].to_numpy()
        # A fixed order: sums of doubles depend on it.
        series, test = series.sort_values(time), test[np.argsort(series[time].to_numpy(), kind="stable")]
        found = series.loc[test, [*keys, time]].assign(**{out: np.nan})
        if test.any() and not test.all():
            values = series[list(features)].to_numpy(float).T
            model = fit_local(values[:, ~test], series[target].to_numpy(float)[~test], features, settings)
            found[out] = model.predict(values[:, test])
        return found

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in (*keys, time))
    needed = rows.select(*keys, time, target, "is_test", *features)
    found = needed.groupBy(*keys).applyInPandas(run, f"{kinds}, {out} double")
    return found.withColumn(out, F.nanvl(out, F.lit(None).cast("double")))
