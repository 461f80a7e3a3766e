"""Toxicity scores on text whose disguised words are restored first.

Restored words, and the stems they begin with, are weighed by how much likelier they are
in texts labelled toxic. A text is as toxic as its strongest word: a few insults among
thousands of harmless words count in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.deobfuscation import letter_trigrams, plain_words, spelled_out
from tidecast.llm.tables import read_corpus, stored
from tidecast.session import ship_code

# The weights are learned from at most this many labelled texts.
TRAINING_TEXTS = 20_000
# Lengths of the stems that count besides whole words.
STEMS = (4, 5, 6)
# Standard errors taken off a word's weight, so that rare words need clearer evidence.
CAUTION = 1.5
# Distinct words that one Python worker remembers; the store is emptied beyond it.
REMEMBERED_WORDS = 500_000


def held_out(id_col: str) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def word_features(word: str) -> list[str]:
    """A word and its stems; the mark tells a whole word from an equal stem."""
    return [f"{word}.", *(word[:n] for n in STEMS if len(word) >= n)] if word else []


def _weight(toxic: int, clean: int) -> float:
    """How much a word speaks for a toxic text, cautiously, from the texts that hold it."""
    if toxic < 2:
        return -math.inf
    toxic, clean = toxic + 0.5, clean + 0.5
    return math.log(toxic / clean) - CAUTION * math.sqrt(1 / toxic + 1 / clean)


@dataclass
class ToxicityModel:
    """Weights of words and stems, the weight from which a text counts as toxic, and the
    letter model that restores words."""

    weights: dict[str, float]
    threshold: float
    trigrams: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its score, which remembers words it has seen."""
        known: dict[str, float] = {}

        def learn(word: str) -> float:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            features = [f for w in plain_words(word, self.trigrams) for f in word_features(w)]
            known[word] = found = max((self.weights.get(f, -math.inf) for f in features), default=-math.inf)
            return found

        def score(text: str) -> float:
            words = text.lower().split()
            found = [known[w] if w in known else learn(w) for w in set(words)]
            if sum(len(w) == 1 for w in words) > 3:
                for word in spelled_out(text, self.trigrams):
                    found += [self.weights.get(f, -math.inf) for f in word_features(word)]
            found = sorted(found, reverse=True)[:5]
            if not found or found[0] == -math.inf:
                return 0.0
            further = sum(max(0.0, w - self.threshold) for w in found[1:])
            return 1 / (1 + math.exp(-4 * (found[0] - self.threshold) - 0.2 * further))

        return score


def _text_features(text: str, trigrams: np.ndarray) -> set[str]:
    words = {w for written in set(text.lower().split()) for w in plain_words(written, trigrams)}
    return {f for w in words.union(spelled_out(text, trigrams)) for f in word_features(w)}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_TEXTS
) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)``, never from the held-out fifth.

    The letter model counts all texts of ``docs``. Weights come from a random sample of at
    most ``rows`` labelled texts. The threshold is the one with fewest errors when each of
    these texts is judged by weights that leave it out.
    """
    trigrams = letter_trigrams(docs, text_col)
    chosen = labels.filter(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("text is not null")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(_text_features(t, trigrams)) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"] == 1, "features": found})

    ship_code(docs.sparkSession)
    sample = texts.join(chosen, "doc_id").select("toxic", "text")
    sample = stored(sample.mapInPandas(features, "toxic boolean, features array<string>"), "toxicity-sample")
    by_feature = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = by_feature.agg(F.count_if(F.col("toxic")).alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    found = {r["feature"]: (r["toxic"], r["clean"]) for r in counts.filter("toxic > 1 and toxic * 4 > clean").collect()}
    weights = {f: _weight(*texts) for f, texts in found.items()}

    def left_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for toxic, own in zip(batch["toxic"], batch["features"], strict=True):
                rest = [(found[f][0] - toxic, found[f][1] - (not toxic)) for f in own if f in found]
                best.append(max((_weight(t, c) for t, c in rest), default=-math.inf))
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": best})

    judged = sample.mapInPandas(left_out, "toxic boolean, weight double").toPandas()
    return ToxicityModel(weights, _fewest_errors(judged), trigrams)


def _fewest_errors(judged: pd.DataFrame) -> float:
    """The weight that best separates toxic from clean texts, in the middle of its gap.
    A clean text taken for toxic counts as two errors."""
    judged = judged.sort_values("weight")
    weight, toxic = judged["weight"].to_numpy(), judged["toxic"].to_numpy(bool)
    cuts = np.flatnonzero(weight[1:] > weight[:-1]) + 1
    if not len(cuts) or not toxic.any():
        return math.inf
    errors = np.cumsum(toxic)[cuts - 1] + 2 * ((~toxic).sum() - np.cumsum(~toxic)[cuts - 1])
    cut = cuts[np.argmin(errors)]
    return float(max(weight[cut - 1], weight[cut] - 2) + weight[cut]) / 2


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    The score runs from 0 to 1; ``predicted`` is 1 from 0.5 on. NULL and empty texts
    score 0. Repeated rows are scored alike, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(t) if t else 0.0 for t in batch["text"]]})

    ship_code(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = found.mapInPandas(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores under 0.5. NULL and empty texts stay."""

    def harmless(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([not t or score(t) < 0.5 for t in texts], dtype=bool)

    ship_code(docs.sparkSession)
    return docs.filter(F.pandas_udf(harmless, "boolean")(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from four fifths of ``labels``."""
    docs = read_corpus(spark, data_dir)
    return score_toxicity(docs, fit_toxicity(docs, read_corpus(spark, data_dir, "labels")))
