"""Credentials left in texts: a random forest sorts real secrets from look-alikes.

Long strings, values assigned to names such as password or key, and credentials in URLs are
candidates. The forest judges each by its length, how often
it changes between kinds of characters, how much of it dictionary words cover, where the
text comes from and the words before it. It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import stored
from tidecast.session import ship_code

SHORTEST = 16
TREES, DEPTH = 60, 8
# The forest learns from at most this many labelled findings.
TRAINING_FINDINGS = 50_000
# Buckets for the words before a candidate and its source.
WORD_BUCKETS = 64
# Common words that generated strings rarely hold, for the dictionary coverage.
DICTIONARY = """about account address admin access after article author before build change class client code commit
common config content copyright create data date default document email error example field file first from general
group hash have host image index info input item left length level license line link list local login main media menu
message method module name number object option order other page param path place plugin point product project public
query report request response result return right script search section server service session setting size source
start state status store string style system table target template test text that this time title token tool type
update upload user value version video view width with word work your""".split()

_LONG = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}")
# A name, what may stand between it and its value, and the value with or without quotes.
_NAME = re.compile(r"(?:pass|pwd|secret|token|key|credential)[\w-]*[\"'`\])]*\s*$", re.IGNORECASE)
_SIGN = re.compile(r":=|=>|={1,3}|:(?!//)")
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|((?:(?!&[\w-]+=)\S)+))""")
_IN_URL = re.compile(r"://(?:[^\s/?#:@]*:)?([^\s/?#]+)@")
# Characters before a value that may hold its name.
NAME_REACH = 64
_WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_KIND = str.maketrans({c: k for k, cs in (("0", "0123456789"), ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for c in cs})
_NUMBERS = ["length", "transitions", "digits", "capitals", "distinct", "dictionary", "assigned", "quoted", "named", "in_url", "signs"]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text start and end. A long string within an assigned value
    is a candidate of its own."""
    found = {m.span() for m in _LONG.finditer(text) if not m[0].isdigit()}
    found.update(m.span(1) for m in _IN_URL.finditer(text))
    for sign in _SIGN.finditer(text):
        if _NAME.search(text[max(0, sign.start() - NAME_REACH) : sign.start()]) and (m := _VALUE.match(text, sign.end())):
            start, end = m.span(m.lastindex)
            if m.lastindex == 4:
                # Punctuation of the sentence or the code around it, unless there is nothing else.
                end = start + len(m[4].rstrip(".,;)]}\"'")) or end
            found.add((start, end))
    return sorted(found)


def describe(text: str, start: int, end: int) -> tuple[list[float], list[str]]:
    """Measures of the candidate ``text[start:end]``, and the words right before it."""
    value, before = text[start:end], text[max(0, start - 48) : start]
    kinds = re.sub("[a-z]", "a", value.translate(_KIND))
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    size = len(value)
    numbers = [
        float(size),
        changes / size,
        kinds.count("0") / size,
        kinds.count("A") / size,
        len(set(value)) / min(size, 64),
        sum(map(len, _WORDS.findall(value.lower()))) / size,
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(before[-1:] in ('"', "'")),
        float(bool(_NAME.search(before.rstrip(" \t\"'`=:>")))),
        float("://" in before.split(" ")[-1] and text[end : end + 1] == "@"),
        sum(not c.isalnum() for c in value) / size,
    ]
    return numbers, [f"before:{w}" for w in re.findall(r"[a-z]+", before.lower())[-2:]]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per candidate of every whole text: ``(doc_id, start, end, numbers, words)``.
    Texts that are NULL or hold no candidate give none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, source, text in zip(batch["doc_id"], batch["source"], batch["text"], strict=True):
                for start, end in candidate_spans(text):
                    numbers, words = describe(text, start, end)
                    rows.append((key, start, end, numbers, [*words, f"source:{source}"]))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "numbers", "words"])

    ship_code(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")
    )
    return texts.filter("text is not null").mapInPandas(
        run, f"doc_id {kind}, start int, end int, numbers array<double>, words array<string>"
    )


def _flat(found: DataFrame) -> DataFrame:
    return found.select("*", *[F.get("numbers", F.lit(i)).alias(f"f_{name}") for i, name in enumerate(_NUMBERS)])


def train_forest(findings: DataFrame) -> PipelineModel:
    """Learn from ``findings(text, source, secret)``: snippets with one candidate each, and 1
    for a secret or 0 for a false positive. Snippets without a candidate are ignored.

    Of more than ``TRAINING_FINDINGS`` snippets, those with the smallest hashes count, so that
    equal findings give an equal forest. They are stored, since fitting reads them many times."""
    order = F.xxhash64("text", "source"), "text", "source", "secret"
    rows = stored(findings.filter("secret is not null").orderBy(*order).limit(TRAINING_FINDINGS), "labelled-findings")
    # The label travels in the id.
    rows = rows.select(F.col("secret").cast("double").alias("label"), "text", "source")
    found = _flat(candidates(rows, id_col="label")).withColumnRenamed("doc_id", "label")
    stages = [
        HashingTF(inputCol="words", outputCol="context", numFeatures=WORD_BUCKETS, binary=True),
        VectorAssembler(inputCols=[*(f"f_{n}" for n in _NUMBERS), "context"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="onethird"),
    ]
    return Pipeline(stages=stages).fit(found)


def find_secrets(docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """``(doc_id, start, end, score)`` for every candidate that the forest takes for a secret.

    Positions count characters; the score is the share of votes. Documents without a secret
    have no row, and repeated rows give repeated findings.
    """
    judged = forest.transform(_flat(candidates(docs)))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select("doc_id", "start", "end", score.alias("score")).filter("score >= 0.5")
