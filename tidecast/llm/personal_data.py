"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Emails, IP addresses, payment cards and international phone numbers are reported whenever
their form and checks hold. Bank account numbers (IBAN) and national phone numbers look
like other codes too, so they also need a valid checksum or a telling word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus
from tidecast.session import ship_code

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
# Score of a span before its context is looked at, and the score from which it is reported.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "local_phone": 0.4}
REPORTED = 0.6
# Words that make a span of a kind likelier, or less likely, within so many characters before it.
CONTEXT_CHARACTERS = 40
SUPPORTS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
DOUBTS = ("version", "order", "isbn", "invoice", "example")
CONTEXT_WEIGHT = 0.3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that fails from its first digit fails from the others too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?[0-9]{3,4}\)?[ /-][0-9]{3}[ -]?[0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and how likely they are ``kind``."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts twice."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """The checksum of bank account numbers: letters count from 10, the start goes last."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, go left over the name and right over the domain: linear in long runs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def _further(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IBAN.finditer(text):
        if 15 <= len(m[0].replace(" ", "")) <= 34 and mod_97(m[0]):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def _score(text: str, kind: str, start: int) -> float:
    before = text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
    words = set(re.findall(r"[a-z]+", before))
    score = SCORES[kind] + CONTEXT_WEIGHT * any(w in words or " " in w and w in before for w in SUPPORTS[kind])
    return min(1.0, max(0.0, score - CONTEXT_WEIGHT * any(w in words for w in DOUBTS)))


_MAY_HOLD = re.compile(r"[0-9@]")


def find_spans(text: str) -> list[Span]:
    """All personal data in ``text``, by start and then in the order of ``KINDS``.

    Context never removes an email, IP address, card or international number that passes
    its checks. Other kinds must reach ``REPORTED`` and lie outside all spans before them.
    """
    if not text or not _MAY_HOLD.search(text):
        return []
    found = [Span(kind, start, end, _score(text, kind, start)) for kind, start, end in _proposed(text)]
    taken = sorted((s.start, s.end) for s in found)
    for kind, start, end in _further(text):
        score = _score(text, kind, start)
        if score >= REPORTED and not any(a < end and start < b for a, b in taken):
            found.append(Span(kind, start, end, score))
            taken.append((start, end))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str) -> str:
    """``text`` with each span of personal data replaced by its kind, as in ``<EMAIL>``."""
    parts, done = [], 0
    for span in find_spans(text):
        if span.end > done:
            if span.start >= done:
                parts += [text[done : span.start], f"<{span.kind.upper()}>"]
            done = span.end
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: kind, start, end and score per span.

    Positions count characters. NULL and empty texts have no spans; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    ship_code(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, score: double>>"
    )


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; NULL texts stay NULL."""

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    ship_code(docs.sparkSession)
    return docs.withColumn(text_col, F.pandas_udf(run, "string")(F.col(text_col)))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    parts = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, parts), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four certain kinds, a digest of where
    they are, and all spans as ``kind:start:end``."""
    found = personal_data(read_corpus(spark, data_dir))
    certain = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(_written(certain), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
