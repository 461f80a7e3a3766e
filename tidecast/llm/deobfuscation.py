"""Restoring words that were disguised with look-alike characters, spacing or repetition.

The disguise is a noisy channel: every written character may stand for itself, for a
letter it resembles, or for nothing. A Viterbi search walks that lattice and returns the
reading that letter trigrams of the corpus make likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import ship_code

# Letters that a written character can stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "#": "aeiou",
}
# Costs in nats: a substitution, a character that stands for nothing (more if it resembles
# a letter), a shortened repetition, a word end.
SUBSTITUTED, DROPPED, DROPPED_LOOK_ALIKE, SHORTENED, WORD_END = 1.0, 2.0, 9.0, 0.5, 1.0

# Letters of the model: a-z and the small letters of Latin-1. All else ends a word.
_ALPHABET = " " + "".join(map(chr, [*range(97, 123), *range(0xDF, 0x100)]))
_SIZE = len(_ALPHABET)
_CODE = np.zeros(0x100, np.int64)
_CODE[[ord(c) for c in _ALPHABET[1:]]] = np.arange(1, _SIZE)
_INDEX = {c: i for i, c in enumerate(_ALPHABET)}

_CORE = re.compile(r"^[^\w$@]+|[\W_]+$")
# The same without look-alike signs, which may be letters at either end of a word.
_SIGNS = re.escape("".join(c for c in LOOK_ALIKES if not c.isdigit()))
_WIDE_CORE = re.compile(rf"^[^\w{_SIGNS}]+|(?:[^\w{_SIGNS}]|_)+$")
_PRICE = re.compile(r"[\W\d_]*\d[\W\d_]*")
_DISGUISED = re.compile(r"[^\W\d_].*[\W\d_]|[\W\d_].*[^\W\d_]|(.)\1\1")
_SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")


def letter_trigrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """Log-probability of a letter after two others, counted over all texts of ``docs``.

    Tasks count their own texts; what reaches the driver is one number per trigram of the
    fixed alphabet, whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
                code = np.zeros(len(points) + 3, np.int64)
                code[2:-1] = np.where(points < 0x100, _CODE[points & 0xFF], 0)
                total += np.bincount((code[:-2] * _SIZE + code[1:-1]) * _SIZE + code[2:], minlength=_SIZE**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    ship_code(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    counted = texts.mapInPandas(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SIZE**3, 0.1)
    counts[counted["trigram"].to_numpy(np.int64)] += counted["n"].to_numpy(np.float64)
    counts = counts.reshape(_SIZE, _SIZE, _SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def _readings(char: str, times: int) -> list[tuple[str, float]]:
    """What ``times`` equal characters in a row can stand for, with costs."""
    if char.isspace():
        return [("", 0.0), (" ", WORD_END)]
    found = []
    for letter, cost in [(char, 0.0)] * (char in _INDEX) + [(x, SUBSTITUTED) for x in LOOK_ALIKES.get(char, "")]:
        found.append((letter, cost + SHORTENED * (times > 1)))
        if times > 1:
            found.append((letter * 2, cost + SHORTENED * (times > 2)))
    if char not in _INDEX:
        found.append(("", DROPPED_LOOK_ALIKE if found else DROPPED))
    return found


def readings(written: str, trigrams: np.ndarray, shortest: int) -> Iterator[str]:
    """The likeliest reading of ``written``, in small letters, and of each of its beginnings
    that has at least ``shortest`` characters and ends where a character changes."""
    best = {(0, 0): (0.0, None)}  # last two letters -> cost, and the reading as a linked list
    for run in re.finditer(r"(.)\1*", written.lower(), re.DOTALL):
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (x, y), (so_far, text) in best.items():
            for letters, cost in _readings(run[1], len(run[0])):
                a, b, total = x, y, so_far + cost
                for letter in letters:
                    z = _INDEX[letter]
                    total -= float(trigrams[a, b, z])
                    a, b = b, z
                if (a, b) not in step or total < step[a, b][0]:
                    step[a, b] = (total, (text, letters) if letters else text)
        best = step
        if run.end() >= shortest:
            ends = ((cost - float(trigrams[a, b, 0]), text) for (a, b), (cost, text) in best.items())
            _, text = min(ends, key=lambda end: end[0])
            parts = []
            while text:
                text, letters = text
                parts.append(letters)
            yield "".join(reversed(parts))


def restore(written: str, trigrams: np.ndarray) -> str:
    """The likeliest reading of ``written``, in small letters."""
    return next(readings(written, trigrams, len(written.lower())), "")


def plain_words(word: str, trigrams: np.ndarray) -> set[str]:
    """What a word of a text may say: the word without surrounding punctuation, restored if
    it looks disguised (letters mixed with other characters, or a character three times in a
    row), and its readings with some or all of the look-alike signs at its ends."""
    core, wide = _CORE.sub("", word), _WIDE_CORE.sub("", word)
    found = {restore(core, trigrams) if _DISGUISED.search(core) else core}
    if wide != core and not _PRICE.fullmatch(wide):
        start = wide.find(core) if core else 0
        for begin in {0, start}:
            found.update(readings(wide[begin:], trigrams, start - begin + max(1, len(core))))
    return found


def spelled_out(text: str, trigrams: np.ndarray) -> list[str]:
    """Words written as single characters with white space between them."""
    return [w for run in _SPELLED_OUT.finditer(text) for w in restore(run[0], trigrams).split()]
