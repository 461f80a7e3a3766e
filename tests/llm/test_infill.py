"""Fill-in-the-middle examples against a plain split by a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from tidecast.llm.infill import cut_texts, fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_examples_equal_a_plain_split_and_can_be_undone(spark):
    rng = random.Random(5)
    alphabet = "ab Z@[`{.<PSM>\n\x00é字😀́"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "a", "é", "x" * 70_000, "long text, é " * 20_000, "a <P> marker", "<S", texts[0]]
    rows = [(i if i % 50 else None, t, "shadow") for i, t in enumerate(texts)]
    # A column named like a result is ignored.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(3)
    made = fill_in_middle(docs)
    got = made.select("*", restored()).collect()
    assert sorted(map(tuple, got), key=str) == sorted((expected(i, t) for i, t, _ in rows), key=str)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_cuts_do_not_depend_on_the_neighbours_in_a_batch():
    texts = ["abc", "def", "", "é", "́x", "tail"]
    draws = pa.array(np.arange(6) * 7 + 3)
    together = cut_texts(pa.array(texts), draws, draws)
    alone = [cut_texts(pa.array([t]), draws[i : i + 1], draws[i : i + 1])[0] for i, t in enumerate(texts)]
    assert together.to_pylist() == [a.as_py() for a in alone]
    assert cut_texts(pa.array(["skipped", *texts])[1:], draws, draws).equals(together)
