"""Repeated passages and packing, against plain loops over small texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tidecast.llm import packing
from tidecast.llm.repeated_passages import remove_repeats
from tidecast.llm.tokens import WordEncoder, tokenizer_file


def _prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéfghilmnorstu", k=r.randint(2, 9))) for _ in range(words))


def _without_repeats(texts: dict[int, str | None]) -> dict[int, tuple]:
    raws = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(raw[i : i + 200] for raw in raws.values() for i in range(len(raw) - 199))
    found = {}
    for k, raw in raws.items():
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 199):
            if seen[raw[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        found[k] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_passages_equal_a_plain_search(spark):
    shared, line = _prose(1, 60), "all rights reserved by nobody at all "
    texts = {
        1: _prose(2, 80) + shared + _prose(3, 40),
        2: shared + " " + _prose(4, 30),
        3: _prose(5, 20) + shared[10:260] + _prose(6, 20) + shared[10:260],
        4: line * 12,
        5: _prose(7, 90),
        6: _prose(7, 90),
        7: _prose(7, 90)[:-1] + "x",
        8: shared[:100],
        9: "",
        10: None,
        11: "x" * 450,
        12: _prose(8, 50) + shared.encode()[:199].decode(errors="ignore"),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = remove_repeats(docs).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found}
    assert got == _without_repeats(texts)


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture()
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return tokenizer_file(None, "word_bpe_49k.json")


def test_word_encoder_equals_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    texts = ["", " \n", "It's 3.14% of U.S. GDP -- really?!", "ÀÉîß straße Ελλάδα 日本語 x́", _prose(3, 300), "a" * 500, "İstanbul x"]
    whole = Tokenizer.from_file(tokenizer)
    for text in texts:
        ids = np.frombuffer(WordEncoder(tokenizer).encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_packed_documents_restore_every_text(spark, tokenizer):
    texts = [(i, _prose(i, 5 + 37 * i % 400)) for i in range(60)] + [(100, _prose(9, 4000)), (101, ""), (102, None), (7, "again"), (7, "again")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumnRenamed("extra", "length")
    rows = packing.pack_documents(docs).collect()
    encoder = WordEncoder(tokenizer)
    want = Counter((k, encoder.encode(t or "") + bytes(4)) for k, t in texts)
    whole = Counter((r["doc_id"], bytes(r["ids"])) for r in rows if r["doc_id"] != 100)
    assert whole == Counter({k: n for k, n in want.items() if k[0] != 100})
    cut = sorted((r for r in rows if r["doc_id"] == 100), key=lambda r: r["piece"])
    assert b"".join(r["ids"] for r in cut) == encoder.encode(texts[60][1]) + bytes(4)
    assert all(r["length"] == packing.SEQUENCE_TOKENS for r in cut[:-1])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // packing.SEQUENCE_TOKENS)


def test_exact_complements_fill_sequences():
    plan = packing.plan_sequences({60: 5, 40: 5, 30: 2, 20: 2, 10: 2, 99: 1}, 100)
    assert sum(times for lengths, times in plan if sum(lengths) == 100) == 6
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert used == {60: 5, 40: 5, 30: 2, 20: 2, 10: 2, 99: 1}
