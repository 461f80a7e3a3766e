"""Token ids of whole texts with a public tokenizer file, on executors."""

from __future__ import annotations

import json
import os
import re

import numpy as np

# Encoded words that one Python worker remembers; the store is emptied beyond it.
REMEMBERED_WORDS = 200_000

# Stands for the end of a word while words are merged. Words that hold it go another way.
_END = "\0"
# A word of Latin letters and what may follow it; normalization leaves these letters alone.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class WordEncoder:
    """Encodes text word by word, with the ids that the tokenizer gives the whole text.

    For a vocabulary with word ends, such as ``word_bpe_49k.json``, white space separates
    words and is dropped, so a text's ids are those of its words in order. Frequent words
    are remembered. New words of plain letters are merged all at once, by the vocabulary's
    ranks; all others go through the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte = _byte_characters()
        ranks, self._ends_word = {}, np.zeros(max(vocabulary.values()) + 1, bool)
        for token, rank in vocabulary.items():
            ends = token.endswith("</w>") and token != "</w>"
            letters = token.removesuffix("</w>") if ends else token
            if all(c in byte for c in letters):
                ranks[bytes(byte[c] for c in letters) + _END.encode() * ends] = rank
                self._ends_word[rank] = ends
        self._merges = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[bytes, bytes] = {}

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, which hold plain small letters or plain punctuation."""
        if not words:
            return []
        ids = np.array(self._merges.encode_ordinary(_END.join(words) + _END), "<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, words: set[bytes]) -> None:
        plain, stops = {}, set()
        for word in words:
            text = word.decode("utf-8", "replace")
            if match := _PLAIN.fullmatch(text):
                plain[word] = match[1].lower(), match[2]
                stops.add(match[2])
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
                self._known[word] = np.array(ids, "<u4").tobytes()
        stops = sorted(stops - {""})
        after = {"": b""} | dict(zip(stops, self._merged(stops), strict=True))
        for word, ids in zip(plain, self._merged([letters for letters, _ in plain.values()]), strict=True):
            self._known[word] = ids + after[plain[word][1]]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = text.encode("utf-8", "replace").split()
        new = set(words).difference(self._known)
        if new:
            if len(self._known) + len(new) > REMEMBERED_WORDS:
                self._known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))
