"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at white space, which no token crosses. A segment tree over the
leaves holds the characters and tokens below each node. An edit is located by character
sums; only the leaves it touches, and those that hold the characters right before and after
it, are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tokens import WordEncoder, tokenizer_file
from tidecast.session import ship_code

LEAF_CHARACTERS = 512
_SPACE = re.compile(r"[ \t-\r]")


class TokenTree:
    """Characters and tokens of a text as two heaps: node 1 is the root, 2n and 2n + 1 are
    below node n, and the second half of each heap are the leaves."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts, at = [0], 0
        while found := _SPACE.search(text, at + LEAF_CHARACTERS):
            at = found.end()
            cuts.append(at)
        cuts.append(len(text))
        leaves = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            tree.chars[leaves + i], tree.tokens[leaves + i] = b - a, count(text[a:b])
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if at >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def replace(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Put ``new`` in place of characters ``start`` to ``end``. Returns the new text and
        how many characters were encoded again."""
        first, a = self._leaf(max(0, start - 1))
        last, b = self._leaf(min(end, max(0, len(text) - 1)))
        b += int(self.chars[last])
        region = text[a:start] + new + text[end:b]
        self.chars[first : last + 1] = self.tokens[first : last + 1] = 0
        self.chars[first], self.tokens[first] = len(region), count(region)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return text[:a] + region + text[b:], len(region)


def _counter(tokenizer: str) -> Callable[[str], int]:
    encoder = WordEncoder(tokenizer)
    return lambda text: len(encoder.encode(text)) // 4


def build_trees(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, text, chars, tokens)``: each text with the two heaps of its tree.

    The root of ``tokens`` is the text's token count. A NULL text counts as empty.
    """
    tokenizer = tokenizer_file(tokenizer_dir, "word_bpe_49k.json")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(tokenizer)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            trees = [TokenTree.build(t, count) for t in batch["text"]]
            yield batch.assign(chars=[t.chars for t in trees], tokens=[t.tokens for t in trees])

    ship_code(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, text string, chars array<long>, tokens array<long>"
    )


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Update ``trees`` by ``edits(doc_id, seq, start, end, replacement)``.

    A document's edits are applied by ``seq``; each refers to the text that the one before
    it left. Positions beyond the text mean its end, and a NULL replacement deletes. Returns
    the columns of ``trees`` with ``tokens_before`` and ``encoded_characters``; documents
    without edits are returned as they are.
    """
    tokenizer = tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    listed = F.array_sort(F.collect_list(F.struct("seq", "start", "end", "replacement")))
    edited = trees.join(edits.groupBy("doc_id").agg(listed.alias("edits")), "doc_id", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(tokenizer)
        for batch in batches:
            rows = []
            for key, text, chars, tokens, changes in batch.itertuples(index=False):
                tree, before, encoded = TokenTree(chars.copy(), tokens.copy()), int(tokens[1]), 0
                for change in () if changes is None else changes:
                    start = min(max(0, change["start"]), len(text))
                    end = min(max(start, change["end"]), len(text))
                    text, n = tree.replace(text, start, end, change["replacement"] or "", count)
                    encoded += n
                rows.append((key, text, tree.chars, tree.tokens, before, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "chars", "tokens", "tokens_before", "encoded_characters"])

    ship_code(trees.sparkSession)
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in trees.schema.fields]
    return edited.select("doc_id", "text", "chars", "tokens", "edits").mapInPandas(
        run, ", ".join([*columns, "tokens_before long", "encoded_characters long"])
    )


def edited_token_counts(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Token counts of ``docs`` before and after ``edits``, with the characters in the new
    text and those that had to be encoded again."""
    found = apply_edits(build_trees(docs), edits)
    return found.select(
        "doc_id",
        "tokens_before",
        F.get("tokens", F.lit(1)).alias("tokens_after"),
        F.length("text").cast("long").alias("characters"),
        "encoded_characters",
    )
