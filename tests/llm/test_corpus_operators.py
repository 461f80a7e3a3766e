"""Corpus operators on small tables, against plain loops or known answers.

All texts, contacts, insults and credentials are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidecast.llm import deobfuscation, personal_data, quality_rules, secrets, sharding, toxicity
from tidecast.llm.decontamination import benchmark_leaks
from tidecast.llm.near_duplicates import near_duplicates
from tidecast.llm.sharding import shard
from tidecast.llm.token_counts import edited_token_counts

WORDS = ["".join(random.Random(i).choices("aeioulnrstmkd", k=3 + i % 6)) for i in range(900)]


def _words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def _table(spark, texts: list[tuple]):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("window", F.lit("an extra column"))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rows: list[tuple] = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (5, "a b")]
    for group in range(12):
        words = _words(group, 60 + 10 * group)
        for copy in range(5):
            changed = list(words)
            for at in random.Random(copy + 100 * group).sample(range(len(words)), copy * len(words) // 40):
                changed[at] = f"new{at}"
            rows.append((10 * group + 10 + copy, " ".join(changed)))
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group_of = {k: k for k in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group_of[a] = group_of[b] = min(group_of[a], group_of[b])
    found = near_duplicates(_table(spark, rows + rows[:8]), width=2).collect()
    assert len(found) == len(rows) + 8
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), group_of[k]) for k, s in sets.items()}
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found)


def test_quality_measures_equal_plain_counts(spark):
    line = "the same five words here again"
    rows = [(1, " ".join(_words(1, 50))), (2, f"{line}\n{line}\n#$ {line}\n\n"), (3, None), (4, ""), (5, "a b c d e " * 3), (6, "a a a a a a a")]
    rows += [(7, "x y " + " ".join(_words(2, 20) * 2)), (8, "A|B\tC\x0bD  E")]
    docs = _table(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    for r in quality_rules.measure(docs).collect():
        text = dict(rows)[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (1, 400), (3, 300), (10, 2000), (0, 1)]
    df = spark.createDataFrame(cases, "k long, n long")
    for r in df.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p")).collect():
        if r["k"] < 0.0125 * r["n"]:
            exact = sum(comb(r["n"], i) * 0.0125**i * 0.9875 ** (r["n"] - i) for i in range(r["k"] + 1))
            assert r["p"] == pytest.approx(exact, rel=1e-9)


def test_personal_data_spans():
    text = "Mail a.b+c@ex-ample.co.uk, @x.y, host 10.0.0.255 or 1.2.3.999; card 4111 1111 1111 1111 not 4111 1111 1111 1112, tel +44 (0)20 7946 0018."
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b+c@ex-ample.co.uk"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (0)20 7946 0018"),
    ]
    assert personal_data.redact("to a@b.cd now") == "to <EMAIL> now"
    assert personal_data.mod_97("GB82 WEST 1234 5698 7654 32") and not personal_data.mod_97("GB83 WEST 1234 5698 7654 32")
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for seed in range(3000):
        text = "".join(random.Random(seed).choices("ab.@-_ ", k=14))
        found = [(s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "email"]
        assert found == [m.span() for m in pattern.finditer(text)], text


def test_toxicity_of_held_out_texts(spark):
    insults = ["dumbskull", "du1mbskull".replace("1", ""), "dumb5kull", "duuumbskull", "dumb$kull"]
    rows = [(i, " ".join([*_words(i, 30), *([insults[i % 5]] if i % 3 == 0 else [])])) for i in range(400)]
    docs = _table(spark, [*rows, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    judged = [r["predicted"] == int(r["doc_id"] % 3 == 0) for r in found if r["held_out"] and r["doc_id"] < 400]
    assert len(found) == 402 and sum(judged) >= 0.95 * len(judged)


def test_signs_at_the_ends_of_a_word_can_be_letters(spark):
    # Made-up disguises of harmless words.
    docs = _table(spark, [(i, "the glass of an ass is idle on the grass and the idle ass has to pass") for i in range(20)])
    trigrams = deobfuscation.letter_trigrams(docs, "text")
    for written, word in {"a$$": "ass", "(a$$!!)": "ass", "@$$": "ass", "!dle": "idle", "gla$$,": "glass", "pass!": "pass"}.items():
        assert word in deobfuscation.plain_words(written, trigrams), written
    assert deobfuscation.plain_words("$100!", trigrams) == {"$100"}


def test_shards_hold_every_row_in_equal_bytes(spark):
    rows = [(i, " ".join(_words(i, 5 + i % 40))) for i in range(1500)] + [(i, "copied text") for i in range(1500, 2300)] + [(1, None), (1, None), (2, "")]
    found = shard(_table(spark, rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 0.02 * max(sizes.values())
    for s in sizes:
        assert sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found)))


def test_restated_benchmark_questions_are_found(spark):
    question = "A farmer named Mary sells {} eggs every morning and keeps the other {} eggs for baking bread at home with friends"
    rows = [
        (1, "Some text. " + question.format(16, 3) + ". More text."),
        (2, "Other text. " + question.format(45, 7) + " and so on."),
        (3, " ".join(_words(3, 200))),
        (4, None),
        (5, ""),
    ]
    benchmark = spark.createDataFrame([(7, question.format(16, 3)), (8, "short"), (9, None)], "item_id long, text string")
    found = benchmark_leaks(_table(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["restated"]) for r in found} == {(1, 7, False), (2, 7, True)}


def _leaks(spark, texts: list[str], items: list[str]) -> set[tuple]:
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_leaks(_table(spark, list(enumerate(texts))), benchmark).collect()
    return {(r["doc_id"], r["item_id"], r["restated"]) for r in found}


def test_benchmark_items_of_mostly_numbers_and_short_ones_are_found(spark):
    items = ["A train travels 60 km in 2 hours", "What is 48 + 27?", "Paris"]
    texts = [
        "We read: A train travels 60 km in 2 hours. How fast is it?",
        "We read: A train travels 90 km in 3 hours. How fast is it?",
        "They ask what is 48+27? 75, of course, as in Paris.",
        "They ask what is 48 - 27? And what is 48 + 28?",
        "A train travels through the night in 2 hours",
    ]
    assert _leaks(spark, texts, items) == {(0, 0, False), (1, 0, True), (2, 1, False)}


def test_restated_questions_that_repeat_themselves_are_found(spark):
    apples = "Then Anna has {} red apples and Ben has {} red apples and Carl has {} red apples"
    coins = "A baker named Mary sells {} loaves every morning and keeps the other {} loaves for friends at home"
    texts = [
        "Text. " + apples.format(4, 6, 9) + ".",
        "Text. " + coins.format(20, 3) + ". Other text. " + coins.format(50, 8) + ".",
        "Text. " + coins.format(20, 3).replace("every", "on every single").replace("other", "last") + ".",
    ]
    assert _leaks(spark, texts, [apples.format(3, 5, 7), coins.format(16, 4)]) == {(0, 0, True), (1, 1, True), (2, 1, True)}


def test_common_phrases_far_apart_are_no_benchmark_leak(spark):
    phrases = ["at the end of the day", "on the other hand it is", "in the middle of the night"]
    item, text = (" ".join(f"{p} {' '.join(_words(seed + i, n))}" for i, p in enumerate(phrases)) for seed, n in ((50, 20), (60, 300)))
    assert _leaks(spark, [text, f"{' '.join(_words(70, 300))} {item}"], [item]) == {(1, 0, False)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with vocabulary files")
def test_edited_counts_equal_counts_of_the_new_text(spark):
    texts = {1: " ".join(_words(1, 2000)), 2: "short text", 3: "", 4: None, 5: "x" * 1500}
    edits = [(1, 1, 700, 705, "It's new"), (1, 2, 0, 3, ""), (1, 3, 10**6, 10**6, " end"), (2, 1, 5, 6, None), (3, 1, 0, 0, "now"), (5, 1, 700, 800, " ")]
    after = {k: t or "" for k, t in texts.items()}
    for key, _, start, end, new in edits:
        after[key] = after[key][:start] + (new or "") + after[key][end:]
    edit_rows = spark.createDataFrame(edits, "doc_id long, seq int, start int, end int, replacement string")
    none = spark.createDataFrame([], edit_rows.schema)
    edited = {r["doc_id"]: r for r in edited_token_counts(_table(spark, list(texts.items())), edit_rows).collect()}
    fresh = {r["doc_id"]: r["tokens_after"] for r in edited_token_counts(_table(spark, list(after.items())), none).collect()}
    assert {k: r["tokens_after"] for k, r in edited.items()} == fresh
    assert edited[1]["encoded_characters"] < edited[1]["characters"] / 2


def test_forest_tells_secrets_from_look_alikes(spark):
    def snippet(i: int) -> tuple:
        value = "".join(random.Random(i).choices("0123456789abcdef", k=40))
        return (f'set password = "{value}" here' if i % 2 else f"see commit {value} for more", "web", i % 2)

    forest = secrets.train_forest(spark.createDataFrame([snippet(i) for i in range(300)], "text string, source string, secret int"))
    rows = [(i, snippet(i)[0], "web") for i in range(1000, 1060)] + [(1, None, None), (2, "", "web")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), forest).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(1000, 1060) if i % 2}


def test_short_and_odd_credentials_are_candidates():
    # Made-up credentials.
    texts = {
        "set DB_PASSWORD=hunter2, then go": ["hunter2"],
        """{"password" : "p@ss w,rd!"}""": ["p@ss w,rd!"],
        "api-key: qwertzuiopasdfghjklyx.": ["qwertzuiopasdfghjklyx"],
        "see postgres://admin:s3c!r:t@db.local/main": ["s3c!r:t"],
        "https://a.local/?token=ab.c&user=me": ["ab.c"],
        "bare kQzWvBnMxLpRtYsDfG here": ["kQzWvBnMxLpRtYsDfG"],
        "At 10:30 we met: http://a.local:80/x": [],
    }
    assert {t: [t[a:b] for a, b in secrets.candidate_spans(t)] for t in texts} == texts


def test_forest_finds_short_passwords(spark):
    def snippet(i: int) -> tuple:
        # Made-up passwords.
        value = "".join(random.Random(i).choices("abcdefgh23456789!$%", k=9))
        return (f"log in with password: {value} here" if i % 2 else f"the password: {WORDS[i % 900]} is asked for", "web", i % 2)

    forest = secrets.train_forest(spark.createDataFrame([snippet(i) for i in range(300)], "text string, source string, secret int"))
    rows = [(i, *snippet(i)[:2]) for i in range(1000, 1060)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), forest).collect()
    judged = {r["doc_id"] for r in found}
    assert sum((i in judged) == bool(i % 2) for i in range(1000, 1060)) >= 57


def test_rows_without_an_id_or_with_a_shared_one_are_cleaned_too(spark, scratch):
    copied, leaked, other = (" ".join(_words(seed, 40)) for seed in (80, 81, 82))
    docs = _table(spark, [(None, copied), (None, copied), (1, copied), (1, copied), (1, other), (None, leaked), (2, None)])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, scratch)
    assert Counter(r["text"] for r in kept.collect()) == Counter([copied, other, leaked, None])
    clean = corpus_pipeline.remove_benchmark_leaks(spark, kept, scratch)
    assert Counter(r["text"] for r in clean.collect()) == Counter([copied, other, None])


def test_shards_of_few_or_no_rows(spark):
    docs = _table(spark, [(i, f"text {i} " * (i % 9)) for i in range(40)])
    splitters = sharding.find_splitters(
        docs.select(F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", F.lit(1)).alias("id_key"), F.length("text").alias("size")), 4, 3
    )
    assert len(splitters) == 11 and splitters == sorted(splitters)
    rows = sharding.shard(docs, 3).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs.limit(0)).collect() == []
    assert len(sharding.shard(docs.limit(1)).collect()) == 1


def test_no_documents_hold_no_secrets(spark):
    def snippet(i):
        value = "".join(random.Random(i).choices("abcdef0123456789", k=32))
        return (f'token = "{value}"' if i % 2 else f"commit {value}", None, i % 2)

    # Made up: no real credentials.
    findings = spark.createDataFrame([snippet(i) for i in range(200)], "text string, source string, secret int")
    forests = [secrets.train_forest(f) for f in (findings, findings.repartition(5))]
    docs = spark.createDataFrame([(i, snippet(i + 500)[0], "s") for i in range(40)], "doc_id long, text string, source string")
    first, second = (sorted(map(tuple, secrets.find_secrets(docs, f).collect())) for f in forests)
    assert first == second and {r[0] % 2 for r in first} == {1}
    assert secrets.find_secrets(docs.limit(0), forests[0]).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with vocabulary files")
def test_edited_counts_equal_the_tokenizer_on_the_new_text(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(8)
    texts = {i: " ".join(_words(i, rng.randint(0, 900))) + rng.choice(["", " it's 12.5%!", "\n\tÜber élan 漢字"]) for i in range(30)}
    edits, after = [], dict(texts)
    for key in texts:
        for seq in range(3):
            start = rng.randint(0, len(after[key]))
            end, new = start + rng.randint(0, 60), rng.choice(["", " ", "new words, ", "é", "x" * 300])
            edits.append((key, seq, start, end, new))
            after[key] = after[key][:start] + new + after[key][end:]
    changes = spark.createDataFrame(edits, "doc_id long, seq int, start int, end int, replacement string")
    found = {r["doc_id"]: r["tokens_after"] for r in edited_token_counts(_table(spark, list(texts.items())), changes).collect()}
    assert found == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in after.items()}


def test_empty_tables_give_no_rows(spark):
    docs = _table(spark, [(1, "some text")]).withColumn("lang", F.lit("en")).limit(0)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").limit(0)
    items = spark.createDataFrame([(1, "What is the sum of 3 and 4 apples?")], "item_id long, text string")
    measured = quality_rules.measure(docs)
    assert quality_rules.choose_cutoffs(measured, labels).collect() == []
    assert near_duplicates(docs).collect() == []
    assert personal_data.personal_data(docs).collect() == []
    assert benchmark_leaks(docs, items).collect() == []
    assert benchmark_leaks(_table(spark, [(1, "some text")]), items.limit(0)).collect() == []
