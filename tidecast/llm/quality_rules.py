"""Quality rules with a guaranteed limit on good documents lost.

Whole texts are measured with Spark's own functions. Fixed base rules drop very short and
very repetitive texts. Further rules each compare one measure with a cutoff, chosen per
stratum from labelled documents: a cutoff is allowed only if an exact binomial test shows
that it rejects at most the permitted share of good documents. Cutoffs are tried from the
loosest on until one fails, so their number costs nothing; the error level is divided
among all rules and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus, stored

# With this confidence, no stratum loses more than this share of its good documents.
CONFIDENCE = 0.95
FALSE_REJECTIONS = 0.05
# Measures that are compared with a cutoff, as shares.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
WINDOW_WORDS = 5
_SPACE = r"\x20\x09-\x0D"


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """Words inside windows that occur twice or more, given the windows sorted with their places."""
    same = lambda i, x: F.coalesce(F.get(ordered, i)["window"] == x["window"], F.lit(False))
    twice = F.transform(ordered, lambda x, i: F.when(same(i - 1, x) | same(i + 1, x), x["at"]))
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        F.array_sort(F.array_compact(twice)),
        start,
        lambda sofar, at: F.struct(
            at.alias("last"), (sofar["words"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("words")
        ),
    )
    return F.when(F.size(ordered) > 0, covered["words"]).otherwise(0).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts on each whole text, and whether it fails the base rules.

    A NULL text counts as empty, which fails for having fewer than ten words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    without = lambda characters: F.length(F.regexp_replace(text, f"[{characters}]+", ""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        stratum.alias("stratum"),
        words.alias("words"),
        lines.alias("lines"),
        (F.length(text) - without(r"#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.length(text) - without("A-Z")).cast("long").alias("n_capitals"),
    )
    found = found.select(
        "doc_id",
        "stratum",
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    at = F.when(F.col("n_words") >= WINDOW_WORDS, F.sequence(F.lit(0), (F.col("n_words") - WINDOW_WORDS).cast("int")))
    windows = F.transform(at, lambda i: F.xxhash64(*[F.get("hashes", i + j) for j in range(WINDOW_WORDS)]))
    found = found.withColumn("windows", F.coalesce(windows, F.array().cast("array<long>"))).drop("hashes")
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    found = found.withColumn("ordered", F.when(repeats, placed).otherwise(F.slice(placed, 1, 0)))
    found = found.withColumn("n_repeat_words", _repeated_words(F.col("windows"), F.col("ordered")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).drop("windows", "ordered")


def _log_factorial(n: Column) -> Column:
    """Stirling's series on n + 8, exact to double precision, and back by the recurrence."""
    z = n + 8.0
    series = (z + 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    steps = F.lit(0.0)
    for i in range(1, 9):
        steps = steps + F.log(n + float(i))
    return series + 1 / (1260 * z * z * z * z * z) - steps


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials of probability ``p``.

    Sums from term ``k`` down. Beyond the mean, where a cutoff has failed anyway, it is
    given as 1. Below it, terms shrink so fast that those left out are under 1e-300.
    """
    k, n = k.cast("double"), n.cast("double")
    highest = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(sofar: Column, j: Column) -> Column:
        term = sofar["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (sofar["sum"] + term).alias("sum"))

    terms = F.sequence(F.lit(0), F.least(k, 40 * F.sqrt(n) + 40).cast("int"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(highest) * F.aggregate(terms, start, add)["sum"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``(stratum, rule, cutoff)`` for the rules that may reject documents of a stratum.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. Among the cutoffs that pass the
    test, the one is taken that rejects most bad documents, less twice the good ones it
    rejects. A stratum with too few labelled documents gets no cutoff and loses nothing.
    """
    labelled = measured.filter("not base_failed").join(
        labels.filter("quality is not null").select("doc_id", "quality").distinct(), "doc_id"
    )
    shares = [F.struct(F.lit(rule).alias("rule"), _passed(rule).alias("passed")) for rule in RULES]
    counts = labelled.select("stratum", "quality", F.explode(F.array(*shares)).alias("r"))
    counts = counts.groupBy("stratum", "r.rule", "r.passed").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    )
    counts = stored(counts, "quality-counts")
    strata = counts.select("stratum").distinct().count()
    # Every cutoff is tried, also where no document lies between it and the next.
    cells = counts.select("stratum", "rule").distinct()
    cells = cells.withColumn("passed", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))))
    counts = cells.join(counts, ["stratum", "rule", "passed"], "left").na.fill(0, ["good", "bad"])

    group = Window.partitionBy("stratum", "rule")
    down = group.orderBy(F.desc("passed"))
    tried = counts.select(
        "stratum",
        "rule",
        "passed",
        F.sum("good").over(group).alias("n_good"),
        F.sum("good").over(down).alias("good"),
        F.sum("bad").over(down).alias("bad"),
    ).filter("passed > 0")
    limit = FALSE_REJECTIONS / len(RULES)
    level = (1 - CONFIDENCE) / (len(RULES) * max(1, strata))
    tried = tried.withColumn("holds", binomial_tail(F.col("good"), F.col("n_good"), limit) <= level)
    tried = tried.withColumn("holds", F.min("holds").over(down)).filter("holds and bad > 2 * good")
    best = F.max(F.struct(F.expr("bad - 2 * good").alias("gain"), "passed"))
    chosen = tried.groupBy("stratum", "rule").agg(best.alias("best"))
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("best.passed"))
    return chosen.select("stratum", "rule", cutoff.alias("cutoff"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _passed(rule: str) -> Column:
    """How many cutoffs a document's measure exceeds."""
    found = F.lit(0)
    for cutoff in CUTOFFS:
        found = found + (_share(rule) > cutoff).cast("int")
    return found


def apply_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """Measures of every row of ``docs``, ``base_failed``, and ``kept``: the verdict of all rules.

    Documents without a stratum form one of their own. Repeated rows are judged alike.
    """
    measured = stored(measure(docs, id_col, text_col, stratum_col), "quality-measures")
    cutoffs = choose_cutoffs(measured, labels).groupBy("stratum")
    cutoffs = cutoffs.pivot("rule", list(RULES)).agg(F.first("cutoff"))
    cutoffs = cutoffs.select("stratum", *[F.col(r).alias(f"cutoff_{r}") for r in RULES])
    found = measured.join(cutoffs, "stratum", "left")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_share(rule) > F.col(f"cutoff_{rule}"), F.lit(False))
    return found.withColumn("kept", ~F.col("base_failed") & ~rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = apply_rules(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept")
