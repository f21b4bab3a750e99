"""Judge text quality by rules that vote, weighed by how accurate each proves to be.

Every rule votes good, bad, or abstains. Expectation-maximisation learns the
rules' accuracies from how they agree, without labels, and a text's verdict is
the probability that it is good given all votes. All of it runs as built-in
column expressions. Training needs only the counts of vote patterns, whose
number the rules bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ossmill.config import new_run_dir

WORDS = r"[ \t-\r]+"
MIN_WORDS = 50
#: A text fails outright if more than this share (in hundredths) of its words is repeated in 3-word windows.
MAX_REPEATED = 50
#: Per rule: name, the measure (a column expression), good up to, bad from. In between, the rule abstains.
VOTES = (
    ("symbols", "try_divide(n_symbols, word_chars)", 0.01, 0.05),
    ("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.05, 0.3),
    ("repeated_words", "try_divide(n_repeat_words, n_words)", 0.2, 0.4),
    ("word_length", "abs(try_divide(word_chars, n_words) - 5.5)", 2.5, 4.5),
)
#: Share of good texts and accuracy of each rule that learning starts from.
START_GOOD, START_ACCURACY = 0.8, 0.8
ROUNDS = 50


def measures(text: Column) -> Column:
    """Word and line counts of a text as one struct: n_words, word_chars, n_symbols, n_dup_lines, n_lines, n_repeat_words.

    Words are divided by ASCII white space, and lines by line feeds. Lines without a word do not count.
    """
    filled = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(filled, WORDS), lambda w: w != "")

    def of_words(w: Column) -> Column:
        grams = F.when(F.size(w) < 3, F.array().cast("array<struct<gram:bigint,at:int>>")).otherwise(F.transform(
            F.arrays_zip(w.alias("a"), F.slice(w, 2, F.size(w)).alias("b"), F.slice(w, 3, F.size(w)).alias("c")),
            lambda x, i: F.struct(F.xxhash64(x["a"], x["b"], x["c"]).alias("gram"), i.alias("at"))))
        full = F.slice(grams, 1, F.greatest(F.size(w) - 2, F.lit(0)))

        def of_sorted(s: Column) -> Column:
            pairs = F.arrays_zip(s.alias("x"), F.slice(s, 2, F.size(s)).alias("y"))
            equal = F.filter(pairs, lambda p: p["x"]["gram"] == p["y"]["gram"])
            at = F.concat(F.transform(equal, lambda p: p["x"]["at"]), F.transform(equal, lambda p: p["y"]["at"]))
            return bind(at, lambda a: F.size(F.array_union(F.array_union(a, F.transform(a, lambda i: i + 1)), F.transform(a, lambda i: i + 2))))

        return F.struct(F.size(w).alias("n_words"), bind(F.array_sort(full), of_sorted).alias("n_repeat_words"))

    lines = F.filter(F.split(filled, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counted = bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return F.struct(
        bind(words, of_words).alias("words"), counted.alias("lines"),
        F.length(F.translate(filled, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length(filled) - F.length(F.translate(filled, "#*$%&|<>", ""))).alias("n_symbols"))


def bind(value: Column, use) -> Column:
    """`use` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def votes(rules=VOTES) -> list[Column]:
    """1 for good, -1 for bad, 0 for abstaining, which is also the vote on an empty text."""
    found = []
    for name, measure, good, bad in rules:
        value = F.expr(measure)
        found.append(F.when(value <= good, 1).when(value >= bad, -1).otherwise(0).alias(name))
    return found


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts, and per rule how often it votes good on good texts and bad on bad ones.

    `patterns` has each combination of votes with its number of texts. Counts are smoothed by one.
    """
    rules = len(patterns[0][0]) if patterns else 0
    good, accuracy = START_GOOD, [(START_ACCURACY, START_ACCURACY)] * rules
    for _ in range(ROUNDS if patterns else 0):
        weights = [(vote, count, posterior(vote, good, accuracy)) for vote, count in patterns]
        total = sum(count for _, count, _ in weights)
        good = (sum(count * p for _, count, p in weights) + 1) / (total + 2)
        accuracy = []
        for k in range(rules):
            cast = [(vote[k], count, p) for vote, count, p in weights if vote[k]]
            right = sum(c * p for v, c, p in cast if v > 0) + START_ACCURACY, sum(c * (1 - p) for v, c, p in cast if v < 0) + START_ACCURACY
            seen = sum(c * p for _, c, p in cast) + 1, sum(c * (1 - p) for _, c, p in cast) + 1
            # A rule is never taken for worse than chance, so that good and bad cannot change places.
            accuracy.append(tuple(min(0.999, max(0.5, r / s)) for r, s in zip(right, seen)))
    return good, accuracy


def log_odds(good: float, accuracy: list[tuple[float, float]]) -> tuple[float, list[tuple[float, float]]]:
    """What each rule's good and bad vote adds to the log odds of a good text."""
    return math.log(good / (1 - good)), [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in accuracy]


def posterior(vote: tuple[int, ...], good: float, accuracy: list[tuple[float, float]]) -> float:
    odds, weights = log_odds(good, accuracy)
    odds += sum(w[0] if v > 0 else w[1] for v, w in zip(vote, weights) if v)
    return 1 / (1 + math.exp(-odds))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=VOTES) -> DataFrame:
    """Per row of `docs`: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, quality and kept.

    A text under 50 words, or with over half of its words in repeated 3-word windows, fails outright. The
    others are kept if their quality, the probability of a good text, is at least one half. A null text
    counts as empty. Repeated rows are judged alike. Other columns are not read.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), measures(F.col(f"`{text_col}`")).alias("m"))
    measured = rows.select("id", "m.words.*", "m.lines.*", "m.word_chars", "m.n_symbols").select(
        "id", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")))
    names = [name for name, *_ in rules]
    voted = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    # Measuring is the costly part and both the votes and the result need it, so it is written once.
    folder = new_run_dir(docs.sparkSession, "quality")
    voted.select("*", *votes(rules)).write.parquet(folder)
    voted = docs.sparkSession.read.parquet(folder)
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in voted.where("not base_failed").groupBy(*names).count().collect()]
    odds, weights = log_odds(*learn_accuracies(patterns))
    total = F.lit(odds)
    for name, (for_good, for_bad) in zip(names, weights):
        total = total + F.when(F.col(name) > 0, for_good).when(F.col(name) < 0, for_bad).otherwise(0.0)
    quality = 1 / (1 + F.exp(-total))
    return voted.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        quality.alias("quality"), (~F.col("base_failed") & (quality >= 0.5)).alias("kept"))
