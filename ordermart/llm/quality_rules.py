"""Quality filter that weighs simple rules instead of asking for all of them.

Each rule looks at one trait of a text and votes good, bad or not at all. How far a
rule can be trusted is learned without labels: expectation-maximisation finds the
accuracies and the share of good texts under which the votes of the whole corpus are
most likely. A text is kept if it is probably good given its votes.

The number of vote patterns is bounded by the rules, not by the corpus, so only
their counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import stage
from ordermart.sources.tables import read_table

WORD = r"[^ \t-\r]++"
SPACE = r"[ \t-\r]++"
WINDOW = 8
KEEP_FROM = 0.5
#: How often a rule is right on good and on bad texts, to begin with.
START = (0.9, 0.5)
PRIOR = 0.02


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of words which occurs twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda seen: F.filter(seen, lambda x, k: F.coalesce((x["h"] == F.get(seen, k - 1)["h"]) | (x["h"] == F.get(seen, k + 1)["h"]), x["h"] == F.coalesce(F.get(seen, k - 1)["h"], F.get(seen, k + 1)["h"])))
        starts = F.array_sort(F.transform(let(placed, again), lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
        add = lambda acc, i: F.struct((i + window).alias("end"), (acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n"))
        return F.aggregate(starts, none, add)["n"]

    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))),
    )
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("bigint")))
    return F.when(F.size(words) > window, counted).otherwise(F.lit(0).cast("bigint"))


def traits(text: Column) -> dict[str, Column]:
    """What the rules look at; a NULL text has no words, symbols or lines."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    numbers = let(
        words,
        lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct"), _repeated_words(w).alias("n_repeat_words")),
    )
    return {
        "word_numbers": numbers,
        "word_chars": without(SPACE).cast("bigint"),
        "n_symbols": (F.length(text) - without(r"[#*$%&|<>]")).cast("bigint"),
        "n_marks": (F.length(text) - without(r"[!-/:-@\[-`{-~]")).cast("bigint"),
        "n_capitals": (F.length(text) - without("[A-Z]")).cast("bigint"),
        "line_numbers": let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))),
    }


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1)


def rules() -> dict[str, Column]:
    """Votes by rule over the columns of ``measure``: 1 good, 0 bad, NULL no opinion."""
    c, words = F.col, F.greatest(F.col("n_words"), F.lit(1))
    return {
        "few_symbols": _vote(c("n_symbols") < 0.02 * words, c("n_symbols") > 0.2 * words),
        "few_marks": _vote(c("n_marks") < 0.4 * words, c("n_marks") > 0.7 * words),
        "few_capitals": _vote(c("n_capitals") < 0.1 * c("word_chars"), c("n_capitals") > 0.4 * c("word_chars")),
        "word_length": _vote((c("word_chars") > 3 * words) & (c("word_chars") < 9 * words), (c("word_chars") < 2 * words) | (c("word_chars") > 14 * words)),
        "no_repeats": _vote((c("n_repeat_words") == 0) & (words >= 50), c("n_repeat_words") > 0.1 * words),
        "own_lines": _vote((c("n_dup_lines") == 0) & (c("n_lines") >= 3), c("n_dup_lines") > 0.3 * c("n_lines")),
        "rich_vocabulary": _vote((c("n_distinct") > 0.35 * words) & (words >= 20), c("n_distinct") < 0.15 * words),
    }


def learn_accuracies(patterns: Mapping[tuple[int | None, ...], int], passes: int = 500) -> tuple[float, list[tuple[float, float]]]:
    """Share of good texts, and for each rule how often it is right on good and on bad ones.

    ``patterns`` counts the texts by their votes. Votes count as independent given the
    quality. Rules are expected to condemn few good texts but to miss many bad ones:
    the search starts from there, and ``PRIOR`` of the texts count as further good votes.
    It ends when nothing changes any more, after ``passes`` at the latest.
    """
    width = len(next(iter(patterns), ()))
    share, right = 0.8, [START] * width
    prior = 2 + PRIOR * sum(patterns.values())
    for _ in range(passes):
        total = good_total = 0.0
        sums = [[0.99 * prior, prior, 1.0, 2.0] for _ in range(width)]  # so that no rule becomes certain
        for votes, n in patterns.items():
            good = n / (1 + math.exp(-log_odds(votes, share, right)))
            total, good_total = total + n, good_total + good
            for vote, s in zip(votes, sums):
                if vote is not None:
                    s[0] += good * vote
                    s[1] += good
                    s[2] += (n - good) * (1 - vote)
                    s[3] += n - good
        new_share = (good_total + 0.8) / (total + 1)
        new = [(a / b, c / d) for a, b, c, d in sums]
        moved = max([abs(new_share - share), *(abs(x - y) for p, q in zip(new, right) for x, y in zip(p, q))])
        share, right = new_share, new
        if moved < 1e-9:
            break
    return share, right


def log_odds(votes: tuple[int | None, ...], share: float, right: list[tuple[float, float]]) -> float:
    """How much likelier good is than bad, given the votes, as a logarithm."""
    return math.log(share / (1 - share)) + sum(_weight(vote, *r) for vote, r in zip(votes, right) if vote is not None)


def _weight(vote: int, good: float, bad: float) -> float:
    return math.log(good / (1 - bad)) if vote else math.log((1 - good) / bad)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the traits of every text, written once and read back."""
    found = docs.select("doc_id", *[column.alias(name) for name, column in traits(F.col("text")).items()])
    return stage(found.select("doc_id", "word_numbers.*", "word_chars", "n_symbols", "n_marks", "n_capitals", "line_numbers.*"), "traits")


def judge(docs: DataFrame) -> DataFrame:
    """Traits, votes and verdict for each row of ``docs``, which has doc_id and text.

    ``base_failed`` marks texts of under 20 words and those in which over 30% of the words
    are repeated passages; they are never kept. All others are kept if they are good with
    a probability (``quality``) of at least ``KEEP_FROM``. The accuracies are learned from
    the texts that pass, as only those are left to the rules. NULL and empty texts have no
    words and fail. Repeated rows are judged alike, each of them.
    """
    votes = rules()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measure(docs).withColumn("base_failed", failed)
    counted = measured.where("not base_failed").groupBy(*[vote.alias(name) for name, vote in votes.items()]).count().collect()
    share, right = learn_accuracies({tuple(row[name] for name in votes): row["count"] for row in counted})
    odds = F.lit(math.log(share / (1 - share)))
    for vote, r in zip(votes.values(), right or [START] * len(votes)):
        odds += F.when(vote == 1, _weight(1, *r)).when(vote == 0, _weight(0, *r)).otherwise(0.0)
    judged = measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Traits of every document and whether the rules together keep it."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
