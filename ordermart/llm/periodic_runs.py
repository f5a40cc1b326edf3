"""Periodic runs: stretches of a text in which the same words come round again and again.

A run with period q is a stretch in which words q apart are identical. The search walks
through a text once. Wherever earlier words occur again, the distance between the two
places is a lag, and for each active lag the walk keeps where the match began. Once the
words of a lag differ, the run ends and is reported at once if it is long enough.

Common words occur everywhere, so a lag becomes active only where a match begins that can
still grow into a run: at least as many words must match as the lag is long, and six at
the least. Hashes of 6, 12, 24, ... words find these places, each for the lags between its
own length and twice that. A word repeated without end begins one match and not one for
each pair of places, so the work stays close to proportional to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import NOT_SPACE, hash_spans, mix, slices, utf8, word_spans

#: A run has at least this many words, and at least two periods.
MIN_WORDS = 12

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = np.uint64(0)
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _new_matches(words: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places where a match long enough for a run begins, as rows (place, lag).

    ``ends`` and ``firsts`` give for each word where its text ends and begins. A match
    begins where the words before its two places differ, or one of them has none before it.
    """
    before = np.concatenate([[_NO_WORD], words[:-1]])
    before[firsts == np.arange(len(words))] = _NO_WORD
    size = MIN_WORDS // 2
    grams = words[: max(0, len(words) - size + 1)] + mix(firsts[: max(0, len(words) - size + 1)].astype(np.uint64))
    for i in range(1, size):
        grams = mix(grams * _FACTOR + words[i : i + len(grams)])
    places, found, lag = np.arange(len(grams)), [], 1
    while len(places := places[places + size <= ends[places]]):
        order = np.argsort(grams[places], kind="stable")
        places = places[order]
        same = grams[places[1:]] == grams[places[:-1]]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        places = places[again]  # a longer repeat begins with a shorter one
        gram, word = grams[places], before[places]
        # neighbours with the same gram and the same word before them form a block
        opens = np.ones(len(places), np.bool_)
        opens[1:] = (gram[1:] != gram[:-1]) | (word[1:] != word[:-1])
        block = np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))
        now, other = np.arange(len(places)), block - 1
        while len(now):
            live = other >= 0
            now, other = now[live], other[live]
            live = (gram[now] == gram[other]) & (places[now] - places[other] < 2 * size)
            now, other = now[live], other[live]
            differ = word[now] != word[other]
            distance = places[now] - places[other]
            hit = differ & (distance >= lag)
            found.append(np.stack([places[now[hit]], distance[hit]], 1))
            other = np.where(differ, other, block[other]) - 1
        grams = mix(grams[:-size] * _FACTOR + grams[size:]) if len(grams) > size else grams[:0]
        places = np.sort(places[places < len(grams)])
        size, lag = 2 * size, 2 * size
    found = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _follow(words: list[int], matches: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of each run, from the places where matches begin."""
    active: dict[int, int] = {}
    at = i = 0
    while active or at < len(matches):
        if not active:
            i = matches[at][0]
        for lag in [q for q in active if i == len(words) or words[i] != words[i - q]]:
            start = active.pop(lag) - lag
            if i - start >= max(MIN_WORDS, 2 * lag):
                yield start, i - start, lag
        while at < len(matches) and matches[at][0] == i:
            lag = matches[at][1]
            # a multiple of a period that covers the same stretch ends with it and is no period of its own
            if not any(lag % q == 0 and first - q == i - lag for q, first in active.items()):
                active[lag] = i
            at += 1
        i += 1


def text_runs(column: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text of a column, by start and then period."""
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets, NOT_SPACE)
    words, bounds = hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    matches = _new_matches(words, np.repeat(bounds[1:], counts), np.repeat(bounds[:-1], counts))
    cuts = np.searchsorted(matches[:, 0], bounds)
    for i, first in enumerate(bounds[:-1]):
        own = matches[cuts[i] : cuts[i + 1]] - [first, 0]
        yield sorted(_follow(words[first : bounds[i + 1]].tolist(), own.tolist()), key=lambda r: (r[0], r[2])) if len(own) else []


def _collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words outside of repeats, joined by single blanks."""
    words = (text or "").encode().split()
    for start, length, period in runs:
        words[start + period : start + length] = [None] * (length - period)
    return b" ".join(w for w in words if w is not None).decode()


def _runs_and_rest(texts: pa.Array) -> pa.Array:
    runs, rest = [], []
    for part in slices(texts):
        for text, found in zip(part, text_runs(part)):
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            rest.append(_collapse(text.as_py(), found))
    return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(rest, pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc``, with the periodic runs of its text.

    ``found.runs`` lists start (number of the word, from 0), length and smallest period of
    each run, all in words; ``found.collapsed`` is the text with each run cut down to its
    first period and words joined by single blanks. Words are set off by white space and
    compared as written. A run has at least 12 words and two periods, and no neighbouring
    word continues it. Runs may overlap.

    A NULL, empty or blank text has no runs and collapses to an empty text. Repeated rows
    are all returned, and an empty table gives an empty result.
    """
    found = F.arrow_udf(_runs_and_rest, _FOUND)(F.col(text))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), found.alias("found"))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest run, and digests of all runs and
    of the collapsed text. Of runs equally long the first counts, then the shorter period."""
    runs = F.col("found.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select("doc.doc_id", "found", runs.alias("runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
