"""Removal of training documents that repeat passages of a benchmark.

The training side is indexed, not the benchmark: each worker builds suffix arrays
over the documents it reads, one for every few megabytes of text, and looks up
every suffix of the benchmark in them by binary search. The documents never move
and no index outlives its stretch of text, so memory is the same at any scale.

Words that no benchmark item uses cannot take part in a match. A suffix is indexed
only if the words up to the shortest window are all in use, which leaves out
most of the text and loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import text as texts
from ordermart.llm.frames import packed
from ordermart.sources.tables import read_table

WINDOW = 13
#: Benchmark bytes that are sent to the workers at a time.
BLOCK_BYTES = 64 << 20
#: A document is contaminated if at least one word in so many is part of a match.
ONE_IN = 20

FOUND = (
    "struct<n_words: bigint, hits: array<struct<first: bigint, last: bigint>>, items: array<string>,"
    " longest: struct<words: bigint, at: bigint, item: string>>"
)


@dataclass
class Passages:
    """The words of some benchmark items as small numbers, each item between zeros."""

    vocabulary: np.ndarray  # sorted hashes; word n of the texts below is vocabulary[n - 1]
    words: np.ndarray
    item_at: np.ndarray  # for each word its item
    items: list[str]
    starts: np.ndarray  # of each window
    lengths: np.ndarray
    longest: int


def prepare(items: list[tuple[str, str]], window: int = WINDOW) -> Passages:
    hashes, bounds = texts.words(pa.array([t for _, t in items], pa.string()), texts.ALPHANUMERIC)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(items)), sizes)
    words = np.zeros(len(hashes) + len(items) + 1, np.int64)
    item_at = np.zeros(len(words), np.int64)
    place = np.arange(len(hashes)) + owner + 1
    words[place], item_at[place] = numbers + 1, owner
    left = bounds[1:][owner] - np.arange(len(hashes))  # words from here to the end of the item
    opens = (left >= window) | (np.arange(len(hashes)) == bounds[:-1][owner])
    return Passages(vocabulary, words, item_at, [i for i, _ in items], place[opens], np.minimum(left, window)[opens], int(sizes.max(initial=0)))


def suffix_array(words: np.ndarray, shortest: int, longest: int, largest: int) -> np.ndarray:
    """Positions followed by ``shortest`` known words, in the order of what follows.

    ``words`` ends with at least ``longest`` zeros. Suffixes are ordered by their first
    ``longest`` words: a few at a time, each time only among those still equal.
    """
    known = np.concatenate([[0], np.cumsum(words > 0)])
    order = np.flatnonzero(known[shortest:] - known[:-shortest] == shortest)
    bits, group = max(1, int(largest).bit_length()), np.zeros(len(order), np.int64)
    take = max(1, (62 - len(order).bit_length()) // bits)
    open_, at = np.arange(len(order)), 0
    while at < longest and len(open_):
        key = group[open_]
        for k in range(take):
            key = key << bits | words[np.minimum(order[open_] + at + k, len(words) - 1)]
        rank = np.argsort(key, kind="stable")
        order[open_], key = order[open_][rank], key[rank]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.concatenate([new[1:], [True]])
        open_, at = open_[~alone], at + take
    return order


def _compare(words: np.ndarray, at: np.ndarray, other: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """-1, 0 or 1: how the suffix at ``at`` compares with a window as its prefix."""
    sign, open_, k = np.zeros(len(at), np.int8), np.arange(len(at)), 0
    while len(open_):
        open_ = open_[length[open_] > k]
        difference = np.sign(words[at[open_] + k] - other[start[open_] + k])
        sign[open_] = difference
        open_, k = open_[difference == 0], k + 1
    return sign


def _bound(words: np.ndarray, order: np.ndarray, passages: Passages, after: bool) -> np.ndarray:
    """Binary search of every window: the first suffix not before it, or the first after it."""
    low, high = np.zeros(len(passages.starts), np.int64), np.full(len(passages.starts), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        sign = _compare(words, order[middle], passages.words, passages.starts[open_], passages.lengths[open_])
        right = (sign < 0) | (after & (sign == 0))
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def matches(column: pa.Array, passages: Passages) -> pa.Array:
    """What each text of a column shares with the passages, as ``FOUND``."""
    hashes, bounds = texts.words(column, texts.ALPHANUMERIC)
    n = len(column)
    hits, items, best = (np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64), np.zeros((0, 4), np.int64))
    if len(passages.starts) and len(hashes):
        number = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
        words = np.zeros(len(hashes) + n + 1 + passages.longest, np.int64)
        begins = bounds[:-1] + np.arange(n) + 1  # texts lie between zeros too
        words[np.arange(len(hashes)) + texts.runs(bounds) + 1] = np.where(passages.vocabulary[number] == hashes, number + 1, 0)
        order = suffix_array(words, int(passages.lengths.min()), passages.longest, len(passages.vocabulary))
        low, high = _bound(words, order, passages, False), _bound(words, order, passages, True)
        hits, items, best = _gather(words, begins, order, low, high, passages)
    doc_hits, doc_items = np.bincount(hits[:, 0], minlength=n), np.bincount(items[:, 0], minlength=n)
    longest = np.zeros((n, 3), np.int64)
    longest[best[:, 0]] = best[:, 1:]
    some = np.zeros(n, np.bool_)
    some[best[:, 0]] = True
    offsets = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    names = pa.array(passages.items, pa.string())
    spans = pa.StructArray.from_arrays([pa.array(hits[:, 1]), pa.array(hits[:, 2])], ["first", "last"])
    most = pa.StructArray.from_arrays(
        [pa.array(longest[:, 0]), pa.array(longest[:, 1]), names.take(pa.array(longest[:, 2], mask=~some))], ["words", "at", "item"], mask=pa.array(~some)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(bounds), pa.int64()),
            pa.ListArray.from_arrays(offsets(doc_hits), spans),
            pa.ListArray.from_arrays(offsets(doc_items), names.take(pa.array(items[:, 1]))),
            most,
        ],
        ["n_words", "hits", "items", "longest"],
    )


def _gather(words, begins, order, low, high, passages, at_once: int = 1 << 20):
    """Covered words, items and longest match of each text, from the matches' places.

    Every window has a range of the suffix array; the ranges are read in portions.
    """
    counts = high - low
    cover, pairs, best = np.zeros(len(words) + 1, np.int64), [], []
    sums = np.concatenate([[0], np.cumsum(counts)])
    for first in range(0, int(sums[-1]), at_once):
        match = np.arange(first, min(first + at_once, int(sums[-1])))
        window = np.searchsorted(sums, match, "right") - 1
        at, start, size = order[low[window] + match - sums[window]], passages.starts[window], passages.lengths[window].copy()
        cover += np.bincount(at, minlength=len(cover)) - np.bincount(at + size, minlength=len(cover))
        doc = np.searchsorted(begins, at, "right") - 1
        pairs.append(np.unique(np.stack([doc, passages.item_at[start]], 1), axis=0))
        opens = np.flatnonzero((words[at - 1] != passages.words[start - 1]) | (words[at - 1] == 0))
        at, start, size, doc = at[opens], start[opens], size[opens], doc[opens]
        longer = np.arange(len(at))
        while len(longer := longer[(words[at[longer] + size[longer]] == passages.words[start[longer] + size[longer]]) & (words[at[longer] + size[longer]] > 0)]):
            size[longer] += 1
        rows = np.stack([doc, size, at - begins[doc], passages.item_at[start]], 1)
        best.append(_longest(rows))
    edges = np.diff(np.concatenate([[False], np.cumsum(cover) > 0, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    doc = np.searchsorted(begins, starts, "right") - 1
    hits = np.stack([doc, starts - begins[doc], ends - 1 - begins[doc]], 1)
    if not pairs:
        return hits, np.zeros((0, 2), np.int64), np.zeros((0, 4), np.int64)
    return hits, np.unique(np.concatenate(pairs), axis=0), _longest(np.concatenate(best))


def _longest(rows: np.ndarray) -> np.ndarray:
    """Of rows (text, words, place, item) the one with most words for each text, then the first."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
    return rows[np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])[: len(rows)]]


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, held = [], 0
    for item, text in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    yield block


def _searcher(sent: Broadcast):
    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        parts = [matches(part, sent.value) for part in texts.slices(column)]
        return pa.concat_arrays(parts) if parts else matches(column, sent.value)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document repeats of a benchmark.

    ``docs`` needs the column text, ``benchmark`` the columns item_id and text. Words
    are runs of letters and digits, without case (A-Z). ``window`` consecutive words of
    an item, or all words of a shorter item, make a match wherever they occur.

    Returns one row per row of ``docs``: ``doc``, the row as it was, and ``found`` with
    the words of the document (n_words), how many of them lie in a match (n_hit), the
    sorted ids of the items matched (items), the longest verbatim match (longest: its
    words, its place in the document and its item) and the verdict (contaminated).

    A NULL or empty text has no words and is never contaminated; items without words
    match nothing; matches of an item without an id count as hit words but name no item.
    The benchmark is sent out in blocks of ``block_bytes``, each searched in turn.
    """

    spark = docs.sparkSession
    out = packed(docs)
    columns = []
    for block in _blocks(benchmark, block_bytes):
        sent = spark.sparkContext.broadcast(prepare(block, window))

        columns.append(f"found_{len(columns)}")
        out = out.withColumn(columns[-1], _searcher(sent)("doc.text"))
    each = lambda field: F.array(*[F.col(f"{c}.{field}") for c in columns])
    words_of = lambda span: F.sequence(span["first"], span["last"])
    spans = F.flatten(each("hits"))
    n_hit = (
        F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"] + 1)
        if len(columns) == 1
        else F.size(F.array_distinct(F.flatten(F.transform(spans, words_of)))).cast("bigint")
    )
    longest = reduce(lambda a, b: F.when(a["words"] >= F.coalesce(b["words"], F.lit(0)), a).otherwise(F.coalesce(b, a)), [F.col(f"{c}.longest") for c in columns])
    result = F.struct(
        F.col(f"{columns[0]}.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter(F.flatten(each("items")), lambda x: x.isNotNull()))).alias("items"),
        longest.alias("longest"),
    )
    verdict = (F.col("found.n_hit") > 0) & (F.col("found.n_hit") * ONE_IN >= F.col("found.n_words"))
    return out.select("doc", result.alias("found")).select("doc", F.col("found").withField("contaminated", verdict).alias("found"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the columns of ``docs``."""
    return find_passages(docs, benchmark).where("not found.contaminated").select("doc.*")


def run_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words, matched words and matched benchmark items of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        "found.contaminated",
        F.col("found.longest.words").alias("longest_match"),
    )
