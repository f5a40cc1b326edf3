"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the whole corpus: each task reduces its texts to sorted hashes with
counts, these are split by range of the hash, and one group for each range merges
them. Pairs of words are told apart by the words' numbers in the vocabulary, so no
two pairs ever share a key. Keys are spread evenly over the ranges, whatever words
are frequent.

The finished model is a handful of sorted arrays in files of a shared folder, which
every worker maps into memory. A worker thus holds only the pages that its texts
touch, and all workers of a machine share them. Most pairs are seen only once; they
all have the same weight, so only their keys are stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import text as texts
from ordermart.llm.frames import held_out, packed, stage
from ordermart.session import scratch_dir
from ordermart.sources.tables import read_table

#: Text bytes for each range of hashes, and the most ranges; both set the size of a group.
RANGE_BYTES, MAX_RANGES = 4 << 20, 1 << 14
#: Tokens that a task gathers before it sorts and sends them.
GATHER = 1 << 20
#: Text bytes that are counted or scored at a time.
PORTION = 1 << 20
#: The hash of the end of a text, which counts as a token.
END = np.uint64(0)


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the figures that hold for the whole corpus.

    Files: ``words`` and ``word_counts``, ``lower`` (probability of each word without
    context), ``context`` and ``backoff`` (count and left-over share of each word as
    a context; the start of a text comes last), ``pairs`` and ``pair_weights`` (pairs seen
    twice or more), and ``singles`` (pairs seen once).
    """

    folder: str
    tokens: int
    words: int
    unseen: float = 1.0  # probability of a word that is not in the vocabulary, without context
    single: float = 0.0  # weight of a pair seen once: its count less the discount


def shared_folder(path: str) -> str:
    """A folder of the file system every machine has mounted, as a plain path."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{path} cannot be mapped into memory: name a folder that all machines have mounted")
    return parts.path


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and the index of its first token."""
    hashes, bounds = texts.words(column, texts.NOT_SPACE)
    bounds = bounds + np.arange(len(bounds))
    out = np.empty(bounds[-1], np.uint64)
    out[bounds[1:] - 1] = END
    inside = np.ones(len(out), np.bool_)
    inside[bounds[1:] - 1] = False
    out[inside] = hashes
    return out, bounds


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal rank together: the upper ones are mostly zero and compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    """The numbers that ``_planes`` has packed."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _keys(planes: bytes) -> np.ndarray:
    """The sorted keys whose steps ``_planes`` has packed."""
    return np.cumsum(_values(planes).view(np.uint64), dtype=np.uint64)


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _counted(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray], ranges: int) -> DataFrame:
    """Sorted keys of the texts with their counts, packed by range, as each task finds them."""
    edges = np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - (ranges.bit_length() - 1)) if ranges > 1 else np.zeros(0, np.uint64)

    def packs(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        bounds = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
        used = np.flatnonzero(np.diff(bounds))
        steps, counts = _steps(found), counts.astype(np.uint32)
        steps[bounds[used]] = found[bounds[used]]  # each range stands for itself
        cut = lambda x, pack: pa.array([pack(x[bounds[i] : bounds[i + 1]]) for i in used], pa.binary())
        return pa.record_batch([pa.array(used, pa.int32()), cut(steps, _planes), cut(counts, np.ndarray.tobytes)], ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in texts.slices(batch.column(0), PORTION):
                held.append(keys(part))
                if sum(map(len, held)) >= GATHER:
                    yield packs(held)
                    held = []
        if held:
            yield packs(held)

    return docs.select("text").mapInArrow(count, "part int, keys binary, counts binary")


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all packs of a range."""
    keys = np.concatenate([_keys(x.as_py()) for x in table["keys"]])
    return keys, np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts (rows of ``counts``)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts[:0]


def _merged_words(table: pa.Table) -> pa.Table:
    words, counts = _summed(*_joined(table))
    row = [table["part"][0].as_py(), len(words), int(counts.sum()), words.tobytes(), counts.tobytes()]
    return pa.table([[x] for x in row], schema=pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _publish(rows: DataFrame, folder: str, columns: dict[str, int], make: Callable[[dict], dict[str, bytes]] = dict) -> int:
    """Write packed columns, in the order of ``part``, as one file each; return the length.

    ``columns`` gives the bytes of an entry, and ``make`` turns a row into the columns. Each task writes its rows at their place in
    the file, so a repeated task writes the same bytes again.
    """
    sizes = sorted((row["part"], row["n"]) for row in rows.select("part", "n").collect())
    at, begins = 0, {}
    for part, n in sizes:
        begins[part], at = at, at + n

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                made = make(row)
                for name, width in columns.items():
                    file = os.open(f"{folder}/{name}", os.O_CREAT | os.O_WRONLY, 0o644)
                    try:
                        data, place = memoryview(made[name]), begins[row["part"]] * width
                        while data:
                            done = os.pwrite(file, data, place)
                            data, place = data[done:], place + done
                        os.fsync(file)
                    finally:
                        os.close(file)
            yield pa.record_batch([batch.column("part")], ["part"])

    rows.mapInArrow(write, "part int").agg(F.count("*")).collect()
    return at


@lru_cache(maxsize=32)
def _mapped(path: str, kind: str) -> np.ndarray:
    """A file of the model, mapped into memory; empty arrays have no file."""
    return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key, or the length of the array if it is missing.

    The keys are looked up in order, so that the search walks through the array once
    instead of fetching a far page for each step of each key.
    """
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    order = np.argsort(keys)
    wanted = keys[order]
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.where(sorted_keys[at] == wanted, at, len(sorted_keys))
    return out


def _pair_keys(words: np.ndarray, bounds: np.ndarray, vocabulary: int) -> np.ndarray:
    """Key of each token with the one before it; before the first stands the start."""
    before = np.concatenate([[vocabulary], words[:-1]])
    before[bounds[:-1]] = vocabulary
    return texts.mix((before.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64))


def _discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many keys have count 1 to 4."""
    n = np.maximum(seen.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.concatenate([[0], np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.1, [0.95, 1.9, 2.9])])


def _merged_pairs(table: pa.Table) -> pa.Table:
    """Of one range of pairs: those seen once, those seen more often, and what all of them say of their words."""
    keys, counts = _summed(*_joined(table))
    both = texts.unmix(keys)
    before, word = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
    kinds = np.stack([counts, counts == 1, counts == 2, counts >= 3], 1).astype(np.int64)
    contexts, follows = _summed(before, kinds)
    words, precedes = _summed(word, np.ones((len(word), 1), np.int64))
    often = counts >= 2
    row = [
        table["part"][0].as_py(), int(often.sum()), _planes(_steps(keys[often])), _planes(counts[often]),
        int((~often).sum()), _planes(_steps(keys[~often])),
        np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist(),
        contexts.astype(np.uint32).tobytes(), _planes(follows), words.astype(np.uint32).tobytes(), _planes(precedes),
    ]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64())] + [pa.binary()] * 4
    names = ["part", "n", "pairs", "counts", "n_singles", "singles", "seen", "contexts", "follows", "words", "precedes"]
    return pa.table([[x] for x in row], schema=pa.schema(list(zip(names, kinds))))


def _word_figures(pairs: DataFrame, vocabulary: int, width: int) -> DataFrame:
    """For ranges of ``width`` words: count and kinds of pairs after each, and words before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (ids, figures, columns) in enumerate((("contexts", "follows", 4), ("words", "precedes", 1))):
                    at = np.frombuffer(row[ids], np.uint32).astype(np.int64)
                    values = _values(row[figures]).reshape(-1, columns)
                    parts = np.unique(at // width)
                    bounds = np.searchsorted(at, np.append(parts, parts[-1:] + 1) * width)
                    pieces = list(zip(bounds, bounds[1:]))
                    yield pa.record_batch(
                        [pa.array(parts, pa.int32()), pa.array([kind] * len(parts), pa.int32()), pa.array([at[a:b].astype(np.uint32).tobytes() for a, b in pieces], pa.binary()), pa.array([_planes(values[a:b]) for a, b in pieces], pa.binary())],
                        ["part", "kind", "ids", "figures"],
                    )

    def add(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        size = min(width, vocabulary + 1 - part * width)
        out = np.zeros((size, 5), np.int64)
        for kind, ids, figures in zip(*(table[c].to_pylist() for c in ("kind", "ids", "figures"))):
            at = np.frombuffer(ids, np.uint32).astype(np.int64) - part * width  # each id once
            if kind:
                out[at, 4] += _values(figures)
            else:
                out[at, :4] += _values(figures).reshape(-1, 4)
        seen = [*np.bincount(np.minimum(out[:, 4], 5), minlength=6)[1:5].tolist(), int((out[:, 4] >= 3).sum()), int(out[:, 4].sum())]
        return pa.table([[part], [size], [seen], [out.tobytes()]], schema=pa.schema([("part", pa.int32()), ("n", pa.int64()), ("seen", pa.list_(pa.int64())), ("figures", pa.binary())]))

    parts = pairs.select("contexts", "follows", "words", "precedes").mapInArrow(cut, "part int, kind int, ids binary, figures binary")
    return parts.groupBy("part").applyInArrow(add, "part int, n bigint, seen array<bigint>, figures binary")


def train(docs: DataFrame, folder: str | None = None) -> NgramModel:
    """Count all texts of ``docs`` and write the model to ``folder``.

    The folder must be mounted on every machine; without one, a new folder in the
    session's shared folder is taken. NULL texts count as empty ones. Without any text
    the model is empty and gives every token the probability 1.
    """
    spark = docs.sparkSession
    folder = shared_folder(folder or scratch_dir(spark, "ngram-model"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << min(MAX_RANGES.bit_length() - 1, max(3, (size // RANGE_BYTES).bit_length()))

    words = _counted(docs, lambda column: _tokens(column)[0], ranges).groupBy("part").applyInArrow(_merged_words, "part int, n bigint, total bigint, keys binary, counts binary")
    words = stage(words.withColumnsRenamed({"keys": "words", "counts": "word_counts"}), "ngram-words")
    vocabulary, tokens = _publish(words, folder, {"words": 8, "word_counts": 8}), words.agg(F.sum("total")).first()[0] or 0
    if vocabulary >= 1 << 32:
        raise ValueError("the vocabulary has more than 2**32 words")

    def pair_keys(column: pa.Array) -> np.ndarray:
        hashes, bounds = _tokens(column)
        return _pair_keys(_find(_mapped(f"{folder}/words", "u8"), hashes), bounds, vocabulary)

    pairs = _counted(docs, pair_keys, ranges).groupBy("part").applyInArrow(
        _merged_pairs, "part int, n bigint, pairs binary, counts binary, n_singles bigint, singles binary, seen array<bigint>, contexts binary, follows binary, words binary, precedes binary"
    )
    pairs = stage(pairs, "ngram-pairs")
    figures = stage(_word_figures(pairs, vocabulary, max(1, -(-(vocabulary + 1) // ranges))), "ngram-figures")
    seen = lambda df, n: np.array([x or 0 for x in df.agg(*[F.sum(F.col("seen")[k]) for k in range(n)]).first()])
    pair_discount = _discounts(seen(pairs, 4))
    *few, more, kinds = seen(figures, 6)  # words by number of words before them; different pairs
    word_discount = _discounts(np.array(few))
    unseen = float(word_discount[1:] @ [few[0], few[1], more] / kinds / (vocabulary + 1)) if vocabulary else 1.0

    def word_columns(row: dict) -> dict[str, bytes]:
        x = np.frombuffer(row["figures"], np.int64).reshape(-1, 5)
        lower = (x[:, 4] - word_discount[np.minimum(x[:, 4], 3)]) / max(kinds, 1) + unseen
        backoff = np.where(x[:, 0] > 0, x[:, 1:4] @ pair_discount[1:] / np.maximum(x[:, 0], 1), 1.0)
        return {"lower": lower.tobytes(), "context": x[:, 0].astype("f8").tobytes(), "backoff": backoff.tobytes()}

    def pair_columns(row: dict) -> dict[str, bytes]:
        counts = _values(row["counts"])
        return {"pairs": _keys(row["pairs"]).tobytes(), "pair_weights": (counts - pair_discount[np.minimum(counts, 3)]).astype("f4").tobytes()}

    _publish(figures.select("part", "n", "figures"), folder, {"lower": 8, "context": 8, "backoff": 8}, word_columns)
    _publish(pairs.select("part", "n", "pairs", "counts"), folder, {"pairs": 8, "pair_weights": 4}, pair_columns)
    singles = pairs.select("part", F.col("n_singles").alias("n"), "singles")
    _publish(singles, folder, {"singles": 8}, lambda row: {"singles": _keys(row["singles"]).tobytes()})
    return NgramModel(folder, int(tokens), vocabulary, unseen, float(1 - pair_discount[1]))


def score(column: pa.Array, model: NgramModel) -> pa.Array:
    """Tokens, known tokens and log10 probabilities of each text."""
    at = lambda name, kind: _mapped(f"{model.folder}/{name}", kind)
    hashes, bounds = _tokens(column)
    word = _find(at("words", "u8"), hashes)
    known, doc = word < model.words, texts.runs(bounds)
    counts = np.zeros(len(word), np.int64)
    lower = np.full(len(word), model.unseen)
    counts[known], lower[known] = at("word_counts", "i8")[word[known]], at("lower", "f8")[word[known]]
    weight = np.zeros(len(word))
    context, backoff = np.ones(len(word)), np.ones(len(word))
    if model.words:
        before = np.concatenate([[0], word[:-1]])
        before[bounds[:-1]] = model.words + 1  # the start of a text, told from an unknown word
        usable = before != model.words
        before = np.where(before > model.words, model.words, before)
        context[usable], backoff[usable] = at("context", "f8")[before[usable]], at("backoff", "f8")[before[usable]]
        context = np.maximum(context, 1)
        tried = np.flatnonzero(usable & known)
        keys = _pair_keys(word, bounds, model.words)[tried]
        place = _find(at("pairs", "u8"), keys)
        found = place < len(at("pairs", "u8"))
        weight[tried[found]] = at("pair_weights", "f4")[place[found]]
        once = _find(at("singles", "u8"), keys[~found]) < len(at("singles", "u8"))
        weight[tried[~found][once]] = model.single
    total = lambda x: np.bincount(doc, weights=x, minlength=len(column))
    base = np.log10((counts + 1) / (model.tokens + model.words + 1))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), pa.array(total(known).astype(np.int64)), pa.array(total(base)), pa.array(total(np.log10(weight / context + backoff * lower)))],
        ["n_tokens", "n_known", "base", "log10"],
    )



def _scorer(model: NgramModel):
    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base: double, log10: double>")
    def scored(column: pa.Array) -> pa.Array:
        parts = [score(part, model) for part in texts.slices(column, PORTION)]
        return pa.concat_arrays(parts) if parts else score(column, model)

    return scored


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log-probabilities of every text.

    Returns one row per row of ``docs``: ``doc``, the row as it was, and ``scored`` with
    the tokens (n_tokens: the words and one end), how many of them training has seen
    (n_known), log10 of the text's probability (log10) and that of a model of single
    words with one added to each count (base). The perplexity is
    ``pow(10, -log10 / n_tokens)``. NULL texts count as empty ones: one end.
    """
    return packed(docs).withColumn("scored", _scorer(model)("doc.text"))


def run_language_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out("doc_id", 7)))
    return score_texts(docs, model).select(
        "doc.doc_id",
        held_out("doc.doc_id", 7).alias("held_out"),
        "scored.n_tokens",
        "scored.n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("scored.base").alias("base_score"),
        F.col("scored.log10").alias("score"),
    )
