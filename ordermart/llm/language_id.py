"""Language of texts, also where it changes within one.

The script of a word leaves only the languages that are written in it. Among these
each word is scored by its letter triples, and the Viterbi algorithm finds the
likeliest sequence of languages when every change costs ``SWITCH``. Short words that
fit several languages thus follow their neighbours, while a quoted sentence keeps its
own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import text as texts
from ordermart.llm.frames import held_out, packed
from ordermart.sources.tables import read_table

UNKNOWN = "und"
#: Letter triples are counted in so many buckets for each language.
BUCKETS = 1 << 16
#: What a change of language costs, as a logarithm of probability.
SWITCH = 12.0
#: A language uses a script if it has at least this share of the language's words.
SCRIPT_SHARE = 0.01

#: First code point of each range and the script it belongs to; "" has no letters of its own.
SCRIPT_RANGES = [
    (0x0000, ""), (0x0041, "Latin"), (0x0250, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD800, ""),
    (0xF900, "Han"), (0xFB00, ""), (0x20000, "Han"), (0x30000, ""),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of all words, first triple of each word, its script, and the text bounds."""
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends = texts.word_spans(data, offsets, texts.ALPHANUMERIC)
    spaced = np.concatenate([np.where(texts.ALPHANUMERIC[data], data, 32), [32, 32]]).astype(np.uint64)
    before = np.concatenate([[np.uint64(32)], spaced[:-1]])
    before[starts] = 32  # a word begins anew, also right behind the text before it
    after = np.concatenate([spaced[1:], [np.uint64(32)]])
    after[ends - 1] = 32
    triples = texts.mix((before << np.uint64(16)) | (spaced << np.uint64(8)) | after) & np.uint64(BUCKETS - 1)
    inside = texts.ALPHANUMERIC[data]
    first = np.concatenate([[0], np.cumsum(inside)])[starts]
    return triples[: len(data)][inside].astype(np.int64), first, _scripts(data, starts), np.searchsorted(starts, offsets)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script of each word, by the code point of its first character."""
    at = lambda k: data[np.minimum(starts + k, len(data) - 1)].astype(np.int64)
    lead = at(0)
    low = lambda k: at(k) & 0x3F
    code = np.select(
        [lead < 0xC0, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | low(1), (lead & 0x0F) << 12 | low(1) << 6 | low(2)],
        (lead & 0x07) << 18 | low(1) << 12 | low(2) << 6 | low(3),
    )
    return _SCRIPT[np.searchsorted(_STARTS, code, "right") - 1]


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples by language, and which language uses which script."""

    languages: list[str]
    triples: np.ndarray  # bucket, language
    scripts: np.ndarray  # script, language: 0 or a large negative number


def fit(docs: DataFrame) -> LanguageModel:
    """Count the letter triples of all texts whose ``lang`` is known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                own = batch.column(0).filter(pa.compute.equal(batch.column(1), lang))
                total = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for part in texts.slices(own):
                    triples, _, scripts, _ = _words(part)
                    total[:BUCKETS] += np.bincount(triples, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS))
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    rows = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    which = pa.compute.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows["bucket"].to_numpy(), which] = rows["n"].to_numpy()
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    used[~used.any(1)] = True  # a script that no language uses rules none out
    used[SCRIPTS.index("")] = True
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), np.where(used, 0, -1e4).astype(np.float32))


def viterbi(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Likeliest language of each word; all texts are walked through side by side.

    The longest texts come first, so those still going on after any number of words are
    the first ones.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    begins, going = bounds[:-1][order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    stay = np.empty(scores.shape, np.bool_)
    top = np.empty(len(scores), np.int16)
    best = np.zeros((len(sizes), scores.shape[1]))
    for k, n in enumerate(going):
        word, now = begins[:n] + k, best[:n]
        leader = now.argmax(1)
        changed = now[np.arange(n), leader][:, None] - (switch if k else 0)
        stay[word], top[word] = now >= changed, leader
        best[:n] = np.maximum(now, changed) + scores[word]
    path, state = np.empty(len(scores), np.int64), best.argmax(1)
    for k in range(len(going) - 1, -1, -1):
        word, own = begins[: going[k]] + k, state[: going[k]]
        path[word] = own
        state[: going[k]] = np.where(stay[word, own], own, top[word])
    return path


def label(column: pa.Array, model: LanguageModel) -> pa.Array:
    """Language, its share of the letters, and the spans of words in one language."""
    n = len(column)
    triples, first, scripts, bounds = _words(column)
    plain, offsets = texts.utf8(column)
    letters = np.add.reduceat(np.append((texts.LOWER[plain] >= 97) & (texts.LOWER[plain] <= 122), False).astype(np.int64), offsets[:-1]) if n else np.zeros(0)
    has_letter = (letters > 0) & (np.diff(offsets) > 0)
    for i in np.flatnonzero(~has_letter & (np.diff(bounds) > 0)):
        has_letter[i] = any(c.isalpha() for c in column[i].as_py() or "")
    if not len(first) or not model.languages:
        return pa.array([{"lang": UNKNOWN, "share": 0.0, "spans": []}] * n, _KIND)
    scores = np.stack([np.add.reduceat(model.triples[triples, k], first, dtype=np.float64) for k in range(len(model.languages))], 1) + model.scripts[scripts]
    path, doc = viterbi(scores, bounds), texts.runs(bounds)
    sizes = np.diff(np.append(first, len(triples)))
    weight = np.bincount(doc * len(model.languages) + path, weights=sizes, minlength=n * len(model.languages)).reshape(n, -1)
    main = weight.argmax(1)
    share = np.where(has_letter, weight.max(1) / np.maximum(weight.sum(1), 1), 0)
    opens = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])]))
    last = np.append(opens[1:], len(path)) - 1 - bounds[doc[opens]]
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    spans = pa.StructArray.from_arrays([pa.array(opens - bounds[doc[opens]]), pa.array(last), names.take(pa.array(path[opens]))], ["first", "last", "lang"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=n))])
    return pa.StructArray.from_arrays(
        [names.take(pa.array(np.where(has_letter, main, len(model.languages)))), pa.array(share), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["lang", "share", "spans"]
    )


_KIND = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("lang", pa.string())])))])


def _labeller(sent: Broadcast):
    @F.arrow_udf("struct<lang: string, share: double, spans: array<struct<first: bigint, last: bigint, lang: string>>>")
    def labels(column: pa.Array) -> pa.Array:
        parts = [label(part, sent.value) for part in texts.slices(column)]
        return pa.concat_arrays(parts) if parts else label(column, sent.value)

    return labels


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: ``doc``, the row as it was, and its ``language``.

    ``language`` has the main language (lang), its share of the letters (share) and all
    spans of words in one language (spans: first and last word, lang). Only the text is
    looked at. A text that is NULL or has no letter is ``und`` with share 0, and so is
    every text if nothing was learned.
    """
    return packed(docs).withColumn("language", _labeller(docs.sparkSession.sparkContext.broadcast(model))("doc.text"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out("doc_id", 4))))
    return found.select(
        "doc.doc_id",
        held_out("doc.doc_id", 4).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.size("language.spans").alias("n_spans"),
    )
