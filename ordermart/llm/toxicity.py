"""Toxicity scores from two language models, one of toxic and one of ordinary texts.

Both models give each word a probability after the word before it, by Kneser-Ney smoothing:
a count is the number of different texts that hold an expression, a fixed discount is taken
off, and what is taken off is given back by the counts of both classes together. A pair of
words too rare to judge is scored by its second word alone, and a word too rare by the
counts that both models share. The same holds for an expression whose counts could differ
by chance, so ordinary words, however many, speak neither for nor against a text.

A text's evidence is the difference of both log-likelihoods, divided by its number of words.
How sure a difference must be is chosen by cross-validation among the texts to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import text as texts
from ordermart.llm.frames import held_out, labelled_sample, packed
from ordermart.llm.logistic import calibrate
from ordermart.sources.tables import read_table

#: Labelled texts to learn from, at most.
SAMPLE = 20_000
#: An expression is judged if so many texts hold it.
LEAST = 4
DISCOUNT = 0.75
#: Standard errors that a difference between the classes may have to exceed; many if texts
#: were copied often, which makes chance look sure.
CERTAINTIES = (3.0, 4.0, 6.0, 8.0, 12.0, 16.0)
#: Texts that score at least this are toxic.
THRESHOLD = 0.3
#: Evidence well above this counts by its logarithm.
_SCALE = 0.002
_PAIR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """Sorted expression hashes with log(toxic / ordinary), and the logistic curve."""

    expressions: np.ndarray
    ratios: np.ndarray
    errors: np.ndarray
    intercept: float = -30.0
    slope: float = 0.0

    def sure(self, certainty: float) -> ToxicityModel:
        """The model without differences of fewer standard errors."""
        kept = np.abs(self.ratios) > certainty * self.errors
        return ToxicityModel(self.expressions[kept], self.ratios[kept], self.errors[kept])


def _expressions(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of each word with the one before it, and the text of each.

    The first word of a text follows a mark of its own.
    """
    words, bounds = texts.words(column, texts.ALPHANUMERIC)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[: len(words)]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return words, texts.mix(before * _PAIR + words), texts.runs(bounds)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each expression the texts that hold it, by class and half of the sample."""
    for batch in batches:
        group = batch.column(1).to_numpy()
        done = 0
        for part in texts.slices(batch.column(0), 1 << 20):
            words, pairs, doc = _expressions(part)
            kinds = group[done : done + len(part)]
            done += len(part)
            for node in (words, pairs):
                _, once = np.unique(node + texts.mix(doc + 1), return_index=True)
                found, which = np.unique(node[once], return_inverse=True)
                held = np.bincount(which * 4 + kinds[doc[once]], minlength=4 * len(found)).reshape(-1, 4)
                yield pa.record_batch([pa.array(found.view(np.int64)), *map(pa.array, held.T)], ["expression", "a0", "a1", "b0", "b1"])


def _ratios(expressions: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> ToxicityModel:
    """Both models' log-probabilities of each expression, as their difference."""
    common = (counts.sum(1) >= LEAST) & bool(sizes.all())
    counts = counts[common]
    shared = counts.sum(1) / max(1, sizes.sum())
    ordinary, toxic = ((np.maximum(counts[:, k] - DISCOUNT, 0) + DISCOUNT * shared) / max(1, sizes[k]) for k in (0, 1))
    return ToxicityModel(expressions[common], np.log(toxic) - np.log(ordinary), np.sqrt((1 / (counts + 0.5)).sum(1)))


def evidence(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Difference of both length-normalised log-likelihoods of each text, on a log-like scale."""
    words, pairs, doc = _expressions(column)
    difference = np.zeros(len(words))
    if len(model.expressions):
        for node in (words, pairs):
            at = np.minimum(np.searchsorted(model.expressions, node), len(model.expressions) - 1)
            known = model.expressions[at] == node
            difference[known] = model.ratios[at[known]]
    total = np.bincount(doc, weights=difference, minlength=len(column))
    return np.arcsinh(total / np.maximum(np.bincount(doc, minlength=len(column)), 1) / _SCALE)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1). The curve from evidence to probability is
    fitted on each half of the sample with the models of the other half, once for each of
    ``CERTAINTIES``, and the one that explains the labels best is taken. A model that finds
    nothing to learn gives every text the score 0.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    drawn = labelled_sample(docs, labels, "toxic", sample).select("text", (half * 2 + F.col("label")).cast("bigint").alias("kind"))
    sizes = {row["kind"]: row["count"] for row in drawn.groupBy("kind").count().collect()}
    sizes = np.array([[sizes.get(2 * h + k, 0) for k in (0, 1)] for h in (0, 1)])
    counted = (
        drawn.mapInArrow(_counts, "expression bigint, a0 bigint, a1 bigint, b0 bigint, b1 bigint")
        .groupBy("expression")
        .agg(*[F.sum(c).alias(c) for c in ("a0", "a1", "b0", "b1")])
        .where(f"a0 + a1 + b0 + b1 >= {LEAST}")
        .toArrow()
    )
    expressions = counted["expression"].to_numpy().view(np.uint64)
    order = np.argsort(expressions)
    expressions = expressions[order]
    counts = np.stack([counted[c].to_numpy()[order] for c in ("a0", "a1", "b0", "b1")], 1).reshape(-1, 2, 2)
    half_models = [_ratios(expressions, counts[:, 1 - h], sizes[1 - h]) for h in (0, 1)]
    halves = drawn.sparkSession.sparkContext.broadcast([[m.sure(c) for c in CERTAINTIES] for m in half_models])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, done = batch.column(1).to_numpy(), 0
            for part in texts.slices(batch.column(0)):
                own = kinds[done : done + len(part)]
                done += len(part)
                a, b = (np.stack([evidence(part, m) for m in models], 1) for models in halves.value)
                yield pa.record_batch([pa.array(list(np.where(own[:, None] >= 2, b, a))), pa.array(own & 1)], ["evidence", "label"])

    seen = drawn.mapInArrow(judged, "evidence array<double>, label bigint").toArrow()
    label = seen["label"].to_numpy()
    model = _ratios(expressions, counts.sum(1), sizes.sum(0))
    if not label.any() or label.all():
        return model.sure(np.inf)
    found = np.array(seen["evidence"].to_pylist())
    curves = [calibrate(x, label) for x in found.T]
    losses = [np.logaddexp(0, (1 - 2 * label) * (a + b * x)).sum() for (a, b), x in zip(curves, found.T)]
    best = int(np.argmin(losses))
    if curves[best][1] == 0:
        return model.sure(np.inf)
    model = model.sure(CERTAINTIES[best])
    model.intercept, model.slope = curves[best]
    return model


def _scorer(model: Broadcast):
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        m = model.value
        found = [evidence(part, m) for part in texts.slices(column)]
        x = m.intercept + m.slope * np.concatenate(found or [np.zeros(0)])
        return pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))) if m.slope else np.zeros(len(x)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: ``doc``, the row as it was, and its ``score`` from 0 to 1.

    Only the text is looked at. NULL, empty and wordless texts show no evidence either way.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return packed(docs).withColumn("score", _scorer(sent)("doc.text"))


def judged_toxic() -> Column:
    """Whether ``score`` reaches ``THRESHOLD``."""
    return F.col("score") >= THRESHOLD


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not judged toxic, with the columns of ``docs``.

    All documents are kept if nothing could be learned: without labels, or without any
    that tell toxic texts from ordinary ones.
    """
    return score_toxicity(docs, fit(docs, labels)).where(~judged_toxic()).select("doc.*")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc.doc_id", held_out("doc.doc_id", 4).alias("held_out"), "score", judged_toxic().cast("int").alias("predicted"))
