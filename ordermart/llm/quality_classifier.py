"""Quality classifier learned from trusted good texts and unlabelled ones.

Bad texts are never named: what sets the good ones apart is learned from good texts
and the whole corpus, of which a known share is good. The fit minimises the
non-negative unbiased risk: the loss of taking corpus texts for bad, less the part of
it that good texts among them account for, which must not fall below zero.
Spark adds up the risk of the corpus and its derivatives over all documents in each step.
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
from ordermart.llm.frames import added_up, held_out, labelled_sample, packed, stage
from ordermart.sources.tables import read_table

#: Labelled texts to learn from, at most.
SAMPLE = 20_000
THRESHOLD = 0.7

#: Kinds of bytes whose shares describe a text.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#*$%&<>", "'\"-:;()"]


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS))
    for kind, letters in enumerate(KINDS):
        table[list(letters.encode())] = kind
    table[128:] = len(KINDS) + 1
    return table


_KIND_OF = _kinds()


def features(column: pa.Array) -> np.ndarray:
    """Shape of each text: kinds of bytes, and length and variety of its words."""
    n, width = len(column), len(KINDS) + 2
    data, offsets = texts.utf8(column)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * width + _KIND_OF[data], minlength=n * width).reshape(n, width)
    size = np.maximum(np.diff(offsets), 1)[:, None]
    hashes, bounds = texts.words(column, texts.NOT_SPACE)
    doc, words = texts.runs(bounds), np.diff(bounds)
    different = np.bincount(doc[np.unique(hashes + texts.mix(doc + 1), return_index=True)[1]], minlength=n)
    same = np.zeros(len(hashes), np.bool_)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    some = np.maximum(words, 1)
    shape = [np.log1p(words), size[:, 0] / some, different / some, np.bincount(doc, weights=same, minlength=n) / some]
    return np.concatenate([np.sqrt(counts / size), np.stack(shape, 1)], 1)


@dataclass
class QualityModel:
    """Scale of the features, weights of them and of their squares, and the share of good texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, found: np.ndarray) -> np.ndarray:
        z = np.clip((found - self.centre) / self.spread, -6, 6)
        return np.concatenate([np.ones((len(z), 1)), z, z * z], 1)

    def score(self, found: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(found) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(good: np.ndarray, corpus: DataFrame, prior: float, passes: int = 40, pull: float = 1e-4) -> QualityModel:
    """Fit by Newton steps on the non-negative unbiased risk of the logistic loss.

    ``corpus`` has the features of all texts in one column. For this loss the unbiased risk
    is the corpus's loss as bad texts less ``prior`` times the mean evidence of good ones. A
    step is halved while it raises the risk or makes the part for bad texts negative.
    """
    width = len(KINDS) + 6
    moments = added_up(corpus, lambda x: np.stack([np.full(width, float(len(x))), x.sum(0), (x * x).sum(0)]))
    n, total, squares = np.stack([np.ones(width), np.zeros(width), np.zeros(width)]) if moments is None else moments
    centre = total / n
    model = QualityModel(centre, np.sqrt(np.maximum(squares / n - centre**2, 0)) + 1e-3, np.zeros(2 * width + 1), prior)
    model.weights[0] = np.log(prior / (1 - prior))
    if moments is None or not len(good):
        return model
    p, least, step = model.inputs(good), np.inf, np.zeros_like(model.weights)

    def of_corpus(x: np.ndarray) -> np.ndarray:
        u = model.inputs(x)
        g = u @ model.weights
        s = _sigmoid(g)
        return np.vstack([(u * (s * (1 - s))[:, None]).T @ u, s @ u, np.full(u.shape[1], np.logaddexp(0, g).sum())])

    for _ in range(passes):
        sums = added_up(corpus, of_corpus) / n[0]
        as_bad = sums[-1, 0] - prior * np.logaddexp(0, p @ model.weights).mean()
        risk = sums[-1, 0] - prior * (p @ model.weights).mean() + pull / 2 * model.weights @ model.weights
        if risk > least or as_bad < 0:
            step = step / 2
            model.weights = model.weights - step
        else:
            least = risk
            gradient = sums[-2] - prior * p.mean(0) + pull * model.weights
            step = -np.linalg.solve(sums[:-2] + pull * np.eye(len(step)), gradient)
            model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:
            break
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in texts.slices(batch.column(0)):
            yield pa.record_batch([batch.column(1).slice(done, len(part)), pa.array(list(features(part)), pa.list_(pa.float64()))], ["label", "features"])
            done += len(part)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from good labelled documents, at most ``sample``, and from all documents.

    ``labels`` has doc_id and quality (0 or 1). The labels of held-out documents are not
    read. The share of good texts is estimated from the labelled draw.
    """
    measured = lambda rows: rows.mapInArrow(_measured, "label int, features array<double>")
    corpus = stage(measured(docs.select("text", F.lit(None).cast("int").alias("label"))).select("features"), "features")
    found = measured(labelled_sample(docs, labels, "quality", sample).select("text", "label")).toArrow()
    label = found["label"].to_numpy()
    rows = found["features"].combine_chunks().flatten().to_numpy().reshape(len(label), -1) if len(label) else np.zeros((0, len(KINDS) + 6))
    return learn(rows[label == 1], corpus, float(((label == 1).sum() + 1) / (len(label) + 2)))


def _scorer(sent: Broadcast):
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([sent.value.score(features(part)) for part in texts.slices(column)] or [np.zeros(0)]))

    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``docs``: ``doc``, the row as it was, and its ``score`` from 0 to 1.

    Only the text is looked at. NULL counts as an empty text.
    """
    return packed(docs).withColumn("score", _scorer(docs.sparkSession.sparkContext.broadcast(model))("doc.text"))


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit(docs, read_table(spark, folder, "labels")))
    return scored.select("doc.doc_id", held_out("doc.doc_id", 4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
