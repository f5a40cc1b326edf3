"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark adds up the centred scatter of all different vectors, one small matrix a task. The
principal components follow from that matrix without ever squaring it again: a pivoted
Cholesky factor holds its square root, and one-sided Jacobi rotations make the factor's
columns orthogonal. Their squared lengths are then the eigenvalues and their directions
the components, both exact to the last digits even where eigenvalues are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import added_up, matrix
from ordermart.session import stage
from ordermart.sources.tables import read_table

#: Entries are rounded down to steps of one 64th and moved above zero.
STEPS, SHIFT = 64, 1_000_000
#: Larger entries count as this many steps.
LARGEST = float(1 << 50)
#: So many components at most.
COMPONENTS = 16
MAX_SWEEPS = 60


def whole_steps(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and the vector in whole steps, as ``steps``.

    Vectors that are NULL or empty, or that hold a NULL or non-finite entry, are left out.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))

    def step(c):
        return F.floor(F.least(F.greatest(c.cast("double") * STEPS, F.lit(-LARGEST)), F.lit(LARGEST))) + SHIFT

    kept = embeddings.where((F.size(vector) > 0) & finite)
    return kept.select(F.col(key).alias("key"), F.transform(vector, step).alias("steps"))


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor L of full column rank with L L^T = a, the largest remainder first.

    With its rows in the order of the pivots, L is lower triangular.
    """
    rest, columns = a.astype(np.float64), []
    least = len(a) * np.finfo(np.float64).eps * rest.diagonal().max(initial=0)
    while len(columns) < len(a) and rest[p := int(rest.diagonal().argmax()), p] > least:
        column = rest[:, p] / np.sqrt(rest[p, p])
        rest -= np.outer(column, column)
        rest[p, :] = rest[:, p] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi).

    Every pair of columns is rotated once a sweep, half of all columns at a time.
    """
    columns = factor.T.copy()
    order = np.arange(len(columns) + len(columns) % 2)
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in order[1:]:
            pairs = np.stack([order[: len(order) // 2], order[::-1][: len(order) // 2]])
            a, b = pairs[:, (pairs < len(columns)).all(0)]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            worst = max(worst, (np.abs(xy) / np.sqrt(xx * yy)).max(initial=0))
            ratio = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(xy == 0, 0, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = tangent[:, None] * cosine
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return columns.T


@dataclass(frozen=True)
class Whitening:
    """Fitted components, one column each, and what they were fitted on."""

    size: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Deviations from the mean, times the number of vectors: whole and exact."""
        return self.size * steps - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.size @ self.components / np.sqrt(self.eigenvalues)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each different vector of ``steps`` once; None if they do not vary.

    All vectors have one length. Components without variance are left out.
    """
    distinct = stage(vectors.select("steps").distinct(), "vectors")
    size = distinct.count()
    if size < 2:
        return None
    sums = added_up(distinct, lambda x: x.sum(0, keepdims=True), "bigint")[0]
    mean = Whitening(size, sums, np.eye(len(sums)), np.ones(len(sums)), np.ones(len(sums)))

    def scatter(of: Whitening):
        return lambda x: (y := of.whitened(x)).T @ y

    covariance = added_up(distinct, scatter(mean), "double") / size
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(0)
    strongest = np.argsort(-values, kind="stable")[:components]
    values = values[strongest]
    directions = columns[:, strongest] / np.sqrt(values)
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(len(values))])
    fitted = Whitening(size, sums, directions, values, values / covariance.trace())
    error = np.abs(added_up(distinct, scatter(fitted), "double") / size - np.eye(len(values))).max()
    return Whitening(size, sums, directions, values, fitted.explained, float(error))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's whitened components, strongest first.

    Returns ``key``, ``n`` (different vectors the components were fitted on), ``deviation``
    (sum over all entries of the squared distance from the mean, times n squared, in whole
    steps; NULL if it exceeds 64 bits), ``whitened`` (array<double>), ``explained`` (each
    component's share of all variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity).

    Left out are vectors that are NULL or empty, hold NULL or non-finite entries, or differ
    in length from the most frequent length (of equally frequent ones the largest). Repeated
    vectors count once in the fit and are all returned. Without two different vectors there
    are no components, and the result is empty.
    """
    steps = stage(whole_steps(embeddings, key, vector), "steps")
    lengths = steps.groupBy(F.size("steps").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length")).first().length or 0
    steps = steps.where(F.size("steps") == usual)
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"key {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    fitted = fit_whitening(steps, components)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, n = matrix(batch.column(1)), len(batch)
            off = fitted.centred(x)
            fits = (off.astype(np.float64) ** 2).sum(1) < 2.0**63
            columns = [
                batch.column(0),
                pa.array(np.full(n, fitted.size)),
                pa.array((off * off).sum(1), mask=~fits),
                pa.array(list(fitted.whitened(x))),
                pa.array([fitted.explained] * n),
                pa.array(np.full(n, fitted.identity_error)),
            ]
            yield pa.record_batch(columns, ["key", "n", "deviation", "whitened", "explained", "identity_error"])

    found = embeddings.sparkSession.createDataFrame([], schema) if fitted is None else steps.mapInArrow(rows, schema)
    return found.withColumnRenamed("key", key)


def run_embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable embedding and component."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )
