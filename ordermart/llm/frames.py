"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import scratch_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder in buckets by ``key`` and read it back.

    Joins on ``key`` then move only the other side, however often they are made. Rows should
    already be divided by ``key``, or each task writes a file for every bucket. The catalog
    knows the table no longer than it takes to read it back.
    """
    spark, name = df.sparkSession, f"staged_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    writer.option("path", scratch_dir(spark, purpose)).saveAsTable(name)
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return staged


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is kept from training: crc32 of its id leaves remainder 2.

    A document without an id is never held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def packed(docs: DataFrame, *keys: str) -> DataFrame:
    """The whole row as one column ``doc``, beside copies of the key columns.

    Columns that an operator adds can then never clash with those of the table.
    The copy of key ``x`` is called ``key_x``.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[F.col(k).alias(f"key_{k}") for k in keys])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Texts to learn from, with their label 0 or 1, as (doc_id, text, label).

    At most ``size`` labelled ids that are not held out are drawn by the order of their
    hashes, so the same ones are drawn each time. Being that few, they are broadcast.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    drawn = usable.where(~held_out("doc_id", 4)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray | None:
    """The sum of ``part`` over all batches of the one column of ``vectors``; None without rows.

    Each task sends one row of sums for each row of the matrix that ``part`` returns, and
    those of one matrix row meet in one group, so no machine holds more than that.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def of_row(parts: pa.Table) -> pa.Table:
        total = matrix(parts["sums"].combine_chunks()).sum(0)
        return pa.table({"row": parts["row"][:1], "sums": pa.array([total])})

    schema = f"row int, sums array<{kind}>"
    rows = vectors.mapInArrow(of_task, schema).groupBy("row").applyInArrow(of_row, schema).collect()
    return np.array([r.sums for r in sorted(rows)]) if rows else None
