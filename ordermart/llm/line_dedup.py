"""Removal of lines that an earlier document already holds.

The keys of all lines seen so far lie in sorted runs on shared storage, all divided into
the same buckets by key. Each new batch of documents is divided once in the same way and
then merged with each run, bucket by bucket, so what earlier batches stored is read but
never shuffled again. The lines that no run holds become a run of their own. When a level
has collected ``fan_in`` runs, the next batch first merges them into one run of the next
level, so a long history stays in few files, and each key moves once for each level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import packed, stage
from ordermart.session import scratch_dir
from ordermart.sources.tables import read_table

#: Lines shorter than this many characters are never removed.
MIN_CHARS = 10
#: The corpus passes through in so many batches, in ascending order of doc_id.
BATCHES = 4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without case and outer white space; None if it is short."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, key) for each different long line of each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, found = batch.column(0), [], []
            for text in batch.column(1):
                own = {line_key(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                counts.append(len(own))
                found.extend(own)
            rows = pa.array([i for i, n in enumerate(counts) for _ in range(n)], pa.int64())
            yield pa.record_batch([ids.take(rows), pa.array(found, pa.binary())], ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, f"doc_id {kind}, key binary")


class LineRuns:
    """Levelled sorted runs of line keys, each with the document that holds the line.

    Every run is a table of the session's catalog with its files under ``folder``. There
    are as many buckets as the session has shuffle partitions when the store is made.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.live: list[tuple[int, str]] = []
        self.written = 0

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Each different key of (doc_id, key) that no run holds, with its smallest doc_id."""
        first = keys.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        for _, run in self.live:
            first = first.join(self.spark.table(run).select("key"), "key", "left_anti")
        return first

    def add(self, keys: DataFrame) -> DataFrame:
        """Add a batch of (doc_id, key) as a new run and return the lines it brought.

        Of several documents in the batch with the same new line the one with the
        smallest doc_id brings it.
        """
        self._compact()
        return self._write(self.unseen(keys), 0)

    def forget(self) -> None:
        """Take the runs out of the catalog. Their files stay, for results still to be read."""
        while self.live:
            self.spark.sql(f"DROP TABLE {self.live.pop()[1]}")

    def _compact(self) -> None:
        level = 0
        while len(full := [run for at, run in self.live if at == level]) >= self.fan_in:
            merged = reduce(DataFrame.unionByName, [self.spark.table(run) for run in full])
            self._write(merged.repartition(self.buckets, "key"), level + 1)
            self.live = [x for x in self.live if x[0] != level]
            for run in full:
                self.spark.sql(f"DROP TABLE {run}")
            level += 1

    def _write(self, rows: DataFrame, level: int) -> DataFrame:
        run = f"{self.name}_{self.written}"
        self.written += 1
        writer = rows.select("key", "doc_id").write.format("parquet").bucketBy(self.buckets, "key").sortBy("key")
        writer.option("path", f"{self.folder}/level-{level}/{run}").saveAsTable(run)
        self.live.append((level, run))
        return self.spark.table(run)


def _without(min_chars: int):
    """The text without the lines whose keys are listed, and both line counts."""

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def without(text: pa.Array, dropped: pa.Array) -> pa.Array:
        texts, n_lines, n_dropped = [], [], []
        for value, gone in zip(text, dropped):
            value, gone = value.as_py(), gone.as_py()
            lines = (value or "").encode().split(b"\n")
            kept = lines
            if gone:
                gone = set(gone)
                kept = [line for line in lines if line_key(line, min_chars) not in gone]
                value = b"\n".join(kept).decode()
            texts.append(value)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    return without


def dedup_lines(docs: DataFrame, runs: LineRuns | None = None, batches: int = BATCHES, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop each line that a document with a smaller doc_id holds too.

    ``docs`` needs the columns doc_id and text. The result has one row per row of
    ``docs``: ``doc``, the row as it was, and ``lines`` with the remaining text, the
    number of lines before and the number dropped. Lines are compared without case
    (A-Z) and outer white space. With ``runs`` of earlier corpora their lines count
    as seen already.

    A NULL or empty text is one empty line and stays as it is. Rows without a
    doc_id keep all lines and take none from others. Rows that repeat a doc_id count
    as one document. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    earlier, runs = runs, runs or LineRuns(spark, scratch_dir(spark, "line-runs"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)]).alias("at")).first()["at"] or []
    edges = [None, *sorted(set(bounds)), None]
    gone = []
    for low, high in zip(edges, edges[1:]):
        part = docs
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        keys = stage(line_keys(part, min_chars), "line-keys")
        gone.append(keys.join(runs.add(keys), ["key", "doc_id"], "left_anti"))
    if earlier is None:
        runs.forget()
    dropped = reduce(DataFrame.unionByName, gone).groupBy(F.col("doc_id").alias("key_doc_id")).agg(F.collect_set("key").alias("dropped"))
    joined = packed(docs, "doc_id").join(dropped, "key_doc_id", "left")
    return joined.select("doc", _without(min_chars)("doc.text", "dropped").alias("lines"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc.doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"),
    )
