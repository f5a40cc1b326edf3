"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns the documents it keeps. Between stages the
documents are written to the shared folder and read back, so a stage that is cut
short never costs an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import decontaminate
from ordermart.llm.frames import stage
from ordermart.llm.line_dedup import dedup_lines
from ordermart.llm.mixing import mixed_documents
from ordermart.llm.simhash import distinct_documents
from ordermart.llm.toxicity import remove_toxic
from ordermart.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity models reject."""
    return remove_toxic(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that an earlier document holds; n_chars follows the text."""
    changed = {"text": F.col("lines.text"), "n_chars": F.length("lines.text").cast("bigint")}
    return dedup_lines(docs).select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat passages of the benchmark."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
