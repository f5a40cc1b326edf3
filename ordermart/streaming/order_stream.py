"""Structured Streaming jobs over a landing folder of order-line files.

Files are picked up oldest first (by modification time), a bounded number per
micro-batch, and read with the declared schema, so nothing is inferred from
the stream. Progress lives in the checkpoint folder: a restart resumes after
the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date
from ordermart.operators.cleaning import Rule
from ordermart.streaming.survivors import current_totals, merge_batch

DEFAULT_FILES_PER_TRIGGER = 31


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """The landing folder as a stream of rows with the declared columns."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
        .select(*schema.fieldNames())
    )


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Append the landing stream to a Parquet table, exactly once.

    The file sink writes each micro-batch's files and then records them in its
    own commit log under ``table_dir/_spark_metadata``; readers of the table
    see only committed files, and the checkpoint records source progress, so a
    stop at any point and a restart neither lose nor repeat rows. With
    ``available_now`` the query processes what has landed and stops; otherwise
    it keeps running and the caller owns the returned query.
    """
    writer = (
        landing_stream(spark, landing_dir, schema, files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def daily_totals(clean_lines: DataFrame) -> DataFrame:
    """Per order day (NULL days one row): lines, lines with a net amount, and its sum."""
    net = line_amount_columns()["net_amount"]
    return clean_lines.groupBy(leading_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(net).alias("priced"),
        F.coalesce(F.sum(net), F.lit(0.0)).alias("revenue"),
    )


def revenue_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Clean lines and net revenue per order day, as the stream has left them in its store."""
    return current_totals(spark, store).where("lines > 0").select(
        "order_day", "lines", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue")
    )


def revenue_by_day_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    store: str,
    checkpoint_dir: str,
    rules: Sequence[Rule],
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Keep daily revenue of the clean lines current from the landing stream.

    Each micro-batch is added to the order store (see
    ``ordermart.streaming.survivors``) under the stream's own id and its batch
    number, together with what it changes in the daily totals; ``revenue_by_day``
    reads them. A late line or a correction therefore updates its day, a replaced
    line leaves its old day, and a micro-batch that Spark repeats after a failure is
    recognised by its id and skipped. A new checkpoint folder starts a new
    stream, whose batches are never taken for those of an earlier one.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_batch(spark, store, f"{stream}-{batch_id:012d}", batch, rules, totals=daily_totals)

    writer = (
        landing_stream(spark, landing_dir, schema, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
