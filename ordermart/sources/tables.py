"""Loading the raw source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import SHOPPER_UPDATES, SOURCES


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five raw sources by source name, columns in declared order."""
    out = {}
    for name, (table, schema) in SOURCES.items():
        out[name] = read_table(spark, folder, table).select(*schema.fieldNames())
    return out


def raw_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table, schema = SOURCES[name]
    return read_table(spark, folder, table).select(*schema.fieldNames())


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shopper_updates").select(*SHOPPER_UPDATES.fieldNames())
