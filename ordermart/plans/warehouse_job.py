"""The end-to-end warehouse job and its file stages.

A job description is a plain mapping::

    {
        "sources": {"orders": {"path": ..., "format": "csv"}, ...},
        "rules": {source: [{"name": ..., "params": {...}}, ...]},   # optional
        "masking": [{"table": ..., "fields": [...]}],                # optional
        "output": {"warehouse_path": ..., "kpi_path": ..., "format": "parquet"},
        "as_of": "2025-01-01",                                       # default: today
    }

The job reads each source in its format with its declared schema, cleans it,
builds the star schema, masks it, overwrites the six warehouse tables, reads
them back, computes the KPIs from what was written (so KPI output always
derives from the warehouse of the same run) and overwrites the sixteen KPI
tables.

Both output paths hold two sets of tables, in the folders ``a`` and ``b``. A run
overwrites the set that readers do not use and, once all its tables are complete,
records where they are; ``finished_tables`` reads that record. So readers always
find the tables of one whole run. A run that is stopped midway leaves the previous
one in place, and the next run overwrites every table that it had begun.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import kpis as kpi_ops
from ordermart.operators.masking import mask_tables
from ordermart.plans.cleaning import clean_sources
from ordermart.plans.defaults import DEFAULT_MASKING, DEFAULT_RULES, DEFAULT_SOURCE_FORMATS
from ordermart.plans.star import build_star
from ordermart.schemas import SOURCE_ORDER, SOURCES, WAREHOUSE_TABLES
from ordermart.session import stage
from ordermart.sources.files import Reader, read_back, reader_for, write_table


#: Tables written at the same time, so that small ones do not wait for each other.
WRITERS = 8
RUN_SCHEMA = "run bigint, tables map<string, string>, finished_at timestamp"


def _ordered(names, first=SOURCE_ORDER) -> list[str]:
    return [n for n in first if n in names] + sorted(n for n in names if n not in first)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- ingest


def export_sources(
    tables: Mapping[str, DataFrame], folder: str, formats: Mapping[str, str] | None = None
) -> dict[str, dict[str, str]]:
    """Write each source to ``folder/<source>`` in its format, text compressed; return
    the ``sources`` section of a job description pointing at the files."""
    formats = DEFAULT_SOURCE_FORMATS if formats is None else formats
    out = {}
    for name in _ordered(tables):
        fmt = formats[name]
        path = f"{folder.rstrip('/')}/{name}"
        write_table(tables[name], path, fmt, compress_text=True)
        out[name] = {"path": path, "format": fmt}
    return out


def ingest_sources(
    spark: SparkSession,
    sources: Mapping[str, Mapping[str, str]],
    readers: Mapping[str, Reader] | None = None,
) -> dict[str, DataFrame]:
    """Each named source read in its configured format with its declared schema.

    ``readers`` adds or replaces format readers ``(spark, path, schema) -> df``.
    An unknown format raises ``ValueError`` naming it.
    """
    out = {}
    for name in _ordered(sources):
        spec = sources[name]
        read = reader_for(spec["format"], readers)
        out[name] = read(spark, spec["path"], SOURCES[name][1])
    return out


def ingest_manifest(tables: Mapping[str, DataFrame], formats: Mapping[str, str]) -> DataFrame:
    """One row per source: source, format, rows read and columns read."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("source"),
            F.lit(formats[name]).alias("format"),
            "row_count",
            F.lit(len(tables[name].columns)).cast("int").alias("column_count"),
        )
        for name in _ordered(tables)
    ]
    return _union_all(parts)


# -------------------------------------------------------------------- write


def write_tables(tables: Mapping[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Overwrite ``folder/<name>`` with each table; return the tables read back
    from those folders with the schemas they were written with."""

    def write(name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        write_table(tables[name], path, fmt)
        return read_back(tables[name].sparkSession, path, fmt, tables[name].schema)

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def table_manifest(tables: Mapping[str, DataFrame], name_col: str, with_columns: bool) -> DataFrame:
    """One row per table: its name, row count and (optionally) column count."""
    parts = []
    for name in _ordered(tables, WAREHOUSE_TABLES):
        cols = [F.lit(name).alias(name_col), "row_count"]
        if with_columns:
            cols.append(F.lit(len(tables[name].columns)).cast("int").alias("column_count"))
        parts.append(tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(*cols))
    return _union_all(parts)


def write_warehouse(tables: Mapping[str, DataFrame], warehouse_path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Overwrite the warehouse tables, one folder per table; the tables read back."""
    return write_tables({n: tables[n] for n in _ordered(tables, WAREHOUSE_TABLES)}, warehouse_path, fmt)


def write_kpis(kpis: Mapping[str, DataFrame], kpi_path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Overwrite the KPI tables, one folder per KPI; the tables read back."""
    return write_tables(dict(kpis), kpi_path, fmt)


# ---------------------------------------------------------------------- job


def _runs(spark: SparkSession, output: Mapping[str, str]) -> DataFrame:
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{output['warehouse_path'].rstrip('/')}/_runs")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], RUN_SCHEMA)


def finished_tables(spark: SparkSession, output: Mapping[str, str]) -> dict[str, str]:
    """The folder of each table of the last finished run, by table name; empty before
    the first. ``output`` is that section of the job description."""
    return _runs(spark, output).agg(F.max_by("tables", "run")).first()[0] or {}


def run_warehouse_job(
    spark: SparkSession,
    job: Mapping,
    readers: Mapping[str, Reader] | None = None,
    kpi_families: list[str | Callable] | None = None,
) -> DataFrame:
    """Run the whole job; one row per written table: table_name, kind
    (``warehouse`` or ``kpi``) and row count of the table as read back."""
    as_of = job.get("as_of") or _dt.date.today()
    output = job["output"]
    fmt = output.get("format", "parquet")
    run = (_runs(spark, output).agg(F.max("run")).first()[0] or 0) + 1
    warehouse_path, kpi_path = (f"{output[p].rstrip('/')}/{'ab'[run % 2]}" for p in ("warehouse_path", "kpi_path"))

    raw = ingest_sources(spark, job["sources"], readers)
    clean = clean_sources(raw, job.get("rules", DEFAULT_RULES))
    # the calendar and the fact both need the clean lines, but not when they landed
    clean["orders"] = stage(clean["orders"].drop("ingested_at"), "clean-orders")
    star = build_star(clean, as_of)
    masked, _ = mask_tables(star, job.get("masking", DEFAULT_MASKING))
    warehouse = write_warehouse(masked, warehouse_path, fmt)
    kpis = write_kpis(kpi_ops.kpi_suite(warehouse, kpi_families, together=True), kpi_path, fmt)

    folders = {n: f"{warehouse_path}/{n}" for n in warehouse} | {n: f"{kpi_path}/{n}" for n in kpis}
    record = spark.createDataFrame([(run, folders, _dt.datetime.now())], RUN_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{output['warehouse_path'].rstrip('/')}/_runs")

    wh = table_manifest(warehouse, "table_name", False).withColumn("kind", F.lit("warehouse"))
    kp = table_manifest(kpis, "table_name", False).withColumn("kind", F.lit("kpi"))
    return wh.unionByName(kp).select("table_name", "kind", "row_count")
