r"""Readers and writers for CSV, JSON lines and Parquet, with declared schemas.

Text formats are read with a declared schema, so no pass is spent inferring
types and ids keep their text form. The options make a write followed by a
read return every value unchanged:

- CSV: a header row; RFC 4180 quoting (``"`` escapes ``"``); leading and
  trailing spaces kept (Spark trims them by default when writing); NULL is
  ``\N`` and the empty string a quoted empty field; NaN is ``NaN``;
  timestamps carry microseconds; a malformed line fails the read instead of
  turning into NULLs; one line per row.
- JSON lines: NULL fields are left out; a line that is not valid JSON fails the
  read, and ``malformed_json_lines`` lists such lines for quarantine.
- Parquet: the embedded schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV has no NULL, so NULL is written as this marker and the empty string as a
# quoted empty field; a text value equal to the marker would read back as NULL.
NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "mode": "FAILFAST"}

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}

JSON_READ_OPTIONS = {**JSON_OPTIONS, "mode": "FAILFAST"}

#: The most rows in a compressed text file.
COMPRESSED_ROWS = 1_000_000

def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """CSV files with a header row, typed by ``schema`` (no inference).

    Rows are one line each, so large files split across tasks; ``multiline``
    accepts quoted line breaks at the cost of one task per file.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    return reader.schema(schema).csv(path).select(*schema.fieldNames())


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines typed by ``schema``; columns selected by name in schema order."""
    return spark.read.options(**JSON_READ_OPTIONS).schema(schema).json(path).select(*schema.fieldNames())


def malformed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The non-blank lines of ``path`` that are not valid JSON, for quarantine.

    The files are read as text (splittable, one row per line) and each line is
    parsed with ``try_parse_json``, which gives NULL instead of failing.
    """
    lines = spark.read.text(path)
    return lines.where((F.trim("value") != "") & F.try_parse_json("value").isNull()).select(
        F.col("value").alias("line")
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet with its embedded schema; with ``schema``, its columns by name."""
    df = spark.read.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


Reader = Callable[[SparkSession, str, T.StructType], DataFrame]

READERS: dict[str, Reader] = {"csv": read_csv, "json": read_json, "parquet": read_parquet}


def reader_for(fmt: str, extra: Mapping[str, Reader] | None = None) -> Reader:
    readers = {**READERS, **(extra or {})}
    if fmt not in readers:
        raise ValueError(f"Unsupported source format: {fmt!r} (known: {', '.join(sorted(readers))})")
    return readers[fmt]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", compress_text: bool = False) -> None:
    """Replace whatever is at ``path`` with ``df`` in the given format.

    With ``compress_text`` CSV and JSON files are compressed with gzip. One task reads
    such a file as a whole, so each holds at most ``COMPRESSED_ROWS`` rows.
    """
    writer = df.write.mode("overwrite")
    if compress_text and fmt != "parquet":
        writer.options(compression="gzip", maxRecordsPerFile=COMPRESSED_ROWS)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**JSON_OPTIONS).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"Unsupported output format: {fmt!r} (known: csv, json, parquet)")


def read_back(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """A table written by ``write_table``, with the schema it was written with."""
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    return reader_for(fmt)(spark, path, schema)
