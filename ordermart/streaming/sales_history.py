"""Stored customers and sales, kept current by batches instead of being rebuilt.

A batch holds the order lines that landed and the customer changes made in some days.
Each stored line carries the customer record that was valid on its order day. Batches
may come in any order, so a batch can bring a line older than the stored ones, or a
customer change that stored lines should have known.

Each batch is written as a run of its own (see ``survivors`` for runs, levels and the
commit log)::

    <store>/runs/<batch>-<unique>/customers   the versions it brings, masked
    <store>/runs/<batch>-<unique>/lines       its lines, and stored lines it corrects

Versions of a customer are numbered by time, so the version valid on a day is the number
of versions up to that day; a late change needs no renumbering of what is stored. Of the
stored lines only those are written again whose customer changed on or before their order
day. A corrected line is the same line with a newer ``revision``, and readers take the
newest copy of the smallest line of each key, as the deduplication rule asks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date, utc_day
from ordermart.operators.cleaning import Rule, apply_rules, dedup_by_key
from ordermart.operators.masking import mask_tables
from ordermart.schemas import ORDER_LINES
from ordermart.streaming.customers import change_versions, number_versions, start_versions
from ordermart.streaming.survivors import committed_parts, compact, last_commit, record_commit, split_chain

#: The commit that holds the customers a store starts with.
START = "start"

_LINE_COLUMNS = ORDER_LINES.fieldNames()
_KNOWN = ("customer_version", "segment", "state")
_MICROS_PER_DAY = 86_400_000_000


class SalesHistory:
    """A store of customer versions and sales under ``folder``.

    ``rules`` is the cleaning chain of order lines: a keyed deduplication, then row
    filters. ``masking`` is a masking policy; its part for ``dim_customer`` is applied to
    customers before they are stored.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule], masking: Sequence[Mapping]):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.keys, self.filters = split_chain(rules)
        self.masking = [rule for rule in masking if rule["table"] == "dim_customer"]

    # -------------------------------------------------------------- reading

    def _read(self, runs: Sequence[Row], part: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{run.path}/{part}" for run in runs])

    def customers(self) -> DataFrame:
        """All stored customer versions, numbered and dated."""
        return number_versions(self._read(last_commit(self.spark, self.folder).runs, "customers"))

    def sales(self) -> DataFrame:
        """The clean order lines, each with the customer version valid on its order day.

        Version, segment and state are NULL for a line without an order day or without a
        version so old, and segment and state for a deleted customer.
        """
        lines = dedup_by_key(self._read(last_commit(self.spark, self.folder).runs, "lines"), self.keys)
        return apply_rules(lines, self.filters).select(
            "order_id",
            "product_id",
            "customer_id",
            leading_date("order_date").alias("order_day"),
            line_amount_columns()["net_amount"].alias("net_amount"),
            *_KNOWN,
        )

    # -------------------------------------------------------------- writing

    def _write(self, batch_id: str, level: int, customers: DataFrame, lines: DataFrame | None) -> Row:
        run = Row(path=f"{self.folder}/runs/{batch_id}-{uuid.uuid4().hex[:12]}", level=level)
        customers.write.parquet(f"{run.path}/customers")
        if lines is not None:
            lines.write.parquet(f"{run.path}/lines")
        return run

    def _masked(self, versions: DataFrame) -> DataFrame:
        return mask_tables({"dim_customer": versions}, self.masking)[0]["dim_customer"]

    def start(self, customers: DataFrame) -> bool:
        """Store clean customers as first versions; False if the store has begun already."""
        if last_commit(self.spark, self.folder) is not None:
            return False
        no_lines = _with_versions(self.spark.createDataFrame([], ORDER_LINES), start_versions(customers).limit(0), 1)
        run = self._write(START, 0, self._masked(start_versions(customers)), no_lines)
        record_commit(self.spark, self.folder, None, START, [START], [run])
        return True

    def merge(self, batch_id: str, lines: DataFrame, changes: DataFrame, parts: Sequence[str] | None = None) -> bool:
        """Add one batch and commit it; False if all its ``parts`` are committed already.

        The batch counts once its commit record is written, which happens last: after a
        stop the store is as the last commit left it, and the batch can be loaded again.
        """
        parts = list(parts) if parts else [batch_id]
        if set(parts) <= committed_parts(self.spark, self.folder, parts):
            return False
        last = last_commit(self.spark, self.folder)
        if last is None:
            raise ValueError("start the store with its customers first")
        run = self._write(batch_id, 0, self._masked(change_versions(changes)), None)
        rows = lines.select(*_LINE_COLUMNS).unionByName(self._outdated(last.runs, run))
        versions = self._read([*last.runs, run], "customers")
        # the same line gets the same version, so one deduplication after the lookup is enough
        dedup_by_key(_with_versions(rows, versions, last.sequence + 1), self.keys).write.parquet(f"{run.path}/lines")

        def merged_run(full: list[Row], level: int) -> Row:
            return self._write(batch_id, level, self._read(full, "customers"), dedup_by_key(self._read(full, "lines"), self.keys))

        record_commit(self.spark, self.folder, last, batch_id, parts, compact([*last.runs, run], merged_run))
        return True

    def _outdated(self, runs: Sequence[Row], changed: Row) -> DataFrame:
        """Stored lines ordered on or after the day of a change that ``changed`` brings for
        their customer: a scan of the stored lines that moves only those it finds."""
        since = self._read([changed], "customers").groupBy("customer_id").agg(F.min(utc_day("valid_from")).alias("_since"))
        found = self._read(runs, "lines").join(since, "customer_id").where(leading_date("order_date") >= F.col("_since"))
        return found.select(*_LINE_COLUMNS)

    def load_days(self, lines: DataFrame, changes: DataFrame, days_per_commit: int = 1, newest_first: bool = False,
                  stop_after: int | None = None) -> int:
        """Load every UTC day on which a line landed or a change was made, a batch a day.

        Up to ``days_per_commit`` neighbouring days share a commit, to catch up faster.
        Days committed before are skipped, so a run after a stop goes on where it ended.
        ``stop_after`` ends after so many commits. Returns the number of commits made.
        """
        stamps = lines.select(utc_day("ingested_at").alias("day")).union(changes.select(utc_day("changed_at")))
        days = sorted(r.day for r in stamps.where("day is not null").distinct().collect())
        done = committed_parts(self.spark, self.folder, [str(day) for day in days])
        pending = [day for day in days if str(day) not in done]
        groups = [pending[i : i + days_per_commit] for i in range(0, len(pending), days_per_commit)]
        for group in (groups[::-1] if newest_first else groups)[:stop_after]:
            self.merge(str(group[-1]), _on(lines, "ingested_at", group), _on(changes, "changed_at", group), [str(d) for d in group])
        return len(groups[:stop_after])


def _on(rows: DataFrame, stamp: str, days: Sequence[dt.date]) -> DataFrame:
    """Rows stamped on one of ``days``; the outer bounds reach the Parquet scan."""

    def midnight(day: dt.date) -> Column:
        return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * _MICROS_PER_DAY))

    within = (F.col(stamp) >= midnight(days[0])) & (F.col(stamp) < midnight(days[-1] + dt.timedelta(1)))
    return rows.where(within & utc_day(stamp).isin(list(days)))


def _with_versions(lines: DataFrame, versions: DataFrame, commit: int) -> DataFrame:
    """``lines`` with the customer version valid on their order day, as commit ``commit`` stores them.

    Only the different days of each customer are looked up, against one row per customer
    and day of change, so an account with very many orders or changes stays a small group.
    """
    rows = lines.withColumn("_day", leading_date("order_date"))
    asked = rows.where("customer_id is not null and _day is not null").select("customer_id", "_day").distinct()
    newest = F.max_by(F.struct("segment", "state"), F.struct("_later", "valid_from", "change_seq"))
    known = (
        versions.join(asked, "customer_id", "left_semi")
        .groupBy("customer_id", utc_day("valid_from").alias("_day"))
        .agg(F.count("*").alias("_versions"), newest.alias("_newest"))
    )
    both = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    until = Window.partitionBy("customer_id").orderBy(F.col("_day").asc_nulls_first(), "_asked").rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(
        "customer_id",
        "_day",
        "_asked",
        F.sum("_versions").over(until).cast("int").alias("customer_version"),
        F.last("_newest", ignorenulls=True).over(until).alias("_newest"),
    ).where("_asked")
    return rows.join(found, ["customer_id", "_day"], "left").select(
        *_LINE_COLUMNS,
        # ascending order, as the deduplication sorts, then puts the newest copy of a line first
        F.lit(-commit).cast("bigint").alias("revision"),
        "customer_version",
        "_newest.segment",
        "_newest.state",
    )
