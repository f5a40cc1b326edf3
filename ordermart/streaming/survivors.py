"""Incremental maintenance of a cleaned table under a deduplicating rule chain.

A chain whose first rule is a deduplication and whose other rules are row
filters can be kept current batch by batch. The store holds the deduplication
*survivors* of every row landed so far, not just the clean rows: a later,
smaller twin can replace a survivor that failed a filter, reviving its key,
and a later survivor that fails a filter removes a key that was clean. Because
the survivor of a key is the smallest row by a fixed order, merging is
associative and commutative: survivors(A + B) = survivors(survivors(A) + B),
so the store holds the chain applied to all rows at once, whatever the arrival
order.

A batch is written as a run of its own, so a commit costs as much as its batch
and not as much as the store. Readers merge the runs. Whenever ``FAN_IN`` runs of
one level have gathered, they are compacted into one run of the next level: a row
is rewritten once per level, and a reader meets few runs. Layout::

    <store>/runs/<batch>-<unique>/rows     the survivors of the run, one row per key
    <store>/runs/<batch>-<unique>/totals   what the run changed in the totals (optional)
    <store>/_commits/                      one record per committed batch

A batch is visible only once its commit record is written, which happens last and
names every run the table then consists of. A stop at any point leaves the last
commit intact; a rerun repeats the uncommitted batch into a fresh folder. Loading a
batch that is already committed changes nothing. Runs that the last commit no
longer names are left to the owner of the store, as a reader may still use them.

Commits are numbered in the order they are made, and the highest number is the
current one. Batch ids only tell batches apart, so a batch that lands late is
added like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.cleaning import Rule, apply_rules, dedup_by_key

COMMIT_SCHEMA = (
    "sequence bigint, batch_id string, parts array<string>, "
    "runs array<struct<path: string, level: int>>, committed_at timestamp"
)
#: So many runs of one level are compacted into one run of the next.
FAN_IN = 8

#: From clean rows to one row per group: the group first, then columns that add up.
Totals = Callable[[DataFrame], DataFrame]


def split_chain(rules: Sequence[Rule]) -> tuple[tuple[str, ...], list[Rule]]:
    """The deduplication keys of the first rule and the filters after it."""
    if not rules or not rules[0].dedup_keys:
        raise ValueError("incremental cleaning needs a chain that starts with a keyed deduplication")
    rest = list(rules[1:])
    for r in rest:
        if r.keep is None:
            raise ValueError(f"rule {r.label!r} is not a row filter; only the first rule may deduplicate")
    return rules[0].dedup_keys, rest


def commits(spark: SparkSession, store: str) -> DataFrame:
    """The commit records of a store (empty when nothing is committed)."""
    path = f"{store.rstrip('/')}/_commits"
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def committed_parts(spark: SparkSession, store: str, among: Sequence[str] | None = None) -> set[str]:
    """The batch parts (for example landing days) already committed.

    With ``among`` only those parts are looked up, so the answer stays small
    however long the store has been running.
    """
    parts = commits(spark, store).select(F.explode("parts").alias("p"))
    if among is not None:
        parts = parts.where(F.col("p").isin(list(among)))
    return {r.p for r in parts.distinct().collect()}


def last_commit(spark: SparkSession, store: str) -> Row | None:
    """Number and runs of the current commit, or None before the first."""
    return commits(spark, store).agg(F.max(F.struct("sequence", "runs")).alias("last")).first().last


def _merged(spark: SparkSession, runs: Sequence[Row], keys: Sequence[str]) -> DataFrame:
    rows = spark.read.parquet(*[f"{run.path}/rows" for run in runs])
    return rows if len(runs) == 1 else dedup_by_key(rows, keys)


def _added_up(totals: DataFrame) -> DataFrame:
    group, *sums = totals.columns
    return totals.groupBy(group).agg(*[F.sum(c).alias(c) for c in sums])


def current_table(spark: SparkSession, store: str, rules: Sequence[Rule]) -> DataFrame | None:
    """The rules applied to every row committed so far; None before the first commit."""
    keys, filters = split_chain(rules)
    last = last_commit(spark, store)
    return None if last is None else apply_rules(_merged(spark, last.runs, keys), filters)


def current_totals(spark: SparkSession, store: str) -> DataFrame | None:
    """The totals over the current table, for a store whose batches all keep them."""
    last = last_commit(spark, store)
    return None if last is None else _added_up(spark.read.parquet(*[f"{run.path}/totals" for run in last.runs]))


def _changed_totals(before: DataFrame | None, batch: DataFrame, rules: Sequence[Rule], totals: Totals) -> DataFrame:
    """What ``batch`` adds to the totals, less what the rows it meets had added."""
    keys, filters = split_chain(rules)
    if before is None:
        return totals(apply_rules(batch, filters))
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    met = dedup_by_key(before.alias("old").join(batch.select(*keys).alias("new"), same, "left_semi"), keys)
    group, *sums = (gone := totals(apply_rules(met, filters))).columns
    gone = gone.select(group, *[(-F.col(c)).alias(c) for c in sums])
    return _added_up(totals(apply_rules(dedup_by_key(met.unionByName(batch), keys), filters)).unionByName(gone))


def compact(runs: list[Row], merge: Callable[[list[Row], int], Row]) -> list[Row]:
    """The runs after each level that has gathered ``FAN_IN`` of them was merged into one
    run of the next; ``merge`` takes the runs and the new level."""
    level = 0
    while len(full := [run for run in runs if run.level == level]) >= FAN_IN:
        level += 1
        runs = [run for run in runs if run not in full] + [merge(full, level)]
    return runs


def record_commit(
    spark: SparkSession, store: str, last: Row | None, batch_id: str, parts: Sequence[str], runs: Sequence[Row]
) -> None:
    """Make ``runs`` the current state of the store, as the commit after ``last``."""
    record = (last.sequence + 1 if last else 1, batch_id, list(parts), [(run.path, run.level) for run in runs], None)
    spark.createDataFrame([record], COMMIT_SCHEMA).withColumn("committed_at", F.current_timestamp()).coalesce(
        1
    ).write.mode("append").parquet(f"{store.rstrip('/')}/_commits")


def merge_batch(
    spark: SparkSession,
    store: str,
    batch_id: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    parts: Sequence[str] | None = None,
    totals: Totals | None = None,
) -> bool:
    """Add one batch to the store and commit it; False if already committed.

    ``batch_id`` names the batch and ``parts`` what it covers (default: the id
    itself); a batch whose parts are all committed is skipped. Batches may come
    in any order, all with the same columns. With ``totals`` the store also keeps
    totals of the clean rows: only the stored rows whose keys the batch repeats are
    taken out and put back, so a late line or a correction updates its group.
    """
    keys, _ = split_chain(rules)
    parts = list(parts) if parts else [batch_id]
    if set(parts) <= committed_parts(spark, store, parts):
        return False
    last = last_commit(spark, store)
    runs = list(last.runs) if last else []

    def new_run(level: int, survivors: DataFrame) -> Row:
        run = Row(path=f"{store.rstrip('/')}/runs/{batch_id}-{uuid.uuid4().hex[:12]}", level=level)
        survivors.write.parquet(f"{run.path}/rows")
        return run

    before = spark.read.parquet(*[f"{run.path}/rows" for run in runs]) if runs else None
    added = new_run(0, dedup_by_key(rows.select(*before.columns) if runs else rows, keys))
    if totals is not None:
        batch = spark.read.parquet(f"{added.path}/rows")
        _changed_totals(before, batch, rules, totals).write.parquet(f"{added.path}/totals")
    runs.append(added)

    def merged_run(full: list[Row], level: int) -> Row:
        compacted = new_run(level, _merged(spark, full, keys))
        if totals is not None:
            changes = spark.read.parquet(*[f"{run.path}/totals" for run in full])
            _added_up(changes).write.parquet(f"{compacted.path}/totals")
        return compacted

    record_commit(spark, store, last, batch_id, parts, compact(runs, merged_run))
    return True


def load_partitioned_batches(
    spark: SparkSession,
    landing: DataFrame,
    part_column: str,
    store: str,
    rules: Sequence[Rule],
    parts_per_commit: int = 1,
    totals: Totals | None = None,
    stop_after: int | None = None,
) -> int:
    """Load a landing table batch by batch in ascending order of ``part_column``.

    Each distinct value of ``part_column`` (a landing day) is one batch; up to
    ``parts_per_commit`` consecutive batches not yet committed are merged and
    committed together, so a backlog is caught up in fewer, larger commits.
    Committed batches are skipped, so a rerun after a stop resumes after the
    last commit. ``stop_after`` stops after that many commits. Returns the
    number of commits made. Only the distinct part values reach the driver.
    """
    values = [r[0] for r in landing.select(F.col(part_column).cast("string")).distinct().orderBy(1).collect()]
    done = committed_parts(spark, store, values)
    pending = [v for v in values if v not in done]
    made = 0
    for i in range(0, len(pending), parts_per_commit):
        if stop_after is not None and made >= stop_after:
            break
        group = pending[i : i + parts_per_commit]
        rows = landing.where(F.col(part_column).cast("string").isin(group)).drop(part_column)
        if merge_batch(spark, store, group[-1], rows, rules, parts=group, totals=totals):
            made += 1
    return made
