"""Row-removing data-quality rules, applied as ordered chains.

Rules remove rows; they never repair values. A chain applies its rules in
order, each to the survivors of the previous one, so order matters: when the
deduplication survivor of a key fails a later rule, the key disappears even if
a removed twin was valid.

Built-in rules and their audit labels:

- ``deduplication``           one row per key (NULL keys compare equal)
- ``null_removal``            rows with NULL (or NaN in floating columns) dropped
- ``range_validation(<c>)``   ``min <= c <= max``; NULL and NaN fail
- ``non_negative(<a>,<b>)``   all listed columns ``>= 0``; NULL fails, NaN passes

A custom rule is a ``Rule`` carrying either a keep-predicate or a
``DataFrame -> DataFrame`` function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


@dataclass(frozen=True)
class Rule:
    """One cleaning step.

    Exactly one of ``keep``, ``dedup_keys`` or ``transform`` describes it:
    ``keep(df)`` returns the predicate of rows that stay (NULL counts as
    failing); ``dedup_keys`` keeps one survivor per key; ``transform`` is an
    arbitrary ``DataFrame -> DataFrame`` function that only removes rows.
    """

    label: str
    keep: Callable[[DataFrame], Column] | None = None
    dedup_keys: tuple[str, ...] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.keep is not None:
            return df.where(F.coalesce(self.keep(df), F.lit(False)))
        if self.dedup_keys is not None:
            return dedup_by_key(df, self.dedup_keys) if self.dedup_keys else dedup_rows(df)
        return self.transform(df)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, _FLOATING)


def survivor_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Ordering that picks the survivor of a key: the remaining columns in table
    order, ascending, NULL after every value and NaN after every number; text
    compares by code point."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(keys)]


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest row by the other columns (see
    ``survivor_order``). Identical rows collapse to one.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a hot key costs
    one row per map task, not all of its rows. Rows are sorted by a hash of the key
    first: ids mostly begin alike, and numbers are told apart much faster.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("deduplication needs at least one key column; use dedup_rows for whole rows")
    order = survivor_order(df, keys)
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(F.hash(*keys), *keys).orderBy(*order)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).where("_survivor_rank = 1").drop(
        "_survivor_rank"
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Identical rows collapse to one (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def not_null_predicate(df: DataFrame, columns: Sequence[str] | None) -> Column:
    cols = list(columns) if columns else list(df.columns)
    preds = []
    for c in cols:
        p = F.col(c).isNotNull()
        if _is_floating(df, c):
            p = p & ~F.isnan(F.col(c))
        preds.append(p)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any listed column (all columns when none are
    listed), or NaN in a listed floating column."""
    return df.where(not_null_predicate(df, columns))


def range_predicate(df: DataFrame, column: str, min_val, max_val) -> Column:
    c = F.col(column)
    pred = c.between(F.lit(min_val), F.lit(max_val))
    if _is_floating(df, column):
        pred = pred & ~F.isnan(c)
    return pred


def keep_in_range(df: DataFrame, column: str, min_val, max_val) -> DataFrame:
    """Keep ``min_val <= column <= max_val``; NULL and NaN fail."""
    return df.where(F.coalesce(range_predicate(df, column, min_val, max_val), F.lit(False)))


def non_negative_predicate(columns: Sequence[str]) -> Column:
    cols = list(columns)
    if not cols:
        raise ValueError("non_negative needs at least one column")
    out = F.col(cols[0]) >= 0
    for c in cols[1:]:
        out = out & (F.col(c) >= 0)
    return out


def keep_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all ``>= 0``. Zero passes, NULL fails,
    NaN passes (NaN sorts above every number)."""
    return df.where(F.coalesce(non_negative_predicate(columns), F.lit(False)))


# ---------------------------------------------------------------- rule builders


def deduplication(subset: Sequence[str] | None = None) -> Rule:
    return Rule("deduplication", dedup_keys=tuple(subset or ()))


def null_removal(columns: Sequence[str] | None = None) -> Rule:
    cols = tuple(columns or ())
    return Rule("null_removal", keep=lambda df: not_null_predicate(df, cols))


def range_validation(column: str, min_val: float, max_val: float) -> Rule:
    if min_val is None or max_val is None:
        raise ValueError("range_validation needs both min_val and max_val")
    return Rule(f"range_validation({column})", keep=lambda df: range_predicate(df, column, min_val, max_val))


def non_negative(columns: Sequence[str]) -> Rule:
    cols = tuple(columns or ())
    if not cols:
        raise ValueError("non_negative needs at least one column")
    return Rule(f"non_negative({','.join(cols)})", keep=lambda df: non_negative_predicate(cols))


RULE_BUILDERS: dict[str, Callable[..., Rule]] = {
    "deduplication": deduplication,
    "null_removal": null_removal,
    "range_validation": range_validation,
    "non_negative": non_negative,
}


def rules_from_config(
    config: Iterable[Mapping], extra: Mapping[str, Callable[..., Rule]] | None = None
) -> list[Rule]:
    """Build rules from ``[{"name": ..., "params": {...}}]``.

    ``extra`` registers more rule names. An unknown name raises ``ValueError``.
    """
    builders = {**RULE_BUILDERS, **(extra or {})}
    rules = []
    for item in config:
        if isinstance(item, Rule):
            rules.append(item)
            continue
        name = item["name"]
        if name not in builders:
            raise ValueError(f"Unknown quality rule: {name!r}")
        rules.append(builders[name](**dict(item.get("params") or {})))
    return rules


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in order, each to the survivors of the previous one."""
    for rule in rules:
        df = rule.apply(df)
    return df


def chain_stages(df: DataFrame, rules: Sequence[Rule]) -> list[DataFrame]:
    """The input followed by the survivors after each rule."""
    stages = [df]
    for rule in rules:
        stages.append(rule.apply(stages[-1]))
    return stages


def _step_counts(df: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Row counts of the input (index 0) and of the survivors of each rule, as
    scalar columns.

    Filter rules between two row-changing rules (deduplications, transforms)
    are counted together: one aggregation over the frame the last row-changing
    rule produced, with one conditional count per rule of the cumulative
    predicate. Each deduplication is therefore computed once, not once per
    later rule. Each aggregation is one scalar subquery; Spark evaluates it
    once however many counts read from it.
    """
    segments: list[tuple[DataFrame, list[tuple[int, Column]]]] = []
    frame, pending, kept = df, [(0, None)], None
    for step, rule in enumerate(rules, start=1):
        if rule.keep is not None:
            p = F.coalesce(rule.keep(frame), F.lit(False))
            kept = p if kept is None else kept & p
            pending.append((step, kept))
            continue
        segments.append((frame, pending))
        if kept is not None:
            frame = frame.where(kept)
        frame, pending, kept = rule.apply(frame), [(step, None)], None
    segments.append((frame, pending))
    counts: dict[int, Column] = {}
    for frame, steps in segments:
        measures = [
            (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("long").alias(f"s{step}")
            for step, cond in steps
        ]
        row = frame.agg(F.struct(*measures).alias("counts")).scalar()
        for step, _ in steps:
            counts[step] = row[f"s{step}"]
    return [counts[i] for i in range(len(rules) + 1)]


def audit_chain(df: DataFrame, rules: Sequence[Rule], source: str) -> DataFrame:
    """Rows before, after and removed per rule, as one small table.

    The counts are one aggregation per row-changing rule over the chain (see
    ``_step_counts``), each a partial aggregate, read as scalar subqueries
    into a table of one row per rule.
    """
    counts = _step_counts(df, rules)
    rows = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(step).cast("int").alias("step"),
            F.lit(rule.label).alias("rule"),
            counts[step - 1].alias("rows_before"),
            counts[step].alias("rows_after"),
            (counts[step - 1] - counts[step]).alias("rows_removed"),
        )
        for step, rule in enumerate(rules, start=1)
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def rejected_rows(df: DataFrame, rules: Sequence[Rule], label_column: str = "rejected_by") -> DataFrame:
    """Every input row the chain removes, once per occurrence, tagged with the
    label of the rule that removed it.

    A filter's rejects are the rows of its input failing the predicate. A
    deduplication's rejects are its input minus its survivors as multisets
    (``exceptAll``), which is an aggregate over whole rows: skewed keys are
    combined map-side instead of gathered into one task.
    """
    stages = chain_stages(df, rules)
    out = None
    for rule, before, after in zip(rules, stages, stages[1:]):
        if rule.keep is not None:
            removed = before.where(~F.coalesce(rule.keep(before), F.lit(False)))
        else:
            removed = before.exceptAll(after)
        removed = removed.withColumn(label_column, F.lit(rule.label))
        out = removed if out is None else out.unionByName(removed)
    if out is None:
        return df.limit(0).withColumn(label_column, F.lit(None).cast("string"))
    return out
