"""Cleaning all five sources with their chains, with row accounting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.cleaning import apply_rules, audit_chain, rules_from_config
from ordermart.plans.defaults import DEFAULT_RULES
from ordermart.schemas import SOURCE_ORDER


def clean_sources(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence] | None = None
) -> dict[str, DataFrame]:
    """Each source cleaned by its own chain; sources without rules pass through."""
    rules = DEFAULT_RULES if rules is None else rules
    return {name: apply_rules(df, rules_from_config(rules.get(name, []))) for name, df in tables.items()}


def _ordered(names):
    known = [n for n in SOURCE_ORDER if n in names]
    return known + sorted(n for n in names if n not in SOURCE_ORDER)


def clean_sources_report(
    raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per source: rows in and rows out."""
    out = None
    for name in _ordered(raw):
        rows_out = clean[name].agg(F.count(F.lit(1))).scalar()
        part = raw[name].agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("source"), F.col("rows_in").cast("long"), rows_out.cast("long").alias("rows_out")
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_audit(
    raw: Mapping[str, DataFrame], rules: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Rows before, after and removed for each source and each rule in order."""
    rules = DEFAULT_RULES if rules is None else rules
    out = None
    for name in _ordered(raw):
        chain = rules_from_config(rules.get(name, []))
        if not chain:
            continue
        part = audit_chain(raw[name], chain, name)
        out = part if out is None else out.unionByName(part)
    return out
