"""Applying a masking policy to warehouse tables.

A policy is ``[{"table": ..., "fields": [{"column": ..., "strategy": ...}]}]``.
Rules apply in order; repeated rules on one column compose. Columns keep their
names and positions, inputs are never modified (a new mapping is returned),
and a rule naming a missing table or column (names are case-sensitive) changes
nothing and is reported, or raises with ``strict``. An unknown strategy raises.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.masks import MASK_STRATEGIES

log = logging.getLogger(__name__)


def _strategy(name: str | Callable[[Column], Column], extra: Mapping[str, Callable] | None) -> Callable:
    if callable(name):
        return name
    strategies = {**MASK_STRATEGIES, **(extra or {})}
    if name not in strategies:
        raise ValueError(f"Unknown masking strategy: {name!r}")
    return strategies[name]


def mask_tables(
    tables: Mapping[str, DataFrame],
    policy: Sequence[Mapping],
    strict: bool = False,
    strategies: Mapping[str, Callable[[Column], Column]] | None = None,
) -> tuple[dict[str, DataFrame], list[tuple[str, str]]]:
    """Return (masked tables, skipped rules as (table, column) pairs)."""
    out = dict(tables)
    skipped: list[tuple[str, str]] = []
    for rule in policy:
        table = rule["table"]
        fields = rule.get("fields") or []
        if table not in out:
            for f in fields:
                _strategy(f["strategy"], strategies)
                skipped.append((table, f["column"]))
            log.warning("masking rule for missing table %s skipped", table)
            if strict:
                raise KeyError(f"masking rule names missing table {table!r}")
            continue
        df = out[table]
        for f in fields:
            fn = _strategy(f["strategy"], strategies)
            column = f["column"]
            if column not in df.columns:
                skipped.append((table, column))
                log.warning("masking rule for missing column %s.%s skipped", table, column)
                if strict:
                    raise KeyError(f"masking rule names missing column {table}.{column}")
                continue
            df = df.withColumn(column, fn(F.col(column)))
        out[table] = df
    return out, skipped


def masked_cells(
    masked: Mapping[str, DataFrame],
    policy: Sequence[Mapping],
    row_ids: Mapping[str, str],
) -> DataFrame:
    """One row per masked cell: table_name, row_id, column_name, masked_value.

    Each table's masked columns are unpivoted with one ``stack`` (no extra scan
    per column).
    """
    out = None
    for rule in policy:
        table = rule["table"]
        if table not in masked:
            continue
        df = masked[table]
        cols = []
        for f in rule.get("fields") or []:
            if f["column"] in df.columns and f["column"] not in cols:
                cols.append(f["column"])
        if not cols:
            continue
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
        part = df.select(
            F.lit(table).alias("table_name"),
            F.col(row_ids[table]).cast("string").alias("row_id"),
            F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, masked_value)"),
        )
        out = part if out is None else out.unionByName(part)
    return out
