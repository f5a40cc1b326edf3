"""Building the six warehouse tables together, so that keys agree."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.operators import dimensions as dims
from ordermart.operators.fact import fact_orders, fact_orders_first_match, lines_with_keys
from ordermart.schemas import FACT_COLUMNS, WAREHOUSE_TABLES


def build_star(
    clean: Mapping[str, DataFrame],
    as_of: _dt.date | str | None = None,
    first_match: bool = False,
    only: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Five dimensions and the fact from the five cleaned sources. Tenure is counted
    up to ``as_of``, today by default.

    ``only`` names the dimensions to build when the others and the fact are not
    needed; nothing is read or numbered for tables left out.

    Each keyed dimension is numbered once and staged, and the fact looks
    its keys up in those same tables, so fact keys always resolve. The
    dimensions are independent, so their numbering jobs are submitted together
    from one thread each and share the cluster instead of queueing behind each
    other. With ``first_match`` the fact takes the lowest payment and shipping
    key of each order instead of one row per (payment, shipment) pair.
    """
    builders = {
        "dim_customer": lambda: dims.dim_customer(clean["customers"], as_of),
        "dim_product": lambda: dims.dim_product(clean["products"]),
        "dim_date": lambda: dims.dim_date(clean["orders"]),
        "dim_shipping": lambda: dims.dim_shipping(clean["shipping"]),
        "dim_payment": lambda: dims.dim_payment(clean["payments"]),
    }
    if only is not None:
        builders = {name: builders[name] for name in only}
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        tables = {name: future.result() for name, future in futures.items()}
    if only is not None:
        return tables
    build_fact = fact_orders_first_match if first_match else fact_orders
    tables["fact_orders"] = build_fact(
        clean["orders"],
        tables["dim_customer"],
        tables["dim_product"],
        tables["dim_date"],
        tables["dim_shipping"],
        tables["dim_payment"],
    )
    return tables


def build_sales(
    clean: Mapping[str, DataFrame], as_of: _dt.date | str | None = None, first_match: bool = False
) -> dict[str, DataFrame]:
    """The customer, product and date dimensions and the fact, for reports on sales.

    The fact has the same rows as in ``build_star`` but no payment and shipping keys, so
    payments and shipments need not be numbered: they only repeat the lines of their order.
    With ``first_match`` they do not even do that, and each line comes once.
    """
    tables = build_star(clean, as_of, only=("dim_customer", "dim_product", "dim_date"))
    fact = lines_with_keys(clean["orders"], tables["dim_customer"], tables["dim_product"], tables["dim_date"])
    if not first_match:
        fact = fact.join(clean["payments"].select("order_id"), "order_id", "left")
        fact = fact.join(clean["shipping"].select("order_id"), "order_id", "left")
    fact = fact.withColumns(line_amount_columns())
    return {**tables, "fact_orders": fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])}


def table_sizes(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count (one job for all tables)."""
    out = None
    names = [n for n in WAREHOUSE_TABLES if n in tables] + sorted(n for n in tables if n not in WAREHOUSE_TABLES)
    for name in names:
        part = tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
