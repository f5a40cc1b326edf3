"""Money arithmetic of one order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount_columns() -> dict[str, Column]:
    """Gross, discount, tax and net amount of a line, unrounded.

    Tax is charged on the amount before discount, and the line's own price is
    used. Any NULL operand makes the dependent amounts NULL.
    """
    total = F.col("quantity") * F.col("unit_price")
    discount = total * F.col("discount_pct")
    tax = total * F.col("tax_pct")
    return {
        "total_amount": total,
        "discount_amount": discount,
        "tax_amount": tax,
        "net_amount": total - discount + tax,
    }
