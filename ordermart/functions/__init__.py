"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date, utc_day
from ordermart.functions.masks import (
    MASK_STRATEGIES,
    mask_card,
    mask_email,
    mask_phone,
    mask_redact,
)
from ordermart.functions.rounding import round_half_even_exact, round_half_up

__all__ = [
    "MASK_STRATEGIES",
    "leading_date",
    "line_amount_columns",
    "mask_card",
    "mask_email",
    "mask_phone",
    "mask_redact",
    "round_half_even_exact",
    "round_half_up",
    "utc_day",
]
