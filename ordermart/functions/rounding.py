"""Two rounding rules used by the KPI tables.

- ``round_half_up``: half away from zero on the shortest decimal text of the
  double (1.005 gives 1.01). This is Spark's ``round``.
- ``round_half_even_exact``: half to even on the exact binary value of the
  double, as Python's ``round`` does (3.125 gives 3.12, 2.675 gives 2.67).
  ``format_number`` formats through ``java.text.DecimalFormat``, which rounds
  the exact binary value half-even; the text is parsed back to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    return F.round(col, places)


def round_half_even_exact(col: Column, places: int = 2) -> Column:
    text = F.regexp_replace(F.format_number(col, places), ",", "")
    return F.when(col.isNotNull(), text.try_cast("double"))
