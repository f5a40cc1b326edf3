"""Date parsing for dirty text dates and time-zone-free calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MICROS_PER_DAY = 86_400_000_000


def leading_date(text: Column | str) -> Column:
    """The valid ``yyyy-MM-dd`` date at the start of the text, else NULL.

    A following ``T`` and time of day are ignored. Other text (``N/A``,
    ``31/12/2024``, ``TBD``, an impossible day such as ``2024-02-30``) and NULL
    give NULL, with ANSI mode on or off.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(_LEADING_YMD), col.substr(1, 10).try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))
