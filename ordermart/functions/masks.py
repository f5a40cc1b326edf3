"""Display masks for personal data.

These are display masks, not anonymisation: short values stay fully visible
behind the stars, and the card mask hashes nothing. NULL stays NULL in all of
them, and malformed values never raise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STARS = "****"
REDACTED = "[REDACTED]"


def mask_email(col: Column) -> Column:
    """Two leading characters of the local part, ``****@``, then the domain.

    The domain is the text between the first ``@`` and the next one (or the
    end); text from a second ``@`` on is dropped. A value without ``@`` gives
    NULL. Characters are Unicode characters; case and spaces are kept.
    """
    local = F.substring_index(col, "@", 1)
    domain = F.substring_index(F.substring_index(col, "@", 2), "@", -1)
    return F.when(
        F.locate("@", col) > 0,
        F.concat(F.substring(local, 1, 2), F.lit(STARS + "@"), domain),
    )


def _stars_and_last_four(col: Column) -> Column:
    return F.when(col.isNotNull(), F.concat(F.lit(STARS), F.right(col, F.lit(4))))


def mask_phone(col: Column) -> Column:
    """``****`` and the last four characters, digits or not."""
    return _stars_and_last_four(col)


def mask_card(col: Column) -> Column:
    """``****`` and the last four characters of a card number; nothing is hashed."""
    return _stars_and_last_four(col)


def mask_redact(col: Column) -> Column:
    """``[REDACTED]`` for every non-NULL value, empty text included."""
    return F.when(col.isNotNull(), F.lit(REDACTED))


# Strategy names used in masking policies.
MASK_STRATEGIES: dict[str, Callable[[Column], Column]] = {
    "partial_email": mask_email,
    "partial_phone": mask_phone,
    "redact": mask_redact,
    "hash_partial": mask_card,
}
