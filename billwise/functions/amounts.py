"""Money parsing: plain signed decimals to ``decimal(18,2)``, rounded half away from zero.

Spark's cast reads a fraction of any length exactly and rounds it once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.text import clean_text

AMOUNT_TYPE = "decimal(18,2)"
# Optional sign, as many digits as decimal(18,2) holds, optionally a point and more digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,16}(?:\.[0-9]+)?$"


def parse_clean_amount(v: Column) -> Column:
    """Parse an already trimmed, null-token-free text."""
    return F.when(v.rlike(AMOUNT_PATTERN), v.try_cast(AMOUNT_TYPE))


def parse_amount(c: Column | str) -> Column:
    return parse_clean_amount(clean_text(c))
