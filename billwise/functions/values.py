"""Identifier, name, status, shipment and discount expressions.

Each function takes a raw text column and returns a column expression evaluated inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.text import clean_text, col_of, matches, trim_text

# Client ids: one capital letter and five digits, e.g. A00216.
CLIENT_ID_PATTERN = r"^[A-Z][0-9]{5}$"
# Invoice ids: INV- and seven capital letters or digits, e.g. INV-00RQDTO.
INVOICE_ID_PATTERN = r"^INV-[A-Z0-9]{7}$"
# A client name: exactly two words of ASCII letters, apostrophes or hyphens, one space apart.
NAME_PATTERN = r"^[A-Za-z'-]+ [A-Za-z'-]+$"

# Status words (compared lower-cased) and the status they stand for.
ACTIVE_WORDS = ("active", "y")
INACTIVE_WORDS = ("inactive", "n")
STATUS_WORDS = ACTIVE_WORDS + INACTIVE_WORDS

# The four known shipment types, compared case-sensitively.
SHIPMENT_TYPES = ("2DAY", "GROUND", "FREIGHT", "EXPRESS")

# Shipment discount policy: price multiplier per shipment type; any other type pays 1.
DEFAULT_RATES = {"GROUND": "0.80", "FREIGHT": "0.70", "2DAY": "0.50"}
# Reclassification rule: shipments of the first type are billed as the second.
DEFAULT_RECODE = ("EXPRESS", "GROUND")

RATE_TYPE = "decimal(3,2)"


def is_client_id(c: Column | str) -> Column:
    return matches(clean_text(c), CLIENT_ID_PATTERN)


def is_invoice_id(c: Column | str) -> Column:
    return matches(clean_text(c), INVOICE_ID_PATTERN)


def is_valid_name(c: Column | str) -> Column:
    return matches(clean_text(c), NAME_PATTERN)


def title_name(c: Column | str) -> Column:
    """Lower-case, capitalise each letter at the start or after a non-letter, then keep only
    ASCII letters and spaces: ``o'neil smith-jones`` becomes ``ONeil SmithJones``."""
    lowered = F.lower(trim_text(c))
    pieces = F.split(lowered, "(?<=[^a-z])")
    titled = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.regexp_replace(titled, "[^A-Za-z ]", "")


def clean_name(c: Column | str) -> Column:
    """The title-cased name for a valid two-word name, else null."""
    return F.when(is_valid_name(c), title_name(c))


def is_status(c: Column | str) -> Column:
    return F.coalesce(F.lower(clean_text(c)).isin(*STATUS_WORDS), F.lit(False))


def status_value(c: Column | str) -> Column:
    """ACTIVE for active/y, INACTIVE for inactive/n (any case, trimmed), else null."""
    v = F.lower(clean_text(c))
    return (F.when(v.isin(*ACTIVE_WORDS), F.lit("ACTIVE"))
            .when(v.isin(*INACTIVE_WORDS), F.lit("INACTIVE")))


def is_shipment(c: Column | str) -> Column:
    return F.coalesce(clean_text(c).isin(*SHIPMENT_TYPES), F.lit(False))


def shipment_value(c: Column | str) -> Column:
    """The trimmed value when it is exactly one of the four shipment types, else null."""
    v = trim_text(c)
    return F.when(v.isin(*SHIPMENT_TYPES), v)


def is_usd(c: Column | str) -> Column:
    return F.coalesce(F.lower(clean_text(c)) == "usd", F.lit(False))


def is_usd_exact(c: Column | str) -> Column:
    return F.coalesce(clean_text(c) == "USD", F.lit(False))


def discount_rate(shipment: Column | str, rates: dict[str, str] | None = None) -> Column:
    """The price multiplier of a shipment type as ``decimal(3,2)``; 1 for others and null."""
    rates = DEFAULT_RATES if rates is None else rates
    shipment = col_of(shipment)
    expr = None
    for kind, rate in rates.items():
        lit = F.lit(Decimal(str(rate))).cast(RATE_TYPE)
        expr = F.when(shipment == kind, lit) if expr is None else expr.when(shipment == kind, lit)
    one = F.lit(Decimal("1.00")).cast(RATE_TYPE)
    return one if expr is None else expr.otherwise(one)


def recode(c: Column | str, old: str = DEFAULT_RECODE[0], new: str = DEFAULT_RECODE[1]) -> Column:
    """``old`` becomes ``new``; every other value, null included, is unchanged."""
    c = col_of(c)
    return F.when(c == old, F.lit(new)).otherwise(c)
