"""Mixed-format date parsing.

Exports write dates in many layouts within one column. ``parse_mixed_date`` first recognises
the layout with an anchored regular expression (so a bare ``1234`` is never read as a year)
and then parses with that layout's strict pattern, which turns impossible dates such as
``02/30/2021`` into null. Two-digit years pivot at 69, and ISO values with a UTC offset are
moved to UTC before the date is taken; otherwise the time of day is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.text import clean_text

# English month abbreviations, matched in any case.
_MON = "(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"

# The layouts, in the order they are tried, each with the strict pattern that parses it.
# Slashes are month first, dashes day first. Year 0000 does not exist and never matches.
ISO = (r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}"
       r"(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?$")
ISO_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})$"
_NO_SECONDS = r"([ T]\d{1,2}:\d{1,2})(Z|[+-]\d{2}:\d{2})$"
LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
    (r"^(?!0000)\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy/M/d H:m:s"),
    (r"^(?!0000)\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"(?i)^\d{1,2}-" + _MON + r"-(?!0000)\d{4}$", "d-MMM-yyyy"),
    (r"(?i)^\d{1,2}-" + _MON + r"-\d{2}$", "d-MMM-yy"),
    (r"(?i)^" + _MON + r" \d{1,2}, (?!0000)\d{4}$", "MMM d, yyyy"),
    (r"^\d{1,2}-\d{1,2}-(?!0000)\d{4}$", "d-M-yyyy"),
)

# Every layout starts with up to four digits and a separator, or a month name and a day.
DATE_GATE = r"^(?:\d{1,4}[-/]|[A-Za-z]{3} \d)"

# Two-digit years from this value up are 19xx, below it 20xx.
TWO_DIGIT_PIVOT = 69


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _iso_date(v: Column) -> Column:
    # A cast reads an offset only after seconds.
    with_offset = utc_date(F.regexp_replace(v, _NO_SECONDS, "$1:00$2").try_cast("timestamp"))
    local = v.try_cast("timestamp_ntz").cast("date")
    return F.when(v.rlike(ISO_OFFSET), with_offset).otherwise(local)


def _pivot_two_digit_year(d: Column) -> Column:
    """Strict ``yy`` parsing gives 2000-2099; years from 2069 on are moved back a century."""
    return F.when(F.year(d) >= 2000 + TWO_DIGIT_PIVOT, F.add_months(d, -1200)).otherwise(d)


def _layout_date(v: Column, pattern: str) -> Column:
    if "H" in pattern:
        parsed = F.try_to_timestamp(v, F.lit(pattern)).cast("date")
    else:
        parsed = F.try_to_date(v, pattern)
    if pattern.count("y") == 2:
        parsed = _pivot_two_digit_year(parsed)
    return parsed


def parse_clean_date(v: Column) -> Column:
    """Parse an already trimmed, null-token-free text; one cheap regex rules out most
    non-dates before the layouts are tried."""
    expr = F.when(v.rlike(ISO), _iso_date(v))
    for shape, pattern in LAYOUTS:
        expr = expr.when(v.rlike(shape), _layout_date(v, pattern))
    return F.when(v.rlike(DATE_GATE), expr)


def parse_mixed_date(c: Column | str, more_patterns: Sequence[str] = ()) -> Column:
    """Parse a date text in any supported layout to ``DateType``; null otherwise.

    ``more_patterns`` are further Spark datetime patterns, such as ``MMMM d, yyyy`` or
    ``d.M.yyyy``. They are tried in their order on texts that no supported layout can read, so
    that they never change the date of a text that is read without them.
    """
    text = clean_text(c)
    return F.coalesce(parse_clean_date(text), *[_layout_date(text, p) for p in more_patterns])


def is_date(c: Column | str) -> Column:
    return parse_mixed_date(c).isNotNull()


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d if isinstance(d, Column) else F.col(d), "yyyy-MM")
