"""Text normalising shared by every column test and cleaner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that exports use for a missing value; compared exactly, case included.
NULL_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Whitespace removed around values: ASCII spaces, tabs and line breaks, the separator
# controls, and the Unicode space characters (no-break, en/em and other typographic spaces).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _printable_start(text: Column) -> Column:
    """The text starts with an ASCII character that is neither whitespace nor a control."""
    return (text >= "!") & (text < "\x7f")


def trim_text(c: Column | str) -> Column:
    """The value as text with all surrounding whitespace removed (plain ``F.trim`` strips
    only the ASCII space). Looking for so many characters is slow, so texts that plainly have none
    at either end skip it."""
    text = col_of(c).cast("string")
    bare = _printable_start(text) & _printable_start(F.substring(text, -1, 1))
    return F.when(bare, text).otherwise(F.trim(text, F.lit(WHITESPACE)))


def null_if_token(c: Column | str) -> Column:
    """Null for an empty cell or an exact null token; any other text unchanged."""
    c = col_of(c)
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with empty values and null tokens turned into null."""
    return null_if_token(trim_text(c))


def matches(c: Column, pattern: str) -> Column:
    """Null-safe anchored regex test: a null value is a miss, never null."""
    return F.coalesce(c.rlike(pattern), F.lit(False))
