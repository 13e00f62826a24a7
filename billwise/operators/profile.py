"""Column profiling: the share of each feed file's lines whose value passes each role test.

The shares are the evidence behind role inference. The whole profile of a feed table is one
distributed job: every line's test results are packed into one small integer per column,
lines loaded twice are collapsed on (file_name, line_no) over that narrow projection, and a
single aggregate per file sums the bits. Only one row per file leaves the job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.dates import parse_clean_date
from billwise.functions.text import clean_text, matches
from billwise.functions.values import (
    CLIENT_ID_PATTERN,
    INVOICE_ID_PATTERN,
    NAME_PATTERN,
    SHIPMENT_TYPES,
    STATUS_WORDS,
)
from billwise.session import broadcast_if_small, reliable_checkpoint
from billwise.sources.feeds import Feed


def _known(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# Role tests over cleaned text (trimmed, null tokens as null), in a fixed order: the bit
# position of each test in the packed flags. Cheap comparisons rule out most texts before a pattern
# is tried.
TESTS: dict[str, Callable[[Column], Column]] = {
    "client_id": lambda v: _known(F.octet_length(v) == 6) & matches(v, CLIENT_ID_PATTERN),
    "invoice_id": lambda v: _known(v.startswith("INV-")) & matches(v, INVOICE_ID_PATTERN),
    "name": lambda v: _known(v.contains(" ")) & matches(v, NAME_PATTERN),
    "status": lambda v: _known(F.lower(v).isin(*STATUS_WORDS)),
    "date": lambda v: parse_clean_date(v).isNotNull(),
    "shipment": lambda v: _known(v.isin(*SHIPMENT_TYPES)),
    "usd": lambda v: _known(F.lower(v) == "usd"),
    "usd_exact": lambda v: _known(v == "USD"),
}
TEST_NAMES = tuple(TESTS)

# Feed files with fewer lines than this are always profiled exactly.
EXACT_BELOW_LINES = 10_000
# Lines sampled per large file: the standard error of a share is then at most 0.0023.
SAMPLE_LINES = 50_000


def share_col(column: str, test: str) -> str:
    """Name of the wide-profile column holding the share of ``column`` passing ``test``."""
    return f"share__{column}__{test}"


def text_flags(text: Column, tests: tuple[str, ...] = TEST_NAMES) -> Column:
    """Test results of one cleaned text as bits of one integer (bit i = TEST_NAMES[i])."""
    packed = F.lit(0)
    for i, name in enumerate(TEST_NAMES):
        if name in tests:
            packed = packed + F.when(TESTS[name](text), F.lit(1 << i)).otherwise(F.lit(0))
    return packed


Needed = tuple[tuple[str, tuple[str, ...]], ...]


def all_tests(columns: list[str]) -> Needed:
    return tuple((c, TEST_NAMES) for c in columns)


@lru_cache(maxsize=64)
def _profile_columns(needed: Needed) -> tuple[tuple[Column, ...], ...]:
    """The cleaned texts and flags of every column, the per-file sums and the shares for one layout,
    built once.

    Tests name their text many times, so it is cleaned in a step before them. Flags are plain integers, so that Spark collapses copies of a line by hashing instead of
    sorting all lines."""
    texts = tuple(clean_text(c).alias(f"_text_{ci}") for ci, (c, tests) in enumerate(needed) if tests)
    flags = tuple(text_flags(F.col(f"_text_{ci}"), tests).alias(f"_flags_{ci}")
                  for ci, (c, tests) in enumerate(needed) if tests)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for ci, (c, tests) in enumerate(needed):
        for ti, t in enumerate(TEST_NAMES):
            if t in tests:
                aggs.append(F.count_if(F.col(f"_flags_{ci}").bitwiseAND(1 << ti) != 0)
                            .alias(f"passing__{c}__{t}"))
    shares = [
        (F.col(f"passing__{c}__{t}").cast("double") / F.col("lines").cast("double"))
        .alias(share_col(c, t))
        for c, tests in needed for t in TEST_NAMES if t in tests
    ]
    return texts, flags, tuple(aggs), tuple(shares)


def _shares(lines: DataFrame, columns: list[str], needed: Needed | None = None) -> DataFrame:
    texts, flags, aggs, shares = _profile_columns(needed or all_tests(columns))
    once = (lines.select("file_name", "line_no", *texts).select("file_name", "line_no", *flags)
            .dropDuplicates(["file_name", "line_no"]))
    per_file = once.groupBy("file_name").agg(*aggs)
    return per_file.select("file_name", "lines", *shares)


def profile_wide(feed: Feed, needed: Needed | None = None) -> DataFrame:
    """One row per feed file: ``lines`` and a ``share__<column>__<test>`` for every column and
    test, or only for the (column, tests) pairs in ``needed``."""
    return _shares(feed.lines, feed.columns, needed)


def sampled_profile_wide(feed: Feed, sample_lines: int = SAMPLE_LINES,
                         exact_below: int = EXACT_BELOW_LINES, seed: int = 17) -> DataFrame:
    """Like ``profile_wide`` but large files are judged on a uniform sample of lines.

    Lines are drawn by a hash of (file_name, line_no), so a retried task draws the same lines
    and both copies of a line loaded twice are drawn together. Files under ``exact_below``
    lines are profiled in full.
    """
    sizes = feed.lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    fraction = F.when(F.col("_rows") < exact_below, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.lit(float(sample_lines)) / F.col("_rows")))
    sizes = broadcast_if_small(
        reliable_checkpoint(sizes.select("file_name", fraction.alias("_fraction"))))
    unit = (F.pmod(F.xxhash64("file_name", "line_no", F.lit(seed)), F.lit(1 << 30))
            .cast("double") / float(1 << 30))
    picked = (feed.lines.join(sizes, "file_name")
              .filter(unit < F.col("_fraction")).drop("_fraction"))
    return _shares(picked, feed.columns)


def profile_long(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of (file_name, column_name, test, share) from a wide profile."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"),
                 F.col(share_col(c, t)).alias("share"))
        for c in columns for t in TEST_NAMES
    ]
    return (wide.select("file_name", F.explode(F.array(*entries)).alias("e"))
            .select("file_name", "e.column_name", "e.test", "e.share"))


def column_profile(feeds: list[Feed], sampled: bool = False) -> DataFrame:
    """The long profile of every file and data column of the given feeds."""
    out = None
    for feed in feeds:
        wide = sampled_profile_wide(feed) if sampled else profile_wide(feed)
        part = profile_long(wide, feed.columns)
        out = part if out is None else out.unionByName(part)
    return out
