"""Survivorship: merging the versions of a record into one row per key.

Each attribute is chosen on its own: the non-null value of the line with the smallest
(file_name, line_no) among the key's lines. ``min_by`` with an order that is null for null
values does this in one hash-partitioned aggregate with map-side partial aggregation, so a
key with many versions never gathers its rows in one place. Exact copies of a line give the
same answer, so merging needs no separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("file_name", "line_no")


def line_order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def source_col(attribute: str) -> str:
    """Column holding the (file_name, line_no) that supplied ``attribute``."""
    return f"{attribute}__source"


def first_non_null(value: Column, order: Column) -> Column:
    """The value of the earliest row, by ``order``, whose value is not null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def merge_versions(lines: DataFrame, key: str, attributes: tuple[str, ...],
                   drop_null_key: bool) -> DataFrame:
    """One row per key; null keys are dropped or form one group of their own."""
    src = lines.filter(F.col(key).isNotNull()) if drop_null_key else lines
    order = line_order()
    aggs = [first_non_null(F.col(a), order).alias(a) for a in attributes]
    return src.groupBy(key).agg(*aggs).select(key, *attributes)


def with_sources(lines: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """Lines in the tracked form used for upserts: every attribute with the line it came from."""
    order = line_order()
    cols = [F.col(key)]
    for a in attributes:
        cols += [F.col(a), F.when(F.col(a).isNotNull(), order).alias(source_col(a))]
    return lines.select(*cols)


def merge_tracked(rows: DataFrame, key: str, attributes: tuple[str, ...],
                  drop_null_key: bool) -> DataFrame:
    """Merge rows in tracked form, keeping each chosen value's source for later upserts.

    Stored merged rows and new lines can be mixed freely: the result equals merging all the
    original lines at once, and merging the same lines twice changes nothing.
    """
    src = rows.filter(F.col(key).isNotNull()) if drop_null_key else rows
    aggs = []
    for a in attributes:
        s = F.col(source_col(a))
        aggs += [F.min_by(F.col(a), s).alias(a), F.min(s).alias(source_col(a))]
    cols = [key]
    for a in attributes:
        cols += [a, source_col(a)]
    return src.groupBy(key).agg(*aggs).select(*cols)


def drop_sources(tracked: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    return tracked.select(key, *attributes)


def first_row_per_key(lines: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """The whole earliest line per non-null key, as one consistent snapshot."""
    snapshot = F.struct(*[F.col(c) for c in columns], *[F.col(c) for c in ORDER_COLUMNS])
    return (lines.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(snapshot, line_order()).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != key],
                    *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS]))
