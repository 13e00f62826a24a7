"""Standardizing feed lines: conform every feed file to its family's canonical schema.

Roles are judged per file first (one profiling job per feed table, materialized in the
checkpoint folder). Lines then meet their file's role row in a broadcast join and every
canonical field is one CASE expression over the feed's columns, so all files of a feed table
are standardized in one scan whatever their layouts. Each line also carries the reasons it
would be dropped, which feed the quarantine tables and the file-quality report.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_clean_amount
from billwise.functions.dates import parse_clean_date
from billwise.functions.text import clean_text, matches
from billwise.functions.values import (
    CLIENT_ID_PATTERN,
    INVOICE_ID_PATTERN,
    NAME_PATTERN,
    shipment_value,
    status_value,
    title_name,
)
from billwise.operators.roles import (
    CLIENT_ROLES,
    INVOICE_ROLES,
    RoleScheme,
    holder_col,
    passed_col,
    possible_holders,
)
from billwise.session import broadcast_if_small
from billwise.sources.feeds import Feed

CLIENT_COLUMNS = ("client_id", "client_name", "status", "start_date", "tier")
INVOICE_COLUMNS = ("invoice_id", "client_id", "start_date", "subtotal", "tax", "total",
                   "shipment_type")

CLIENT_SCHEMA = ("client_id string, client_name string, status string, start_date date, "
                 "tier string")
INVOICE_SCHEMA = ("invoice_id string, client_id string, start_date date, "
                  "subtotal decimal(18,2), tax decimal(18,2), total decimal(18,2), "
                  "shipment_type string")


def _raw(role: str, columns: tuple[str, ...], scheme: RoleScheme) -> Column:
    """The text of the file's column for a role; a header that names the role settles it."""
    if role in columns:
        return F.col(role)
    holder = F.col(holder_col(role))
    expr = None
    for c in possible_holders(role, columns, scheme):
        expr = F.when(holder == c, F.col(c)) if expr is None else expr.when(holder == c, F.col(c))
    return F.lit(None).cast("string") if expr is None else expr


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


@lru_cache(maxsize=64)
def _role_value_columns(scheme: RoleScheme, cols: tuple[str, ...]) -> tuple[Column, ...]:
    """Per role: the raw text of the file's column for it, that text cleaned, and the file's
    role flags. Built once per layout and reused: the expressions only name columns."""
    out: list[Column] = []
    for r in scheme.roles:
        raw = _raw(r, cols, scheme)
        out += [raw.alias(f"raw__{r}"), clean_text(raw).alias(f"val__{r}"),
                F.col(holder_col(r)).isNotNull().alias(f"has__{r}"),
                F.lit(r in cols).alias(f"header__{r}"),
                _flag(passed_col(r)).alias(f"passed__{r}")]
    return tuple(out)


def _role_values(feed: Feed, roles: DataFrame, scheme: RoleScheme,
                 extra: tuple[str, ...] = (), small_roles: bool = False) -> DataFrame:
    """Lines joined to their file's roles, with ``raw__``, ``val__`` and flag columns per role.
    Cleaning happens once here. ``small_roles`` marks a role table already known to be small
    (it is then broadcast without counting it)."""
    side = F.broadcast(roles) if small_roles else broadcast_if_small(roles)
    lines = feed.lines.join(side, "file_name")
    head = [F.lit(feed.name).alias("feed"), F.col("file_name"), F.col("line_no"),
            *[F.col(e) for e in extra]]
    return lines.select(*head, *_role_value_columns(scheme, tuple(feed.columns)))


def _bad_key(role: str, pattern: str) -> Column:
    """The file's key column was found by its values and this line's value fails the pattern."""
    return (F.col(f"has__{role}") & ~F.col(f"header__{role}")
            & ~matches(F.col(f"val__{role}"), pattern))


def _unchecked_key(role: str, pattern: str) -> Column:
    """The file's header names the key column, so this line is kept though its value is invalid."""
    return F.col(f"header__{role}") & ~matches(F.col(f"val__{role}"), pattern)


def _bad_name() -> Column:
    return F.col("passed__client_name") & ~matches(F.col("val__client_name"), NAME_PATTERN)


@lru_cache(maxsize=1)
def client_outputs() -> tuple[Column, ...]:
    name = F.col("val__client_name")
    status = F.col("val__status")
    bad_id = _bad_key("client_id", CLIENT_ID_PATTERN)
    return (
        F.col("feed"), F.col("file_name"), F.col("line_no"),
        F.col("val__client_id").alias("client_id"),
        F.when(F.col("passed__client_name"), title_name(name)).otherwise(name)
        .alias("client_name"),
        F.when(F.col("passed__status"), status_value(status)).otherwise(status).alias("status"),
        parse_clean_date(F.col("val__start_date")).alias("start_date"),
        F.col("raw__tier").alias("tier"),
        F.lit(False).alias("bad_invoice_id"),
        bad_id.alias("bad_client_id"),
        _bad_name().alias("bad_name"),
        F.lit(False).alias("unchecked_invoice_id"),
        _unchecked_key("client_id", CLIENT_ID_PATTERN).alias("unchecked_client_id"),
        F.lit(None).cast("string").alias("raw_invoice_id"),
        F.col("raw__client_id").alias("raw_client_id"),
        F.col("raw__client_name").alias("raw_name"),
        (~bad_id & ~_bad_name()).alias("kept"),
    )


@lru_cache(maxsize=2)
def invoice_outputs(has_landed: bool) -> tuple[Column, ...]:
    landed = F.col("landed_at") if has_landed else F.lit(None).cast("timestamp")
    ship = F.col("val__shipment_type")
    bad_inv = _bad_key("invoice_id", INVOICE_ID_PATTERN)
    bad_client = _bad_key("client_id", CLIENT_ID_PATTERN)
    return (
        F.col("feed"), F.col("file_name"), F.col("line_no"),
        landed.alias("landed_at"),
        F.col("val__invoice_id").alias("invoice_id"),
        F.col("val__client_id").alias("client_id"),
        parse_clean_date(F.col("val__start_date")).alias("start_date"),
        parse_clean_amount(F.col("val__subtotal")).alias("subtotal"),
        parse_clean_amount(F.col("val__tax")).alias("tax"),
        parse_clean_amount(F.col("val__total")).alias("total"),
        F.when(F.col("passed__shipment_type"), shipment_value(ship)).otherwise(ship)
        .alias("shipment_type"),
        bad_inv.alias("bad_invoice_id"),
        bad_client.alias("bad_client_id"),
        _bad_name().alias("bad_name"),
        _unchecked_key("invoice_id", INVOICE_ID_PATTERN).alias("unchecked_invoice_id"),
        _unchecked_key("client_id", CLIENT_ID_PATTERN).alias("unchecked_client_id"),
        F.col("raw__invoice_id").alias("raw_invoice_id"),
        F.col("raw__client_id").alias("raw_client_id"),
        F.col("raw__client_name").alias("raw_name"),
        (~bad_inv & ~bad_client & ~_bad_name()).alias("kept"),
    )


def judge_client_lines(feed: Feed, roles: DataFrame, small_roles: bool = False) -> DataFrame:
    """Every line of a client feed in canonical form, with its drop reasons and ``kept``."""
    v = _role_values(feed, roles, CLIENT_ROLES, small_roles=small_roles)
    return v.select(*client_outputs())


def judge_invoice_lines(feed: Feed, roles: DataFrame, small_roles: bool = False) -> DataFrame:
    """Every line of an invoice feed in canonical form, with its drop reasons and ``kept``."""
    extra = ("landed_at",) if "landed_at" in feed.lines.columns else ()
    v = _role_values(feed, roles, INVOICE_ROLES, extra, small_roles)
    return v.select(*invoice_outputs(bool(extra)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
