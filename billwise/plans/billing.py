"""The billing plan: from raw feed tables to standardized lines, merged tables and the model.

``BillingSources`` reads the feed tables under one folder and builds every intermediate
DataFrame lazily, once. The only eager steps are the per-file role decisions, which must be
known before lines can be standardized; they are small tables written to the checkpoint
folder. Everything else is one lazy plan that Catalyst optimizes end to end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billwise.operators import merge as merge_ops
from billwise.operators.model import invoice_model, unmatched_invoices
from billwise.operators.profile import profile_wide
from billwise.operators.roles import (
    CLIENT_ROLES,
    INVOICE_ROLES,
    RoleScheme,
    assign_roles,
    needed_tests,
    roles_long,
)
from billwise.operators.standardize import (
    CLIENT_COLUMNS,
    CLIENT_SCHEMA,
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    judge_client_lines,
    judge_invoice_lines,
    union_all,
)
from billwise.session import prepare, reliable_checkpoint
from billwise.sources.feeds import CLIENT_FEEDS, INVOICE_FEEDS, Feed, read_feeds, distinct_lines

STANDARD_CLIENT_COLUMNS = ("file_name", "line_no") + CLIENT_COLUMNS
STANDARD_INVOICE_COLUMNS = ("file_name", "line_no") + INVOICE_COLUMNS


# Profiles of stored tables, by session: a table is profiled again only once it has changed.
_known_profiles: dict[tuple, DataFrame] = {}


class FamilyPlan:
    """Role decisions and judged lines of one family (clients or invoices)."""

    def __init__(self, feeds: list[Feed], scheme: RoleScheme,
                 materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint):
        self.feeds = feeds
        self.scheme = scheme
        self.materialize = materialize
        self._profiles: dict[str, DataFrame] = {}
        self._roles: dict[str, DataFrame] = {}

    def profile(self, feed: Feed) -> DataFrame:
        """Wide per-file profile, materialized once in the checkpoint folder."""
        if feed.name not in self._profiles:
            needed = needed_tests(feed.columns, self.scheme)
            key = (feed.lines.sparkSession.sparkContext.applicationId, feed.version, needed)
            found = _known_profiles.get(key) if feed.version else None
            if found is None:
                found = self.materialize(profile_wide(feed, needed))
                if feed.version:
                    _known_profiles[key] = found
            self._profiles[feed.name] = found
        return self._profiles[feed.name]

    def roles(self, feed: Feed) -> DataFrame:
        """Wide per-file role table, derived from the materialized profile."""
        if feed.name not in self._roles:
            self._roles[feed.name] = assign_roles(self.profile(feed), feed.columns, self.scheme)
        return self._roles[feed.name]

    def roles_long(self) -> DataFrame:
        return union_all([
            roles_long(self.profile(f), self.roles(f), f.columns, self.scheme)
            for f in self.feeds
        ])

    def judged(self) -> DataFrame:
        """Every feed row (copies included) in canonical form with its drop reasons."""
        judge = judge_client_lines if self.scheme is CLIENT_ROLES else judge_invoice_lines
        small = self.materialize is not reliable_checkpoint
        return union_all([judge(f, self.roles(f), small) for f in self.feeds])

    def judged_lines(self) -> DataFrame:
        """As ``judged`` but one row per (file_name, line_no)."""
        return distinct_lines(self.judged())

    def kept(self, columns: tuple[str, ...], distinct: bool) -> DataFrame:
        """The standardized lines; none without feeds. Copies are equal, so only kept lines are
        de-duplicated."""
        if not self.feeds:
            schema = CLIENT_SCHEMA if self.scheme is CLIENT_ROLES else INVOICE_SCHEMA
            return SparkSession.active().createDataFrame(
                [], f"file_name string, line_no bigint, {schema}").select(*columns)
        lines = self.judged().filter("kept").select(*columns)
        return distinct_lines(lines) if distinct else lines


def standardized_lines(feeds: list[Feed], scheme: RoleScheme, distinct: bool = True,
                       materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint
                       ) -> DataFrame:
    """Kept, canonical lines of the given feeds, with roles judged per file of those feeds."""
    columns = STANDARD_CLIENT_COLUMNS if scheme is CLIENT_ROLES else STANDARD_INVOICE_COLUMNS
    return FamilyPlan(feeds, scheme, materialize).kept(columns, distinct)


def merge_clients(lines: DataFrame) -> DataFrame:
    """One row per client id of standardized client lines."""
    return merge_ops.merge_versions(lines, "client_id", CLIENT_COLUMNS[1:], drop_null_key=True)


def merge_invoices(lines: DataFrame) -> DataFrame:
    """One row per invoice id of standardized invoice lines; lines without an id form one row."""
    return merge_ops.merge_versions(lines, "invoice_id", INVOICE_COLUMNS[1:], drop_null_key=False)


class BillingSources:
    """All billing tables derived from the feed tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    @cached_property
    def clients(self) -> FamilyPlan:
        return FamilyPlan(read_feeds(self.spark, self.root, CLIENT_FEEDS), CLIENT_ROLES)

    @cached_property
    def invoices(self) -> FamilyPlan:
        return FamilyPlan(read_feeds(self.spark, self.root, INVOICE_FEEDS), INVOICE_ROLES)

    # Standardized lines -------------------------------------------------------------------

    def standardized_clients(self, distinct: bool = True) -> DataFrame:
        return self.clients.kept(STANDARD_CLIENT_COLUMNS, distinct)

    def standardized_invoices(self, distinct: bool = True) -> DataFrame:
        return self.invoices.kept(STANDARD_INVOICE_COLUMNS, distinct)

    # Merged tables ------------------------------------------------------------------------

    # Copies of a line carry equal values, so merging skips the de-duplication shuffle.

    @cached_property
    def merged_clients(self) -> DataFrame:
        return merge_clients(self.standardized_clients(distinct=False))

    @cached_property
    def merged_invoices(self) -> DataFrame:
        return merge_invoices(self.standardized_invoices(distinct=False))

    @cached_property
    def model(self) -> DataFrame:
        return invoice_model(self.merged_invoices, self.merged_clients)

    def unmatched_invoices(self) -> DataFrame:
        return unmatched_invoices(self.merged_invoices, self.merged_clients)

    def first_row_per_client(self) -> DataFrame:
        return merge_ops.first_row_per_key(self.standardized_clients(distinct=False),
                                           "client_id", CLIENT_COLUMNS)
