"""A stored catalogue of column roles: which column of every export and landing file holds what.

Each run compares the files' lines with those of the run before and judges only new and changed
files. The catalogue always equals judging all present files afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators.records import SCHEMES, record_roles
from billwise.operators.roles import CLIENT_ROLES, INVOICE_ROLES, RoleScheme
from billwise.operators.standardize import union_all
from billwise.plans.billing import FamilyPlan
from billwise.plans.tables import TableStore
from billwise.session import broadcast_if_small, prepare, reliable_checkpoint, scratch_path
from billwise.sources import landing
from billwise.sources.feeds import (CLIENT_FEEDS, INVOICE_FEEDS, LANDING_FILES, LANDING_LINES, Feed,
                                    distinct_lines, read_feeds, read_table)


def _fingerprints(lines: DataFrame, family: str | None = None) -> DataFrame:
    """One row per file, equal as long as its lines are. Copies and the order of lines don't
    matter; the columns' names do, and the family whose rules judge the file."""
    columns = [c for c in lines.columns if c not in ("file_name", "line_no", "family")]
    # A null counts as a value of its own; a hash alone would skip it.
    cells = [x for c in columns for x in (F.lit(c), F.col(c).isNull(), F.col(c))]
    family = F.lit(family) if family else F.col("family")
    marked = distinct_lines(lines.select("file_name", "line_no", F.xxhash64(
        family, "line_no", *cells).alias("a"), F.xxhash64(F.lit(1), "line_no", *cells).alias("b")))
    return marked.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                           F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))


def _landing_roles(records: DataFrame, scheme: RoleScheme) -> DataFrame:
    """One row per file and column, as for the exports. Of columns headed alike, the first."""
    held = record_roles(records, scheme)
    roles = F.array(*[F.struct(
        F.lit(r).alias("role"), F.col(f"role__{r}.pos").alias("pos"),
        F.col(f"role__{r}.by_header").alias("by_header"),
        (F.col(f"role__{r}.passed") if scheme.rule(r) else F.lit(None).cast("boolean"))
        .alias("passed")) for r in scheme.roles]).alias("roles")
    columns = (records.groupBy("file_name").agg(F.first("column_names").alias("names"))
               .select("file_name", F.posexplode("names").alias("pos", "column_name"))
               .groupBy("file_name", "column_name").agg(F.min("pos").alias("pos")))
    role = F.get(F.filter("roles", lambda r: r["pos"] == F.col("pos")), F.lit(0))
    return (columns.join(held.select("file_name", roles), "file_name")
            .withColumn("found", role)
            .select("file_name", "column_name", "found.role",
                    F.coalesce("found.by_header", F.lit(False)).alias("by_header"),
                    "found.passed"))


class RoleCatalogue:
    """The catalogue stored under ``folder``. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.store = TableStore(spark, folder)

    def roles(self) -> DataFrame | None:
        """file_name, column_name, role, by_header and passed; None before the first run."""
        return self.store.read("roles")

    def refresh(self, clients: list[Feed], invoices: list[Feed], records: DataFrame) -> int:
        """Bring the catalogue up to date with the exports and the landing folder's records;
        returns how many files had to be judged."""
        families = [(clients, CLIENT_ROLES), (invoices, INVOICE_ROLES)]
        present = reliable_checkpoint(union_all(
            [_fingerprints(f.lines, scheme.family) for feeds, scheme in families for f in feeds]
            + [_fingerprints(records)]))
        known = self.store.read("files")
        new = present if known is None else present.join(known, present.columns, "left_anti")
        new = reliable_checkpoint(new.select("file_name"))
        judged = new.count()
        if known is not None and not judged and known.count() == present.count():
            return 0
        wanted = broadcast_if_small(new)
        only_new = lambda lines: lines.join(wanted, "file_name", "left_semi")
        parts = []
        if judged:
            parts += [FamilyPlan([Feed(f.name, only_new(f.lines)) for f in feeds],
                                 scheme).roles_long() for feeds, scheme in families if feeds]
            records = only_new(records)
            parts += [_landing_roles(records.filter(F.col("family") == s.family), s)
                      for s in SCHEMES]
        if known is not None:
            unchanged = present.join(new, "file_name", "left_anti").select("file_name")
            parts.append(self.roles().join(unchanged, "file_name", "left_semi"))
        self.store.update({"files": present, "roles": union_all(parts)})
        return judged


def column_role_catalogue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The catalogue of all files under ``root``. Runs that share a ``folder`` judge only what is
    new; without one, a new catalogue is made among the session's work files."""
    catalogue = RoleCatalogue(spark, folder or scratch_path(spark, "role-catalogue"))
    manifest = landing.landing_manifest(read_table(spark, root, LANDING_FILES))
    catalogue.refresh(read_feeds(spark, root, CLIENT_FEEDS), read_feeds(spark, root, INVOICE_FEEDS),
                      landing.landing_records(manifest, read_table(spark, root, LANDING_LINES)))
    return catalogue.roles()
