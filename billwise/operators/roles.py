"""Role inference: which column of each feed file holds which canonical field.

A column whose header already is a role name takes that role. The other roles are tried in a
fixed order; each goes to the leftmost column, not yet holding a role, whose test share is
strictly above the role's threshold. The decision is made from the one-row-per-file profile
with plain column expressions, so it stays a distributed DataFrame from start to end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.operators.profile import share_col


@dataclass(frozen=True)
class RoleRule:
    role: str
    test: str
    threshold: float


@dataclass(frozen=True)
class RoleScheme:
    """The roles of one family: tested roles in trial order and roles a header can name."""

    family: str
    tested: tuple[RoleRule, ...]
    header_roles: tuple[str, ...]

    @property
    def roles(self) -> tuple[str, ...]:
        seen: list[str] = []
        for r in [rule.role for rule in self.tested] + list(self.header_roles):
            if r not in seen:
                seen.append(r)
        return tuple(seen)

    def rule(self, role: str) -> RoleRule | None:
        for rule in self.tested:
            if rule.role == role:
                return rule
        return None


# Client files: id, name, status, start date and a currency column to drop are found by
# their values; tier only by its header.
CLIENT_ROLES = RoleScheme(
    family="clients",
    tested=(
        RoleRule("client_id", "client_id", 0.8),
        RoleRule("client_name", "name", 0.8),
        RoleRule("status", "status", 0.8),
        RoleRule("start_date", "date", 0.4),
        RoleRule("currency", "usd", 0.8),
    ),
    header_roles=("client_id", "client_name", "status", "start_date", "tier"),
)

# Invoice files: the currency test accepts upper-case USD only; amounts go by header only.
INVOICE_ROLES = RoleScheme(
    family="invoices",
    tested=(
        RoleRule("invoice_id", "invoice_id", 0.8),
        RoleRule("client_id", "client_id", 0.8),
        RoleRule("currency", "usd_exact", 0.8),
        RoleRule("client_name", "name", 0.8),
        RoleRule("start_date", "date", 0.4),
        RoleRule("shipment_type", "shipment", 0.8),
    ),
    header_roles=("invoice_id", "client_id", "client_name", "start_date", "shipment_type",
                  "subtotal", "tax", "total"),
)


def needed_tests(columns: list[str], scheme: RoleScheme) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """The (column, tests) pairs role assignment reads: a column named after a role needs only
    that role's test; every other column needs the tests of the roles it could take."""
    held = {c for c in columns if c in scheme.header_roles}
    free_tests = tuple(dict.fromkeys(r.test for r in scheme.tested if r.role not in held))
    out = []
    for c in columns:
        if c in held:
            rule = scheme.rule(c)
            out.append((c, (rule.test,) if rule else ()))
        else:
            out.append((c, free_tests))
    return tuple(out)


def _can_hold(column: str, role: str, columns: tuple[str, ...] | list[str],
              scheme: RoleScheme) -> bool:
    held = {c for c in columns if c in scheme.header_roles}
    if role in held:
        return column == role
    return column not in held


def possible_holders(role: str, columns: tuple[str, ...], scheme: RoleScheme) -> list[str]:
    """The columns of a layout that can hold a role in one of its files."""
    if role not in columns and scheme.rule(role) is None:
        return []
    return [c for c in columns if _can_hold(c, role, columns, scheme)]


def holder_col(role: str) -> str:
    return f"holder__{role}"


def passed_col(role: str) -> str:
    return f"passed__{role}"


def by_header_col(role: str) -> str:
    return f"by_header__{role}"


def _passes(column: str, rule: RoleRule) -> Column:
    return F.coalesce(F.col(share_col(column, rule.test)) > F.lit(rule.threshold), F.lit(False))


def _role_is(role: str):
    return lambda pick: pick["role"] == F.lit(role)


def assign_roles(profile: DataFrame, columns: list[str], scheme: RoleScheme) -> DataFrame:
    """One row per file: for every role, the column holding it, whether the header named it,
    and whether that column passed the role's test (null for roles without a test)."""
    picks, out = _assignment_columns(tuple(columns), scheme)
    return profile.select("*", picks.alias("_picks")).select(*out)


@lru_cache(maxsize=64)
def _assignment_columns(columns: tuple[str, ...], scheme: RoleScheme
                        ) -> tuple[Column, tuple[Column, ...]]:
    """The role-assignment expressions of one layout, built once.

    The tested roles are folded over in trial order with ``aggregate``; the fold carries the
    columns already taken, so each role goes to the leftmost free column that passes.
    """
    by_header = [c for c in columns if c in scheme.header_roles]
    free_columns = [c for c in columns if c not in by_header]
    pick_type = "array<struct<role:string,col:string>>"
    steps = []
    for rule in scheme.tested:
        if rule.role in by_header:
            continue
        candidates = F.array(*[F.when(_passes(c, rule), F.lit(c)) for c in free_columns]) \
            if free_columns else F.array().cast("array<string>")
        steps.append(F.struct(F.lit(rule.role).alias("role"),
                              F.filter(candidates, lambda x: x.isNotNull()).alias("cands")))
    start = F.struct(
        F.array(*[F.lit(c) for c in by_header]).cast("array<string>").alias("taken"),
        F.array().cast(pick_type).alias("picks"),
    )

    def step(acc: Column, x: Column) -> Column:
        pick = F.try_element_at(
            F.filter(x["cands"], lambda c: ~F.array_contains(acc["taken"], c)), F.lit(1))
        return F.struct(
            F.when(pick.isNull(), acc["taken"])
            .otherwise(F.concat(acc["taken"], F.array(pick))).alias("taken"),
            F.concat(acc["picks"], F.array(F.struct(x["role"].alias("role"),
                                                    pick.alias("col")))).alias("picks"),
        )

    if steps:
        picks = F.aggregate(F.array(*steps), start, step)["picks"]
    else:
        picks = F.array().cast(pick_type)
    out = [F.col("file_name")]
    for role in scheme.roles:
        rule = scheme.rule(role)
        if role in by_header:
            holder = F.lit(role)
        elif rule is None:
            holder = F.lit(None).cast("string")
        else:
            holder = F.try_element_at(F.filter(F.col("_picks"), _role_is(role)), F.lit(1))["col"]
        if rule is None:
            passed = F.lit(None).cast("boolean")
        else:
            passed = None
            for c in columns:
                if not _can_hold(c, role, columns, scheme):
                    continue
                p = _passes(c, rule)
                passed = F.when(holder == c, p) if passed is None else passed.when(holder == c, p)
            if passed is None:
                passed = F.lit(None).cast("boolean")
        out += [holder.alias(holder_col(role)),
                F.lit(role in by_header).alias(by_header_col(role)),
                passed.alias(passed_col(role))]
    return picks, tuple(out)


def roles_long(profile: DataFrame, roles: DataFrame, columns: list[str],
               scheme: RoleScheme) -> DataFrame:
    """One row per file and data column: its role (or null), whether the header gave it and
    whether the column passed that role's test."""
    joined = roles.join(profile, "file_name")
    entries = []
    for c in columns:
        role = None
        for r in scheme.roles:
            hit = F.col(holder_col(r)) == c
            role = F.when(hit, F.lit(r)) if role is None else role.when(hit, F.lit(r))
        passed = F.lit(None).cast("boolean")
        for rule in scheme.tested:
            if not _can_hold(c, rule.role, columns, scheme):
                continue
            p = F.when(F.col(holder_col(rule.role)) == c, _passes(c, rule))
            passed = F.coalesce(passed, p)
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            role.alias("role"),
            F.lit(c in scheme.header_roles).alias("by_header"),
            passed.alias("passed"),
        ))
    return (joined.select("file_name", F.explode(F.array(*entries)).alias("e"))
            .select("file_name", "e.column_name", "e.role", "e.by_header", "e.passed"))
