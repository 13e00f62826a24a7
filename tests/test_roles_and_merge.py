"""Role inference, standardizing and merging on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from billwise.operators.merge import first_row_per_key, merge_tracked, merge_versions, with_sources
from billwise.operators.profile import profile_wide
from billwise.operators.roles import (CLIENT_ROLES, INVOICE_ROLES, assign_roles, possible_holders,
                                      roles_long)
from billwise.operators.standardize import judge_client_lines, judge_invoice_lines
from billwise.sources.feeds import Feed


def _feed(spark, name, header, rows):
    schema = "file_name string, line_no bigint, " + ", ".join(f"{h} string" for h in header)
    return Feed(name, spark.createDataFrame(rows, schema))


def _roles(spark, feed, scheme):
    profile = profile_wide(feed)
    roles = assign_roles(profile, feed.columns, scheme)
    long = roles_long(profile, roles, feed.columns, scheme)
    return roles, {r.column_name: (r.role, r.by_header, r.passed) for r in long.collect()}


def test_share_threshold_is_strict_and_nulls_count_as_misses(spark):
    eight = [("f.csv", i + 2, f"A{i:05d}" if i < 8 else None, "x") for i in range(10)]
    nine = [("g.csv", i + 2, f"A{i:05d}" if i < 9 else None, "x") for i in range(10)]
    _, r8 = _roles(spark, _feed(spark, "client_feed_b", ["ref", "other"], eight), CLIENT_ROLES)
    _, r9 = _roles(spark, _feed(spark, "client_feed_b", ["ref", "other"], nine), CLIENT_ROLES)
    assert r8["ref"][0] is None
    assert r9["ref"] == ("client_id", False, True)


def test_header_named_key_is_not_validated_but_tested_key_is(spark):
    ids = [f"A{i:05d}" for i in range(9)] + ["bad"]
    names = ["Acme Llc"] * 10
    named = _feed(spark, "client_feed_a", ["client_id", "client_name"],
                  [("f.csv", i + 2, ids[i], names[i]) for i in range(10)])
    tested = _feed(spark, "client_feed_b", ["ref", "label"],
                   [("g.csv", i + 2, ids[i], names[i]) for i in range(10)])
    for feed, kept in ((named, 10), (tested, 9)):
        roles, _ = _roles(spark, feed, CLIENT_ROLES)
        judged = judge_client_lines(feed, roles)
        assert judged.filter("kept").count() == kept


def test_leftmost_of_two_date_columns_wins(spark):
    rows = [("f.csv", i + 2, "2020-01-0%d" % (i + 1), "2021-02-0%d" % (i + 1)) for i in range(5)]
    _, roles = _roles(spark, _feed(spark, "client_feed_b", ["first_seen", "second_seen"], rows),
                      CLIENT_ROLES)
    assert roles["first_seen"][0] == "start_date"
    assert roles["second_seen"][0] is None


def test_bad_name_drops_only_its_own_line(spark):
    # Made-up client names for the test.
    names = ["o'neil smith-jones", "three word name"] + ["Acme Llc"] * 8
    feed = _feed(spark, "client_feed_a", ["client_id", "client_name"],
                 [("f.csv", i + 2, f"A{i:05d}", names[i]) for i in range(10)])
    roles, _ = _roles(spark, feed, CLIENT_ROLES)
    kept = {r.client_id: r.client_name
            for r in judge_client_lines(feed, roles).filter("kept").collect()}
    assert kept["A00000"] == "ONeil SmithJones"
    assert "A00001" not in kept
    assert kept["A00002"] == "Acme Llc"


def test_invoice_name_column_filters_then_is_dropped(spark):
    rows = [("i.csv", i + 2, f"INV-{i:07d}", "Acme Llc" if i else "Acme Llc Ltd", "12.50")
            for i in range(10)]
    feed = _feed(spark, "invoice_feed_b", ["doc", "payer", "total"], rows)
    roles, long = _roles(spark, feed, INVOICE_ROLES)
    assert long["payer"][0] == "client_name"
    judged = judge_invoice_lines(feed, roles)
    kept = judged.filter("kept")
    assert kept.count() == 9
    assert "client_name" not in kept.columns
    assert kept.filter(F.col("client_id").isNotNull()).count() == 0


def test_first_non_null_follows_file_then_line_order(spark):
    rows = [("b.csv", 2, "A00001", None, "silver"), ("a.csv", 9, "A00001", "Acme Llc", None),
            ("a.csv", 3, "A00001", None, "gold"), ("a.csv", 2, "A00001", None, None),
            ("a.csv", 5, None, "Ghost Corp", "x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, client_id string, "
                                        "client_name string, tier string").repartition(5)
    merged = merge_versions(lines, "client_id", ("client_name", "tier"), drop_null_key=True)
    assert [tuple(r) for r in merged.collect()] == [("A00001", "Acme Llc", "gold")]
    grouped = merge_versions(lines, "client_id", ("client_name", "tier"), drop_null_key=False)
    assert grouped.count() == 2


def test_tracked_merge_equals_merging_all_lines(spark):
    rows = [("a.csv", 2, "K", None, "1"), ("c.csv", 2, "K", "late", "3"),
            ("b.csv", 7, "K", "mid", None), ("b.csv", 7, "K", "mid", None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, client_id string, "
                                        "client_name string, tier string")
    attrs = ("client_name", "tier")
    old = merge_tracked(with_sources(lines.filter("file_name = 'c.csv'"), "client_id", attrs),
                        "client_id", attrs, True)
    new = with_sources(lines.filter("file_name <> 'c.csv'"), "client_id", attrs)
    once = merge_tracked(old.unionByName(new), "client_id", attrs, True)
    twice = merge_tracked(once.unionByName(new), "client_id", attrs, True)
    direct = merge_versions(lines, "client_id", attrs, True)
    assert [tuple(r)[:1] + (r.client_name, r.tier) for r in once.collect()] == \
        [tuple(r) for r in direct.collect()] == [("K", "mid", "1")]
    assert once.collect() == twice.collect()


def test_first_row_per_key_keeps_one_consistent_line(spark):
    rows = [("a.csv", 4, "K", None, dt.date(2020, 1, 1)), ("a.csv", 3, "K", "Acme Llc", None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, client_id string, "
                                        "client_name string, start_date date")
    row = first_row_per_key(lines, "client_id", ("client_id", "client_name", "start_date")).first()
    assert (row.client_name, row.start_date, row.line_no) == ("Acme Llc", None, 3)


def test_only_columns_that_can_hold_a_role_are_looked_at():
    columns = ("invoice_id", "billed", "total", "ship")
    assert possible_holders("invoice_id", columns, INVOICE_ROLES) == ["invoice_id"]
    assert possible_holders("start_date", columns, INVOICE_ROLES) == ["billed", "ship"]
    assert possible_holders("total", columns, INVOICE_ROLES) == ["total"]
    assert possible_holders("tax", columns, INVOICE_ROLES) == []
