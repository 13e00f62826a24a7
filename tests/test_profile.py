"""The sampled column profile against the full one."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwise.operators.profile import column_profile, profile_wide
from billwise.sources.feeds import Feed


def test_sampled_profile_is_close_and_small_files_are_exact(spark):
    sizes = {"large.csv": 150_000, "small.csv": 9_999}
    lines = None
    for name, size in sizes.items():
        part = spark.range(size).select(
            F.lit(name).alias("file_name"), (F.col("id") + 2).alias("line_no"),
            F.when(F.col("id") % 3 == 0, "active").when(F.col("id") % 7 == 0, "USD")
            .otherwise("A00001").alias("mixed"))
        lines = part if lines is None else lines.unionByName(part)
    feeds = [Feed("made_up", lines)]
    exact = {tuple(r)[:3]: r.share for r in column_profile(feeds).collect()}
    sampled = {tuple(r)[:3]: r.share for r in column_profile(feeds, sampled=True).collect()}
    assert sampled.keys() == exact.keys()
    assert all(abs(sampled[k] - exact[k]) <= 0.02 for k in exact)
    assert all(sampled[k] == exact[k] for k in exact if k[0] == "small.csv")
    assert any(sampled[k] != exact[k] for k in exact)


def test_copies_of_lines_are_collapsed_by_hashing(spark):
    lines = spark.createDataFrame([("a.csv", 1, "B12345", "2024-01-02")] * 2 + [("a.csv", 2, "x", "y")],
                                  "file_name string, line_no long, ref string, since string")
    wide = profile_wide(Feed("clients", lines))
    row = wide.first()
    assert (row.lines, row.share__ref__client_id, row.share__since__date) == (2, 0.5, 0.5)
    assert "SortAggregate" not in wide._jdf.queryExecution().executedPlan().toString()


def test_tests_do_not_repeat_the_cleaning_of_their_text(spark):
    lines = spark.createDataFrame([("a.csv", 2, "x")], "file_name string, line_no bigint, note string")
    plan = profile_wide(Feed("a", lines))._jdf.queryExecution().optimizedPlan().toString()
    # Cleaning compares the trimmed text with the empty text and the null tokens before giving it.
    assert 1 <= plan.count("trim(") <= 3
