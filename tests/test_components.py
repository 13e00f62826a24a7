"""Connected components and the date layout that needs a full time of day."""

from __future__ import annotations

from billwise.functions.dates import parse_mixed_date
from billwise.operators.components import connected_components


def test_long_chains_and_lone_nodes(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(900, 900), (None, 5), (700, 650)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 1 for i in range(1, 301)}, 900: 900, 700: 650, 650: 650}
    assert len(found) == 303


def test_offsets_without_seconds(spark):
    rows = spark.createDataFrame([("2021-03-04T23:30-05:00",), ("2021-03-04T23:30Z",)], "v string")
    dates = [str(r[0]) for r in rows.select(parse_mixed_date("v")).collect()]
    assert dates == ["2021-03-05", "2021-03-04"]
