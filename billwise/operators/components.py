"""Connected components of a graph given as links.

Links are rewired in alternating steps until every node points at the smallest node of its
component. In a large-star step each node connects its larger neighbours to its smallest one; in
a small-star step it connects its smaller neighbours and itself to the smallest. Both keep
components intact, and the number of rounds grows with the logarithm of the longest chain. A
node with very many links costs one aggregated row per task and a join that Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import reliable_checkpoint


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("_least"))
    return (both.filter(F.col("near") > F.col("node")).join(least, "node")
            .select(F.col("near").alias("node"), F.least("node", "_least").alias("near"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("near").alias("_least"))
    others = (links.join(least, "node").filter(F.col("near") != F.col("_least"))
              .select(F.col("near").alias("node"), F.col("_least").alias("near")))
    return others.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns are the linked nodes.

    ``component`` is the smallest node that can be reached. A node linked with itself alone is a
    component of its own; links with a null end are left out.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = reliable_checkpoint(
        links.filter(a.isNotNull() & b.isNotNull())
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    alone = pairs.filter(F.col("node") == F.col("near")).select("node")
    current = pairs.filter(F.col("node") != F.col("near"))
    before, now = None, _fingerprint(current)
    while now != before:
        current = reliable_checkpoint(_small_star(_large_star(current)))
        before, now = now, _fingerprint(current)
    roots = current.select(F.col("near").alias("node")).distinct()
    found = current.select("node", F.col("near").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
    rest = alone.join(found, "node", "left_anti")
    return found.union(rest.select("node", F.col("node").alias("component")))
