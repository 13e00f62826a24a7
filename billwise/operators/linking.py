"""Linking client ids that share a cleaned name into groups of likely duplicates.

Each name links its ids to the smallest of them, so a very common name costs one link per id
rather than one per pair; groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.operators.components import connected_components


def connected_ids(edges: DataFrame) -> DataFrame:
    """Component label (smallest id) for every id of an (id, key) edge list."""
    least = edges.groupBy("key").agg(F.min("id").alias("_least"))
    return (connected_components(edges.join(least, "key").select("id", "_least"))
            .select(F.col("node").alias("id"), F.col("component").alias("label")))


def shared_name_client_groups(standardized_clients: DataFrame) -> DataFrame:
    """Client ids linked, directly or through chains, by the same cleaned name; only groups of
    two or more ids."""
    edges = (standardized_clients
             .filter(F.col("client_id").isNotNull() & F.col("client_name").isNotNull())
             .select(F.col("client_id").alias("id"), F.col("client_name").alias("key")).distinct())
    labels = connected_ids(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").filter(F.col("group_size") >= 2)
            .select(F.col("id").alias("client_id"), F.col("label").alias("group_id"),
                    "group_size"))
