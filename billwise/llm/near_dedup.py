"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

1. Every text becomes the set of its five-word shingles and a signature of 64 minima. Documents
   with equal sets are one node from here on, so copies are never compared.
2. Nodes are posted under each pair of coordinate and value. Similar nodes differ in at most m of
   the 64 coordinates, so a node with fewer than 64 - m values that others have too is done. Of the
   rest, only the m + 1 rarest values are merged: similar nodes share at least one of them. Lists of
   common values, such as those of a passage that many documents hold, are skipped that way.
3. In each list, collisions of whole signatures are counted against leaders only: a node far
   from all leaders becomes one, others join the nearest. Mismatches obey the triangle
   inequality, so linking every node with all leaders in reach links all pairs that matter, at
   least indirectly, without going through the pairs. Longer lists are split, and the leaders of
   each two parts compared in a task of their own.
4. Linked nodes form clusters, which only say where to look. Within them, links are confirmed on
   the full shingle sets; pairs that are connected already are skipped. Clusters of many or long
   texts are split into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.operators.components import connected_components
from billwise.session import broadcast_if_small, reliable_checkpoint

SHINGLE_WORDS = 5
# Least similarity of linked documents, in percent: intersection over union.
LEAST_PERCENT = 85
COORDINATES = 64
# Share of pairs, just similar enough, that differ in more coordinates than are looked at.
LOST_PAIRS = 1e-5
LEADER_RADIUS = 8
LIST_ROWS = 5_000
BLOCK_NODES = 1_000
BLOCK_SHINGLES = 5_000_000

_random = np.random.default_rng(3)
_FACTORS = _random.integers(0, 2 ** 64, COORDINATES, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(0, 2 ** 64, COORDINATES, dtype=np.uint64)
_WORD_FACTORS = _random.integers(0, 2 ** 64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BYTE_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE = 1 << 22


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def most_mismatches(least_percent: int) -> int:
    """The coordinates in which sets of the least similarity may differ, but for ``LOST_PAIRS``."""
    same, left, most = least_percent / 100, 1.0, -1
    while left > LOST_PAIRS:
        most += 1
        left -= math.comb(COORDINATES, most) * (1 - same) ** most * same ** (COORDINATES - most)
    return most


class _Powers:
    """Powers of the byte factor, as many as the longest word so far has bytes."""

    table = np.ones(1, dtype=np.uint64)

    @classmethod
    def up_to(cls, length: int) -> np.ndarray:
        if len(cls.table) < length:
            steps = np.full(2 * length, _BYTE_FACTOR, dtype=np.uint64)
            steps[0] = 1
            cls.table = np.multiply.accumulate(steps)
        return cls.table


def _word_hashes(data: np.ndarray) -> np.ndarray:
    blank = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    letters = data[~blank].astype(np.uint64) + np.uint64(1)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return _mixed(np.add.reduceat(letters * _Powers.up_to(int(lengths.max()))[places], firsts))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word sequences of a lower-cased text; of all
    words if there are fewer; empty without words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_word_hashes(data[at:end]))
        at = end
    words = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + count] * _WORD_FACTORS[i]
    return np.unique(_mixed(total))


def signature(items: np.ndarray) -> np.ndarray:
    """The least hash of the set per coordinate, in 32 bits."""
    least = np.full(COORDINATES, 2 ** 32 - 1, dtype=np.uint64)
    for at in range(0, len(items), 2048):
        part = items[at:at + 2048]
        hashed = (part[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least.astype(np.uint32).view(np.int32)


_SET_FIELDS = "n_shingles long, set_a long, set_b long, signature array<int>"


def _set_facts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            items = shingles(text)
            rows.append((len(items), int(items.sum(dtype=np.uint64).astype(np.int64)),
                         int(_mixed(items ^ _FACTORS[0]).sum(dtype=np.uint64).astype(np.int64)),
                         signature(items)))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])


class _Groups:
    """Union-find over positions."""

    def __init__(self) -> None:
        self.parent: list[int] = []

    def add(self) -> int:
        self.parent.append(len(self.parent))
        return len(self.parent) - 1

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Whether they were apart."""
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def _signatures(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.int32).reshape(-1, COORDINATES)


def _link_lists(reach: int):
    """For rows sorted by list: each node with its leader (itself, if it is one), and links
    between leaders that a node brings together."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, leaders, nodes, groups, count = None, None, [], None, 0
        for batch in batches:
            signatures = _signatures(batch["signature"])
            out = []
            for i, (place, value, part, node) in enumerate(zip(
                    batch["place"], batch["value"], batch["part"], batch["node"])):
                if (place, value, part) != current:
                    current, nodes, groups, count = (place, value, part), [], _Groups(), 0
                    leaders = np.empty((4, COORDINATES), dtype=np.int32)
                apart = (leaders[:count] != signatures[i]).sum(axis=1)
                near = np.flatnonzero(apart <= reach)
                if len(near) and apart.min() <= LEADER_RADIUS:
                    out.append((place, value, part, node, nodes[int(apart.argmin())]))
                else:
                    if count == len(leaders):
                        leaders = np.concatenate([leaders, np.empty_like(leaders)])
                    leaders[count] = signatures[i]
                    near = np.append(near, groups.add())
                    nodes.append(node)
                    count += 1
                    out.append((place, value, part, node, node))
                for other in near[1:]:
                    if groups.join(int(near[0]), int(other)):
                        out.append((place, value, part, nodes[int(near[0])], nodes[int(other)]))
            yield pd.DataFrame(out, columns=["place", "value", "part", "node", "leader"])

    return link


def _merged_lists(nodes: DataFrame, most: int) -> DataFrame:
    """place, value and node for the values that have to be merged to find all nodes with at most
    ``most`` mismatches."""
    posted = nodes.select("node", F.posexplode("signature").alias("place", "value"))
    shared = (posted.groupBy("place", "value").agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") > 1))
    # Values that a node has alone are its rarest, but have no list.
    rarest = F.slice(F.array_sort("lists"), F.lit(1),
                     F.size("lists") - (COORDINATES - 1 - most))
    return (posted.join(shared, ["place", "value"]).groupBy("node")
            .agg(F.collect_list(F.struct("rows", "place", "value")).alias("lists"))
            .filter(F.size("lists") >= COORDINATES - most)
            .select("node", F.inline(rarest)).select("place", "value", "node"))


def _candidate_links(nodes: DataFrame, most: int) -> DataFrame:
    """Links (node, leader) that connect all nodes with at most ``most`` mismatches."""
    fields = "place int, value int, part long, node long, leader long"
    signatures = nodes.select("node", "signature")

    def compared(lists: DataFrame, reach: int) -> DataFrame:
        return (lists.join(signatures, "node")
                .select("place", "value", "part", "node", "signature")
                .repartition("place", "value", "part")
                .sortWithinPartitions("place", "value", "part", "node")
                .mapInPandas(_link_lists(reach), fields))

    merged = reliable_checkpoint(_merged_lists(nodes, most))
    parts = (merged.groupBy("place", "value").agg(F.count(F.lit(1)).alias("_rows"))
             .filter(F.col("_rows") > 1)
             .select("place", "value", F.ceil(F.col("_rows") / LIST_ROWS).alias("_parts")))
    links = reliable_checkpoint(compared(
        merged.join(parts, ["place", "value"])
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("_parts"))), most + LEADER_RADIUS))
    # Leaders of the parts of a long list stand for their members on both sides, and may
    # themselves join another leader here. Each two parts meet in one task.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    pairs = (links.filter(F.col("node") == F.col("leader"))
             .join(parts.filter(F.col("_parts") > 1), ["place", "value"])
             .select("place", "value", "node", "part", "_parts", others.alias("_other"))
             .filter(F.col("part") != F.col("_other"))
             .withColumn("part", F.least("part", "_other") * F.col("_parts")
                         + F.greatest("part", "_other")))
    across = compared(pairs, most + 3 * LEADER_RADIUS)
    return (links.union(across).filter(F.col("node") != F.col("leader"))
            .select("node", "leader").distinct())


def _confirm(group: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Links that join all nodes of the group whose sets are similar enough. In a group of two
    blocks, only pairs from both are compared."""
    most = most_mismatches(least_percent)
    group = group.drop_duplicates("node").sort_values("node")
    numbers, blocks = group["node"].to_numpy(), group["block"].to_numpy()
    sets = [shingles(t) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    signatures = _signatures(group["signature"])
    two = bool((group["first"] != group["second"]).any())
    likely = []
    for i in range(len(group) - 1):
        apart = (signatures[i + 1:] != signatures[i]).sum(axis=1)
        low, high = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        good = (apart <= most) & (100 * low >= least_percent * high)
        if two:
            good &= blocks[i + 1:] != blocks[i]
        likely += [(int(apart[j]), i, i + 1 + int(j)) for j in np.flatnonzero(good)]
    groups = _Groups()
    for _ in sets:
        groups.add()
    links = []
    for _, i, j in sorted(likely):
        if groups.find(i) == groups.find(j):
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= least_percent * (sizes[i] + sizes[j] - both):
            groups.join(i, j)
            links.append((numbers[i], numbers[j]))
    return pd.DataFrame(links, columns=["node", "near"])


def group_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets share ``least_percent`` percent of their union;
    ``component_id`` is the smallest doc_id that links lead to, ``kept`` whether it is the
    document's own. A text without words (null or empty) is linked with nothing. Rows with null
    ids get the smallest id of their group, or stay with a null one if it has none.
    """
    docs = docs.select("doc_id", "text")
    content = F.xxhash64("text")
    rows = reliable_checkpoint(
        docs.select("doc_id", content.alias("content"),
                    F.pandas_udf(_set_facts, _SET_FIELDS)(
                        ascii_lower(F.coalesce("text", F.lit("")))).alias("_set"))
        .select("doc_id", "content", "_set.*"))
    filled = rows.filter(F.col("n_shingles") > 0)
    nodes = reliable_checkpoint(
        filled.groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("content", "doc_id")).alias("_from"),
             F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()))
    clusters = reliable_checkpoint(connected_components(
        _candidate_links(nodes, most_mismatches(least_percent))))

    # Texts of clustered nodes only: one document stands for each.
    sizes = clusters.join(nodes.select("node", "n_shingles"), "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("_nodes"), F.sum("n_shingles").alias("_shingles"))
    blocks = sizes.select("component", F.greatest(
        F.ceil(F.col("_nodes") / BLOCK_NODES),
        F.least("_nodes", F.ceil(F.col("_shingles") / BLOCK_SHINGLES))).alias("_blocks"))
    wanted = reliable_checkpoint(
        clusters.join(blocks, "component").join(nodes, "node")
        .select("component", "node", "_blocks", "signature",
                F.pmod(F.xxhash64("node"), F.col("_blocks")).alias("block"),
                F.col("_from.content").alias("content"), F.col("_from.doc_id").alias("_id")))
    texts = (docs.withColumn("content", content)
             .join(broadcast_if_small(wanted.drop("signature")), "content")
             .filter(F.col("doc_id").eqNullSafe(F.col("_id")))
             .select("component", "node", "_blocks", "block",
                     ascii_lower(F.col("text")).alias("text")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other:
                        F.struct(F.least("block", other).alias("first"),
                                 F.greatest("block", other).alias("second")))
    links = (texts.join(wanted.select("node", "signature"), "node")
             .select("component", "node", "block", "text", "signature", F.inline(pairs))
             .groupBy("component", "first", "second")
             .applyInPandas(lambda group: _confirm(group, least_percent), "node long, near long"))
    joined = connected_components(links)
    linked = joined.join(nodes.select("node", "least_id"), "node")
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_node = (nodes.select("set_a", "set_b", "n_shingles", "node", "least_id")
               .join(linked.select("node", "component").join(least, "component"), "node", "left")
               .select("set_a", "set_b", "n_shingles",
                       F.coalesce("component_id", "least_id").alias("component_id")))
    placed = (filled.join(by_node, ["set_a", "set_b", "n_shingles"])
              .select("doc_id", "n_shingles", "component_id"))
    empty = (rows.filter(F.col("n_shingles") == 0)
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return placed.union(empty).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by id and text, so null and repeated ids cost no text. Rows without
    words are near-duplicates of nothing and all stay.
    """
    # Rows without an id come last. Only rows of equal id and text have equal keys.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    kept = (group_near_copies(docs.select(key.alias("doc_id"), "text"), least_percent)
            .filter("kept")
            .select(F.col("doc_id").alias("_kept"), (F.col("n_shingles") > 0).alias("_words"))
            .distinct())
    alone = F.when(~F.col("_words"), F.monotonically_increasing_id())
    return (docs.withColumn("_key", key).join(kept, F.col("_key") == F.col("_kept"))
            .withColumn("_alone", alone).dropDuplicates(["_key", "_alone"])
            .select(docs.columns))
