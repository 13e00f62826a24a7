"""Ranked search by words in an index of bit-sliced signatures.

A signature is a Bloom filter of a document's terms. The index holds signatures by blocks of
documents, sliced by bit: row r of a block has one bit per document, set if the document has a term
that belongs to r. The rows of a term, combined, mark every document that has it and a few that
don't. Terms that occur more often are entered again at higher levels, so that sums of a query's
marked terms, weighted by term and level, bound each document's score from above. The documents
with the highest bounds are scored exactly; only those whose bound stays below the k-th of these
scores are left out, all others are scored from their texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.session import MAX_BROADCAST_ROWS, broadcast_if_small, reliable_checkpoint

TOP = 20
# Letters and digits, and all characters that aren't ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A term with so many occurrences or more is entered at each of these levels.
LEVELS = (1, 2, 3, 5, 9, 33)
HASHES = 4
# Bits of a block per entry of its largest document.
BITS_PER_ENTRY = 12
BLOCK_DOCS = 256
# Limits of what a task holds at once: bits of a block, documents and terms waiting for one.
BLOCK_BITS = 1 << 25
WAITING_DOCS, WAITING_TERMS = 2048, 1 << 19
# Terms of the items that are searched together.
QUERY_TERMS = 500_000

INDEX_FIELDS = ("keys array<long>, sizes array<long>, filled long, "
                "total long, bit_rows long, bits binary, terms array<string>, holders array<long>")
_FACTORS = np.random.default_rng(13).integers(
    0, 2 ** 64, (len(LEVELS), HASHES), dtype=np.uint64) | np.uint64(1)
_terms = re.compile(TERM).findall


def _hashes(terms: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms), np.uint64, len(terms))


def _bit_rows(hashes: np.ndarray, level: int, bit_rows: int) -> np.ndarray:
    """The rows of each term at a level."""
    return ((hashes[:, None] * _FACTORS[level] >> np.uint64(16)) % np.uint64(bit_rows)).astype(int)


def _key() -> Column:
    """Leads back to a document's row; should two rows share a key, both are scored."""
    return F.xxhash64("doc_id", "text")


class _Document(NamedTuple):
    key: int
    counts: Counter

    def entries(self) -> int:
        return sum(sum(1 for n in self.counts.values() if n >= least) for least in LEVELS)


def _block(docs: list[_Document], bit_rows: int) -> tuple:
    bits = np.zeros((bit_rows, len(docs)), dtype=bool)
    holders: Counter = Counter()
    for i, doc in enumerate(docs):
        hashes = _hashes(list(doc.counts))
        times = np.fromiter(doc.counts.values(), int, len(hashes))
        for level, least in enumerate(LEVELS):
            bits[_bit_rows(hashes[times >= least], level, bit_rows), i] = True
        holders.update(doc.counts.keys())
    sizes = [doc.counts.total() for doc in docs]
    return ([d.key for d in docs], sizes, sum(n > 0 for n in sizes), sum(sizes), bit_rows,
            np.packbits(bits, axis=1).tobytes(), list(holders), list(holders.values()))


def _blocks(docs: list[_Document]) -> pd.DataFrame:
    """Documents of similar size share a block, so that its signatures are equally full."""
    docs = sorted(((d.entries(), i, d) for i, d in enumerate(docs)), reverse=True)
    rows = []
    while docs:
        bit_rows = BITS_PER_ENTRY * max(1, docs[0][0])
        size = max(1, min(BLOCK_DOCS, BLOCK_BITS // bit_rows))
        rows.append(_block([d for _, _, d in docs[:size]], bit_rows))
        docs = docs[size:]
    return pd.DataFrame(rows, columns=[f.split()[0] for f in INDEX_FIELDS.split(", ")])


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, terms = [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            counts = Counter(_terms(text))
            waiting.append(_Document(key, counts))
            terms += len(counts)
            if len(waiting) >= WAITING_DOCS or terms >= WAITING_TERMS:
                yield _blocks(waiting)
                waiting, terms = [], 0
    if waiting:
        yield _blocks(waiting)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), one row per block; write it once and search it often.

    Every row is indexed with its whole text. Null texts have no terms.
    """
    return (docs.select(_key().alias("key"),
                        ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
            .mapInPandas(_indexed, INDEX_FIELDS))


def term_share(times: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """What a term adds to a score, per weight, if it occurs ``times`` in a document of relative
    ``length``: in millionths, rounded down."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class Corpus(NamedTuple):
    """``filled``: documents with terms; ``total``: all their terms."""

    filled: int
    total: int

    def relative_length(self, size: np.ndarray | int) -> np.ndarray | int:
        """100 for a document of average size; a quarter of it depends on the size."""
        return 75 + 25 * size * self.filled // self.total

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.filled + 2) / (2 * holders + 1)))


class Queries:
    """Items that are searched together: ``ids``, and per item its terms and their weights times
    repeats. Terms that no document has are left out."""

    def __init__(self, items: list[tuple[int | None, list[str]]], corpus: Corpus,
                 holders: dict[str, int]):
        self.corpus, self.ids = corpus, [i for i, _ in items]
        weights = {t: corpus.weight(n) for t, n in holders.items()}
        self.terms = [{t: weights[t] * n for t, n in Counter(terms).items() if t in weights}
                      for _, terms in items]
        self.vocabulary = list(holders)
        self.hashes = _hashes(self.vocabulary)
        places = {t: i for i, t in enumerate(self.vocabulary)}
        self.places = [np.array([places[t] for t in terms], dtype=int) for terms in self.terms]
        self.weights = [np.array(list(terms.values()), dtype=np.int64) for terms in self.terms]

    def bounds(self, sizes: np.ndarray, bit_rows: int, packed: bytes) -> np.ndarray:
        """By item and document of a block: a score that the document can't exceed."""
        bits = np.frombuffer(packed, dtype=np.uint8).reshape(bit_rows, -1)
        length = self.corpus.relative_length(sizes.astype(np.int64))
        total = np.zeros((len(self.ids), len(sizes)), dtype=np.int64)
        marked, below = None, 0
        for level in range(len(LEVELS)):
            rows = _bit_rows(self.hashes, level, bit_rows)
            here = np.bitwise_and.reduce(bits[rows], axis=1)
            marked = here if marked is None else marked & here
            most = (term_share(LEVELS[level + 1] - 1, length) if level + 1 < len(LEVELS)
                    else np.full_like(length, 1_000_000))
            for i, (places, weights) in enumerate(zip(self.places, self.weights)):
                found = np.unpackbits(marked[places], axis=1, count=len(sizes))
                total[i] += weights @ found * (most - below)
            below = most
        return total

    def score(self, item: int, counts: Counter) -> int:
        length = self.corpus.relative_length(counts.total())
        return sum(weight * term_share(counts[t], length)
                   for t, weight in self.terms[item].items() if t in counts)


_FOUND = "item int, key long, bound long"


def _found(keys: np.ndarray, bounds: np.ndarray, item: np.ndarray,
           place: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"item": item, "key": keys[place], "bound": bounds[item, place]})


def _highest_bounds(shared: Broadcast, top: int):
    """For each item, the documents of a task with the highest bounds."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            for block in batch.itertuples():
                bounds = shared.value.bounds(block.sizes, block.bit_rows, block.bits)
                chosen = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                item = np.repeat(np.arange(len(bounds)), chosen.shape[1])
                here = _found(block.keys, bounds, item, chosen.ravel())
                best = (pd.concat([best, here[here["bound"] > 0]])
                        .sort_values("bound", ascending=False, kind="stable")
                        .groupby("item").head(top))
        if best is not None:
            yield best

    return search


def _within_reach(shared: Broadcast, least: np.ndarray):
    """Documents whose bound reaches the item's least score."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                bounds = shared.value.bounds(block.sizes, block.bit_rows, block.bits)
                yield _found(block.keys, bounds, *np.nonzero(bounds >= least[:, None]))

    return search


def _exact_scores(found: DataFrame, docs: DataFrame, shared: Broadcast) -> DataFrame:
    """item, doc_id and score of every row of ``docs`` that ``found`` names for an item."""
    by_row = found.groupBy("key").agg(F.collect_set("item").alias("items"))
    if found.count() <= MAX_BROADCAST_ROWS:
        by_row = F.broadcast(by_row)

    @F.pandas_udf("array<struct<item: int, score: long>>")
    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, items in batches:
            out = []
            for text, wanted in zip(texts, items):
                counts = Counter(_terms(text))
                out.append([{"item": int(i), "score": shared.value.score(i, counts)}
                            for i in wanted])
            yield pd.Series(out)

    return (docs.select("doc_id", "text", _key().alias("key")).join(by_row, "key")
            .select("doc_id", F.inline(scores(
                ascii_lower(F.coalesce("text", F.lit(""))), "items")))
            .filter(F.col("score") > 0))


def _ranked(scored: DataFrame, by: str, then: str, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), F.asc_nulls_last(then))
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _query_blocks(items: DataFrame, query_terms: int) -> Iterator[list[tuple[int, list[str]]]]:
    """The distinct items with their terms, in blocks of about ``query_terms`` terms."""
    terms = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), F.lit(0))
    items = (items.select("item_id", "text").distinct()
             .select("item_id", terms.alias("terms")).filter(F.size("terms") > 0))
    total = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // query_terms)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block)
        yield [(r["item_id"], r["terms"]) for r in rows.collect()]


def search(index: DataFrame, docs: DataFrame, items: DataFrame, top: int = TOP,
           query_terms: int = QUERY_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score: for each item (item_id, text), the ``top`` rows of
    ``docs`` with the highest scores above 0, equal ones by id (null ids last).

    ``index`` must have been built from ``docs``. Repeated items count once, repeated documents
    are ranked one after the other. Items and documents without terms find nothing.
    """
    spark = index.sparkSession
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    facts = index.agg(F.sum("filled"), F.sum("total")).first()
    if not facts[1]:
        return result
    corpus = Corpus(*facts)
    for block in _query_blocks(items, query_terms):
        wanted = spark.createDataFrame([(t,) for t in {t for _, ts in block for t in ts}],
                                       "term string")
        # As many rows as the items of the block have terms.
        holders = (index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"),
                                                      F.col("holders").alias("holders"))))
                   .join(broadcast_if_small(wanted), "term").groupBy("term")
                   .agg(F.sum("holders")).collect())
        queries = Queries(block, corpus, dict(map(tuple, holders)))
        shared = spark.sparkContext.broadcast(queries)
        signatures = index.select("keys", "sizes", "bit_rows", "bits")
        highest = reliable_checkpoint(_ranked(
            signatures.mapInPandas(_highest_bounds(shared, top), _FOUND), "bound", "key", top))
        # The last of the first ``top`` exact scores: what others have to reach.
        least = np.ones(len(block), dtype=np.int64)
        for r in (_ranked(_exact_scores(highest, docs, shared), "score", "doc_id", top)
                  .filter(F.col("rank") == top).collect()):
            least[r["item"]] = r["score"]
        found = reliable_checkpoint(
            signatures.mapInPandas(_within_reach(shared, least), _FOUND))
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                    "item int, item_id long")
        ranked = _ranked(_exact_scores(found, docs, shared), "score", "doc_id", top)
        result = result.union(ranked.join(broadcast_if_small(ids), "item")
                              .select("item_id", "rank", "doc_id", "score"))
    return result
