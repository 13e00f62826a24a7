"""Finding benchmark items in documents, also with small changes.

An item may differ from its passage in a document by up to k character edits. Split into k + 1
pieces, at least one piece then stands in the document unchanged. One automaton finds the exact
pieces of all items in a single pass over each text; every place that a hit points to is then
verified with Myers' bit-parallel edit distance. The spaces around an item belong to it, so a match
inside of longer words costs edits, and items too short for any edit match only as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower

# Edits allowed, as a share of an item's length.
ERROR_SHARE = 0.06
# Scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\U00020000-\U0003ffff")
_UNSPACED_LETTER = re.compile(f"[{_UNSPACED}]")
# Benchmark text handled in one pass over the documents. Its automaton takes about 60 bytes per
# character, 240 MB at most, in each Python worker.
BLOCK_CHARS = 4_000_000


def normalised(text: Column) -> Column:
    """Lower-cased, with one space for everything between letters and digits, also where a script
    without spaces meets another."""
    text = ascii_lower(F.coalesce(text, F.lit("")))
    ascii_only = F.length(text) == F.octet_length(text)
    words = F.when(ascii_only, F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
                   ).otherwise(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))
    meets = (f"(?<=[{_UNSPACED}])(?=[^ {_UNSPACED}])|(?<=[^ {_UNSPACED}])(?=[{_UNSPACED}])")
    return F.trim(F.when(ascii_only | ~words.rlike(f"[{_UNSPACED}]"), words)
                  .otherwise(F.regexp_replace(words, meets, " ")))


def with_edges(item: str) -> str:
    """The item between the spaces that have to surround it, unless its script has none."""
    before, after = ("" if _UNSPACED_LETTER.match(c) else " " for c in (item[0], item[-1]))
    return before + item + after


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, each with its position."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(pattern: str, text: str, most: int) -> int:
    """The fewest edits that turn ``pattern`` into some part of ``text``; ``most`` + 1 if more
    than ``most``. Bit i of the vectors stands for row i + 1 of the dynamic programme."""
    length = len(pattern)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, min(length, most + 1)
    for c in text:
        same = places.get(c, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = (right_down | ~(diagonal | right_up)) & full
        down = right_up & diagonal
        if score < best:
            best = score
    return best


class ItemIndex:
    """The pieces of a block of items. The automaton is built where it is first used; shared as a
    broadcast, that is once per Python worker."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.items = [(number, with_edges(text), int(len(text) * error_share))
                      for number, text in items]
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "_automaton": None}

    def _built(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            found: dict[str, list[tuple[int, int]]] = {}
            for i, (_, text, errors) in enumerate(self.items):
                for at, piece in pieces(text, errors):
                    found.setdefault(piece, []).append((i, at))
            self._automaton = ahocorasick.Automaton()
            for piece, owners in found.items():
                self._automaton.add_word(piece, (len(piece), owners))
            self._automaton.make_automaton()
        return self._automaton

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item, edits) of every item that stands in ``text``."""
        if not self.items:
            return []
        text = f" {text} "
        tried: set[tuple[int, int]] = set()
        best: dict[int, int] = {}
        for end, (length, owners) in self._built().iter(text):
            for i, at in owners:
                number, item, errors = self.items[i]
                # Starts within one stride are covered by the same window.
                stride = errors + 1
                block = (end + 1 - length - at) // stride
                if (i, block) in tried or best.get(number) == 0:
                    continue
                tried.add((i, block))
                start = block * stride
                window = text[max(0, start - errors):start + stride + len(item) + errors]
                edits = 0 if item in window else least_distance(item, window, errors)
                if edits <= errors:
                    best[number] = min(edits, best.get(number, edits))
        return sorted(best.items())


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS,
                     error_share: float = ERROR_SHARE) -> Iterator[ItemIndex]:
    """Indexes that together hold every item of ``benchmark`` (item_id, text); each is built
    from a block of about ``block_chars`` characters."""
    items = (benchmark.select("item_id", normalised(F.col("text")).alias("text"))
             .filter(F.col("text") != ""))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([(r["item_id"], r["text"]) for r in rows], error_share)


def leaked_items(text: Column, index: Broadcast) -> Column:
    """Array of (item_id, edits) for the items of a shared ``ItemIndex`` in a text column."""

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in index.value.find(t)]
                             for t in texts])

    return search(normalised(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **blocks) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits.

    Case, punctuation and white space don't matter. Null or empty texts and items match
    nothing; repeated rows give repeated results. An item may be changed by ``ERROR_SHARE`` of its
    length, so one of under 17 letters must stand in the document exactly and as whole words.
    """
    found = None
    for index in benchmark_blocks(benchmark, **blocks):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        part = docs.select("doc_id", F.inline(leaked_items(F.col("text"), shared)))
        found = part if found is None else found.union(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **blocks) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for index in benchmark_blocks(benchmark, **blocks):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = (docs.withColumn("_leaks", leaked_items(F.col("text"), shared))
                .filter(F.size("_leaks") == 0).drop("_leaks"))
    return docs
