"""Short codes for vectors by product quantization in exact integer arithmetic.

Components become whole numbers and vectors are cut into equal parts. Each part position has a
codebook; a vector's code names the nearest entry for each of its parts. Distances come from
matrix products: whole numbers are split into limbs so small that float64 products and their sums
stay below 2^53 and are exact, and the limbs' products are put together again in 64-bit integers.
The same vectors therefore get the same codes on any machine, with any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are multiplied by this and rounded down.
SCALE = 256
# Components that a task handles at once.
SLICE = 1 << 21


class Codebooks(NamedTuple):
    """``entries``: whole numbers by part, entry and position within the part. ``width``: length
    of the vectors."""

    entries: np.ndarray
    width: int


def limb_bits(length: int) -> int:
    """The widest limbs for which sums of ``length`` products stay below 2^53."""
    return (53 - (length - 1).bit_length()) // 2


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays of float64 whose sum, each times 2^bits more than the one before, is ``numbers``."""
    found = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Dot products of the rows of two int64 matrices, exact if they fit 64 bits."""
    bits = bits or limb_bits(a.shape[1])
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row, and its squared distance."""
    # The row's own square is the same for all entries.
    apart = (entries ** 2).sum(axis=1) - 2 * exact_products(part, entries)
    at = apart.argmin(axis=1)
    return at, apart[np.arange(len(part)), at] + (part ** 2).sum(axis=1)


def _usable(vector: Column, width: int, scale: int) -> Column:
    """Vectors of the given length whose components are finite and whose distances fit 64 bits."""
    most = float((2 ** 62 // width) ** 0.5 / (2 * scale))
    return (F.size(vector) == width) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < most, F.lit(False)))


def _numbers(vectors: pa.Array, width: int, parts: int, scale: int) -> np.ndarray:
    """Whole-number components by vector, part and position."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.floor(values.reshape(-1, width) * scale).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, -width % parts))).reshape(len(numbers), parts, -1)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, SLICE // width)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _summed(books: Codebooks, scale: int) -> Callable:
    """Sums and counts of a task's parts by their nearest entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = books.entries
        sums, counts = np.zeros_like(entries), np.zeros(entries.shape[:2], dtype=np.int64)
        for batch in _slices(batches, books.width):
            numbers = _numbers(batch.column(0), books.width, len(entries), scale)
            for p in range(len(entries)):
                at, _ = nearest(numbers[:, p], entries[p])
                order = np.argsort(at, kind="stable")
                used, firsts = np.unique(at[order], return_index=True)
                sums[p, used] += np.add.reduceat(numbers[order, p], firsts)
                counts[p] += np.bincount(at, minlength=len(counts[p]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "rows", "sums"])

    return add


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Codebooks from all of ``vectors`` (vec_id, embedding); None if no vector can be used.

    The entries start as the parts of the usable vectors with the smallest ids (null ids last,
    equal ids by content). Each round moves every entry to the rounded-down mean of the parts
    nearest to it; entries without parts stay. Vectors count if they have the most common length
    (the greater one on a tie) and only finite components. Lengths that ``parts`` doesn't divide
    are filled up with zeros.
    """
    lengths = (vectors.filter(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width"))
               .count().orderBy(F.desc("count"), F.desc("width")).first())
    if lengths is None:
        return None
    width = lengths["width"]
    usable = vectors.filter(_usable(F.col("embedding"), width, scale))
    first = (usable.select("vec_id", "embedding")
             .orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect())
    if not first:
        return None
    start = _numbers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())),
                     width, parts, scale)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), width)
    for _ in range(rounds):
        step = books.entries.shape[2]
        # One row per part and entry, however many vectors there are.
        means = (usable.select("embedding")
                 .mapInArrow(_summed(books, scale),
                             "part long, entry long, rows long, sums array<long>")
                 .groupBy("part", "entry")
                 .agg(F.sum("rows").alias("rows"),
                      F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(step)])
                      .alias("sums")).collect())
        moved = books.entries.copy()
        for m in means:
            moved[m["part"], m["entry"]] = [s // m["rows"] for s in m["sums"]]
        books = Codebooks(moved, width)
    return books


def encode(vectors: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """The usable ``vectors`` with ``codes`` (the entry of each part) and ``error`` (the sum of
    their squared distances) in place of ``embedding``. Other columns stay, except of those names.
    """
    kept = [f for f in vectors.schema.fields if f.name not in ("embedding", "codes", "error")]
    fields = T.StructType([*kept, T.StructField("codes", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, books.width):
            numbers = _numbers(batch.column(batch.num_columns - 1), books.width,
                               len(books.entries), scale)
            found = [nearest(numbers[:, p], b) for p, b in enumerate(books.entries)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(list(codes), pa.list_(pa.int32())),
                 pa.array(sum(apart for _, apart in found))], fields.names)

    return (vectors.filter(_usable(F.col("embedding"), books.width, scale))
            .select(*[f.name for f in kept], "embedding").mapInArrow(code, fields))
