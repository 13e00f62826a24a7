"""Vector codes against a plain version that uses Python's own integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from billwise.llm import queries, vector_codes

FIELDS = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows: list, parts: int, entries: int, rounds: int):
    """(vec_id, codes, error) of each usable vector, and the codebooks."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    step = len(kept[0][1]) // parts
    cut = {n: [v[p * step:(p + 1) * step] for p in range(parts)] for n, (_, v) in enumerate(kept)}
    first = sorted(cut, key=lambda n: kept[n][0])[:entries]
    books = [[cut[n][p] for n in first] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for vector in cut.values():
            for p, part in enumerate(vector):
                groups[p][near(part, books[p])[1]].append(part)
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(gs, book)]
                 for gs, book in zip(groups, books)]
    found = [[near(part, books[p]) for p, part in enumerate(v)] for v in cut.values()]
    return [(i, [k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(kept, found)], books


def made_up_vectors(width: int, count: int) -> list:
    draw = random.Random(width)
    rows = [(i, [float(np.float32(draw.gauss(0, 0.2))) for _ in range(width)])
            for i in draw.sample(range(10_000), count)]
    same = rows[0][1]
    return rows + [(10_001 + i, same) for i in range(40)] + [
        (-1, None), (-2, [None] * width), (-3, [float("nan")] * width), (-4, []),
        (-5, [float("-inf")] + [0.0] * (width - 1))]


def test_codes_equal_the_plain_version(spark):
    rows = made_up_vectors(24, 200)
    vectors = spark.createDataFrame([(i, v, 1, "") for i, v in rows], FIELDS).repartition(5)
    books = vector_codes.learn_codebooks(vectors, parts=6, entries=10)
    expected, expected_books = plain_codes(rows, 6, 10, 2)
    assert books.entries.tolist() == expected_books
    got = vector_codes.encode(vectors, books)
    assert got.columns == ["vec_id", "label", "codes", "error"]
    assert (sorted((r.vec_id, r.codes, r.error) for r in got.collect()) == sorted(expected))


def test_products_of_large_numbers_are_exact():
    draw = np.random.default_rng(1)
    a = draw.integers(-2 ** 29, 2 ** 29, (20, 7))
    b = draw.integers(-2 ** 29, 2 ** 29, (11, 7))
    plain = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert vector_codes.exact_products(a, b).tolist() == plain
    assert vector_codes.exact_products(a, b, bits=5).tolist() == plain


def test_other_lengths_are_left_out_and_odd_lengths_filled_up(spark):
    rows = [(i, [i / 10] * 5, 1, "") for i in range(8)] + [(9, [1.0] * 4, 1, "")]
    vectors = spark.createDataFrame(rows, FIELDS)
    books = vector_codes.learn_codebooks(vectors, parts=2, entries=8)
    assert books.entries.shape == (2, 8, 3)
    assert sorted(r.vec_id for r in vector_codes.encode(vectors, books).collect()) == [*range(8)]


def test_embedding_codes_job(spark, scratch):
    rows = made_up_vectors(32, 150)
    labels = [None if i % 5 == 0 else i % 3 for i, _ in rows]
    spark.createDataFrame([(i, v, lab, "") for (i, v), lab in zip(rows, labels)], FIELDS) \
        .write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = plain_codes(rows, 16, 64, 2)
    label = dict(zip((i for i, _ in rows), labels))
    totals = {}
    for i, _, error in expected:
        totals[label[i]] = totals.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(
        str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = sorted(map(tuple, queries.embedding_codes(spark, scratch).collect()))
    assert got == sorted((i, "".join(f"{c:02x}" for c in codes), error, totals[label[i]], digest)
                         for i, codes, error in expected)


def test_no_usable_vector_gives_no_codes(spark, scratch):
    spark.createDataFrame([(1, None, 1, "")], FIELDS).write.parquet(
        f"{scratch}/embeddings.parquet")
    assert queries.embedding_codes(spark, scratch).count() == 0
