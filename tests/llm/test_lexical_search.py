"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from billwise.llm import lexical_search, queries


def plain_search(docs: list, items: list, top: int = 20) -> list:
    def words(text):
        small = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)

    counts = [(i, Counter(words(t))) for i, t in docs]
    filled = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            if not count:
                continue
            length = 100 - 25 + 25 * count.total() * filled // total
            score = 0
            for term in words(text):
                holders = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders + 1)))
                score += weight * (10 ** 9 * count[term] // (1000 * count[term] + 12 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score)
                  for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts(seed: int, count: int) -> list[str]:
    """Few words, so that many documents share them, some of them often."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Straße", "été", "x9", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 400])))
            for _ in range(count)]


@pytest.mark.parametrize("query_terms", [lexical_search.QUERY_TERMS, 60])
def test_search_equals_scoring_every_document(spark, query_terms):
    docs = list(enumerate(made_up_texts(1, 400)))
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(2000, None), (2001, " .,! ")]
    items = list(enumerate(made_up_texts(2, 12))) + [(50, None), (51, ""), (52, "absent")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs],
                                  "doc_id long, text string, content string").repartition(4)
    index = lexical_search.build_index(table).cache()
    found = lexical_search.search(index, table, spark.createDataFrame(
        items, "item_id long, text string"), query_terms=query_terms)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_bounds_are_never_below_the_scores():
    texts = made_up_texts(3, 200)
    docs = [lexical_search._Document(i, Counter(t.lower().split())) for i, t in enumerate(texts)]
    corpus = lexical_search.Corpus(len(docs), sum(d.counts.total() for d in docs))
    holders = Counter(t for d in docs for t in d.counts)
    asked = lexical_search.Queries([(i, d.counts.elements()) for i, d in enumerate(docs[:20])],
                                   corpus, holders)
    closer = 0
    for block in lexical_search._blocks(docs).itertuples():
        import numpy as np
        bounds = asked.bounds(np.array(block.sizes), block.bit_rows, block.bits)
        for place, doc_id in enumerate(block.keys):
            for item in range(20):
                score = asked.score(item, docs[doc_id].counts)
                assert bounds[item, place] >= score
                closer += bounds[item, place] <= 1.3 * score
    assert closer > 0.8 * 20 * len(docs)


def test_neighbours_job_with_odd_rows(spark, scratch, odd_rows):
    large = 2 ** 62 + 1
    docs = odd_rows + [(large, "one twice here of"), (8, "one")]
    items = [(1, "one id"), (1, "one id"), (None, "first of second"), (3, None)]
    (spark.createDataFrame(docs, "doc_id long, text string")
     .write.parquet(f"{scratch}/documents.parquet"))
    (spark.createDataFrame(items, "item_id long, text string")
     .write.parquet(f"{scratch}/benchmark.parquet"))
    got = [tuple(r) for r in queries.benchmark_neighbours(spark, scratch).collect()]
    key = lambda r: tuple((v is None, v) for v in r)
    expected = [(i, *r[1:]) for i, t in items[1:3] for r in plain_search(docs, [(0, t)])]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert any(r[2] == large for r in got)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    index = lexical_search.build_index(docs)
    assert lexical_search.search(index, docs, items.limit(0)).count() == 0
    none = docs.limit(0)
    assert lexical_search.search(lexical_search.build_index(none), none, items).count() == 0
