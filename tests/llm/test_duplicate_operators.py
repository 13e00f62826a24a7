"""Exact copies, near copies and repeated lines against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from billwise.llm import exact_dedup, line_dedup, near_dedup
from billwise.operators.components import connected_components

from made_up_texts import prose


def stored(docs, folder: str) -> str:
    docs.write.mode("append").parquet(f"{folder}/docs")
    return f"{folder}/docs"


def test_exact_copies_keep_the_largest_id(spark, documents, scratch):
    texts = ["Some Text", "some text", "other", None, "", "SOME TEXT", "É", "é"]
    path = stored(documents(texts), scratch)
    rows = exact_dedup.mark_exact_copies(spark, path, files_per_batch=1).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found == {0: (5, 3, False), 1: (5, 3, False), 2: (2, 1, True), 3: (4, 2, False),
                     4: (4, 2, True), 5: (5, 3, True), 6: (6, 1, True), 7: (7, 1, True)}


def test_texts_that_share_a_digest_are_told_apart(spark, documents, scratch):
    path = stored(documents(["aa", "AA", "bb", "cc", "dddd", "bb"]), scratch)
    rows = exact_dedup.mark_exact_copies(
        spark, path, digest=lambda t: F.length(t).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {
        0: (1, 2), 1: (1, 2), 2: (5, 2), 3: (3, 1), 4: (4, 1), 5: (5, 2)}


def test_later_files_meet_the_state_of_earlier_ones(spark, documents, odd_rows, scratch):
    path = stored(documents(odd_rows), scratch)
    first = exact_dedup.mark_exact_copies(spark, path, f"{scratch}/state").collect()
    assert len(first) == len(odd_rows)
    assert sum(r.kept for r in first) == len({(t or "").lower() for _, t in odd_rows})
    stored(documents([(50, "ONE")]), scratch)
    rows = exact_dedup.mark_exact_copies(spark, path, f"{scratch}/state").collect()
    assert {r.doc_id: r.keep_id for r in rows if r.doc_id in (4, 50)} == {4: 50, 50: 50}


def edited(text: str, edits: int, draw: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words \
        else frozenset()


def plain_groups(texts: dict[int, str | None], least: int = 85) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    links = [(i, j) for i in texts for j in texts if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            least = min(label[i], label[j])
            changed |= label[i] != least or label[j] != least
            label[i] = label[j] = least
    return label


def test_near_copies_match_all_pairs_also_when_lists_and_clusters_are_split(
        documents, monkeypatch):
    draw = random.Random(8)
    texts = []
    passage = prose(999, 60)
    for seed in range(12):
        text = prose(seed, draw.randint(3, 400))
        texts.append(text)
        for _ in range(draw.randint(0, 7)):
            texts.append(edited(draw.choice([text, texts[-1]]), draw.randint(0, 5), draw))
    texts += [f"{passage} {prose(s, 20)}" for s in range(60, 72)] + ["Short  TEXT", "short\ntext"]
    draw.shuffle(texts)
    for list_rows, block_nodes, least in ((5_000, 1_000, 85), (2, 3, 85), (5_000, 1_000, 80)):
        expected = plain_groups(dict(enumerate(texts)), least)
        monkeypatch.setattr(near_dedup, "LIST_ROWS", list_rows)
        monkeypatch.setattr(near_dedup, "BLOCK_NODES", block_nodes)
        rows = near_dedup.group_near_copies(documents(texts), least).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert all(r.n_shingles == len(shingle_set(texts[r.doc_id])) for r in rows)


def test_parts_of_a_long_list_are_linked_through_leaders_that_join_others(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_ROWS", 2)
    # Each signature differs from the one before in so many places: half of the first 48 lie
    # between the third and the fourth, two in each run.
    free = [i for i in range(48) if i % 4 > 1]
    steps = [[], free[:8], free[8:16], [i for i in range(48) if i % 4 < 2], free[16:]]
    signature, signatures = np.zeros(64, dtype=np.int32), []
    for step in steps:
        signature[step] = 1
        signatures.append(signature.tolist())
    first, leader, member, other_member, other_leader = signatures
    by_part = defaultdict(list)
    for r in spark.range(200).select("id", F.pmod(F.xxhash64("id"), F.lit(3)).alias("p")).collect():
        by_part[r.p].append(r.id)
    a = by_part[0][0]
    b, c = [i for i in by_part[1] if i > a][:2]
    d, e = [i for i in by_part[2] if i > b][:2]
    nodes = spark.createDataFrame(
        [(a, first), (b, leader), (c, member), (d, other_leader), (e, other_member)],
        "node long, signature array<int>")
    groups = connected_components(near_dedup._candidate_links(nodes, 24)).collect()
    assert len(groups) == 5 and len({r.component for r in groups}) == 1


def test_near_copies_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("node", F.lit(1))
    rows = near_dedup.group_near_copies(docs).collect()
    assert len(rows) == len(odd_rows) and all(r.kept for r in rows)
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(odd_rows))
    assert near_dedup.group_near_copies(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_cost_no_text(documents):
    one, two, three, four = (prose(s, 40) for s in range(4))
    rows = [(None, one), (None, two), (None, two), (None, three), (5, three), (5, four), (3, four),
            (5, one[:20]), (None, ""), (None, ""), (None, None)]
    left = near_dedup.drop_near_copies(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted(
        [(None, one), (None, two), (5, three), (3, four), (5, one[:20]), (None, ""), (None, ""),
         (None, None)], key=str)


def without_repeats(texts: list, least: int) -> list[str]:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    return ["\n".join(line for line in (text or "").split("\n")
                      if len(holders.get(key(line), ())) < least or max(holders[key(line)]) == i)
            for i, text in texts]


def test_repeated_lines_stay_in_the_last_document(documents):
    draw = random.Random(5)
    lines = [prose(s, 12) for s in range(30)] + ["short", "", " \t", prose(77, 6)]
    vary = [str, str.upper, "  {}\t".format]
    texts = [(i, "\n".join(draw.choice(vary)(draw.choice(lines)) for _ in range(draw.randint(0, 9))))
             for i in range(60)]
    docs = documents(texts)
    batches = [docs.filter(F.col("doc_id") % 7 == b) for b in range(7)]
    rows = (line_dedup.drop_repeated_lines(docs, batches, fanout=2).orderBy("doc_id").collect())
    assert [r.text for r in rows] == without_repeats(texts, 5)
    assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) or r.text == "" for r in rows)


def test_repeated_lines_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("n_lines", F.lit("old"))
    left = line_dedup.drop_repeated_lines(docs, [docs])
    assert sorted(r.text for r in left.collect()) == sorted(t or "" for _, t in odd_rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0), [docs.limit(0)]).count() == 0
    assert line_dedup.drop_repeated_lines(docs, []).count() == len(odd_rows)


def test_a_long_log_of_repeated_lines(spark, documents):
    """Every line of a log stands in five other documents, but for one in a thousand."""
    log = [f"2024-01-01 worker {i:08d} started its task" for i in range(60_000)]
    common = [line for i, line in enumerate(log) if i % 1_000]
    docs = documents([(i, "\n".join(common)) for i in range(1, 6)] + [(0, "\n".join(log))])
    batches = [docs.filter("doc_id > 2"), docs.filter("doc_id < 3")]
    left = line_dedup.drop_repeated_lines(docs, batches)
    rows = {r.doc_id: r for r in left.collect()}
    assert rows[0].text.split("\n") == log[::1_000] and rows[0].n_dropped == len(common)
    assert all(rows[i].text == "" and rows[i].n_dropped == len(common) for i in range(1, 5))
    assert rows[5].n_dropped == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_runs")]


def test_repeated_ids_with_texts_of_their_own_lose_the_right_lines(documents):
    common, own = prose(1, 12), [prose(s, 12) for s in range(2, 5)]
    rows = [(None, f"{common}\n{own[0]}"), (None, f"{own[1]}\n{common}"), (1, common),
            (1, f"{own[2]}\n{own[2]}\n{common}"), (9, common)]
    docs = documents(rows)
    left = sorted(r.text for r in line_dedup.drop_repeated_lines(docs, [docs]).collect())
    assert left == sorted(["", own[0], own[1], f"{own[2]}\n{own[2]}", common])


def test_exact_copies_of_an_empty_table(spark, documents, scratch):
    path = stored(documents(["one"]).limit(0), scratch)
    assert exact_dedup.mark_exact_copies(spark, path).count() == 0
