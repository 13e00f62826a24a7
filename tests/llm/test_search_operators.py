"""Personal data, licence notices and benchmark leaks against plain Python searches."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from billwise.llm import decontaminate, licenses, pii

from made_up_texts import prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(c), 10)) if i % 2 else int(c)
               for i, c in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text: str | None) -> list[str]:
    found = [(m.start(), order, m.end(), kind) for order, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_personal_data_spans_match_plain_patterns(documents):
    # Made-up addresses and numbers, some joined or malformed on purpose.
    parts = ["a.b@c.example.com", "a@b.c_d@e.f", "x@y", "@z.w", "1.2.3.4", "1.2.3.4.5.6.7.8",
             "300.1.1.1", "0001.2.3.004", "4111 1111 1111 1111", "4111111111111112", "é4111-1111",
             "+1 (235) 555-3833", "+12", "+1 2 3 4 5 6 7 8 9", "ü", "\n", "- -", "1", "+", " .",
             "a@b.c@d.e.f", "5500-0000-0000-0004 12"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts + [" "] * 8, k=draw.randint(1, 14))) for _ in range(300)]
    base = F.filter("spans", lambda s: s["order"] < len(pii.BASE_KINDS))
    rows = (pii.find_personal_data(documents(texts))
            .select("doc_id", pii.spans_as_text(base).alias("found")).collect())
    assert {r.doc_id: r.found for r in rows} == {i: ",".join(spans(t))
                                                 for i, t in enumerate(texts)}


def test_bank_accounts_need_a_checksum_and_some_kinds_need_context(documents):
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB82 WEST 1234 5698 7654 33 now",
             "social number 123-45-6789", "part 123-45-6789"]
    rows = pii.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["iban"], [], ["ssn"], []]


def test_bank_accounts_before_any_text_and_context_before_other_numbers(documents):
    # Made-up numbers, and account numbers from public examples of the format.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    texts = [f"{british} Please", f"to {british} BIC ABCD", f"to {british} 500 EUR",
             f"é {british} {german} {german}", f"SE12 {british}", f"{british}X",
             "SSN: 123-45-6789, 234-56-7890"]
    rows = pii.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    found = [[t[s.start:s.end] for s in r.spans if s.kind in ("iban", "ssn")]
             for t, r in zip(texts, rows)]
    assert found == [[british], [british], [british], [british, german, german], [british], [],
                     ["123-45-6789", "234-56-7890"]]


def test_personal_data_in_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("spans", F.lit("old"))
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == len(odd_rows) and not any(r.spans for r in rows)
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_licence_places_match_a_plain_search(documents, odd_rows):
    words = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "license", "and",
             "é", "license,", "gnu general public license", "MIT-License", "cc_by", "x1"]
    draw = random.Random(2)
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(200)]
    rows = licenses.find_licences(documents(texts)).collect()
    for row in rows:
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        expected = sorted(
            (i, t.label) for t in licenses.BASE_TEMPLATES for i in range(len(tokens))
            if tokens[i:i + len(t.key.split())] == t.key.split())
        assert [(p.start, p.label) for p in row.places if p.base] == expected
        assert row.n_words == len(tokens)
    odd = licenses.find_licences(documents(odd_rows)).collect()
    assert len(odd) == len(odd_rows) and not any(r.places for r in odd)


def test_longer_notices_may_lack_a_few_words(documents):
    text = ("Redistribution and use in source and binary forms, with or without any "
            "modification, are permitted")
    row = licenses.find_licences(documents([text, "binary forms"])).orderBy("doc_id").first()
    assert {p.label for p in row.places} == {"bsd"}


def test_titles_and_tags_name_licences(documents):
    texts = ["# SPDX-License-Identifier: Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later",
             "under a Creative Commons Attribution 4.0 licence",
             "GNU GENERAL PUBLIC LICENSE\nVersion 2",
             "Apache License\n  Version 2.0, January 2004", "a creative attribution of commons"]
    rows = {r.doc_id: {p.label for p in r.places}
            for r in licenses.find_licences(documents(texts)).collect()}
    assert [rows[i] for i in range(6)] == [
        {"apache-2.0"}, {"gpl-3.0"}, {"cc-by"}, {"gpl", "gpl-2.0"}, {"apache", "apache-2.0"}, set()]
    assert licenses.find_licences(documents(texts).limit(0)).count() == 0


def distance(pattern: str, text: str) -> int:
    above = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        row = [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
        above = row
    return min(above)


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(3)
    for _ in range(400):
        pattern = "".join(draw.choices("abc", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc", k=draw.randint(0, 60)))
        assert decontaminate.least_distance(pattern, text, 200) == distance(pattern, text)


def test_leaks_are_found_with_edits_and_in_blocks(spark, documents, odd_rows):
    items = [prose(i, 30) for i in range(100, 106)]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    edited = items[1][:40] + "#" + items[1][44:90] + "zz" + items[1][90:]
    changed = " ".join(w if i % 3 else "other" for i, w in enumerate(items[2].split()))
    docs = documents(odd_rows + [
        (20, f"{prose(7, 50)}\n{items[0].upper()}! {prose(8, 20)}"), (21, edited), (22, changed),
        (23, f"{items[3]} {items[4]}"), (24, items[5][:60]), (25, "too short")])
    for block_chars in (10 ** 6, 200):
        rows = decontaminate.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == {(20, 0), (21, 1), (23, 3), (23, 4),
                                                         (25, 92)}
        left = decontaminate.drop_leaked(docs, benchmark, block_chars=block_chars)
        assert left.count() == docs.count() - 4 and left.columns == docs.columns
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_match_as_whole_words_and_long_ones_need_no_spaces(spark, documents):
    chinese = "水在标准大气压下的沸点是多少摄氏度请选择正确的答案"
    items = ["Who wrote Hamlet?", "art", "北京大学", chinese]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = documents(["Q: who wrote  Hamlet? A: ...", "party start", "the art.", "我在北京大学学习",
                      f"问题{chinese.replace('标', '准')}完", "who wrote Hamlets"])
    rows = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == {(0, 0, 0), (2, 1, 0), (3, 2, 0),
                                                              (4, 3, 1)}


def test_leaks_equal_comparing_every_item_with_every_document(spark, documents):
    # Few letters, so that items also stand inside of longer words and close to each other.
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("ab", k=draw.randint(1, 3)))
    items = [" ".join(word() for _ in range(draw.choice([1, 4, 12, 25]))) for _ in range(60)]
    items.append("is it a or an")
    texts = ["this it a or another"]
    for item in items * 2:
        letters = list(item)
        for _ in range(draw.randint(0, 4)):
            letters[draw.randrange(len(letters))] = draw.choice(["", "a", "bb", " "])
        before, after = draw.choice(["", " ", ". "]), draw.choice(["", "! "])
        texts.append(word() + before + "".join(letters) + after + word())
    expected = set()
    for doc_id, text in enumerate(texts):
        plain = f" {' '.join(re.findall('[a-z]+', text))} "
        for item_id, item in enumerate(items):
            edits = distance(f" {item} ", plain)
            if edits <= int(0.06 * len(item)):
                expected.add((doc_id, item_id, edits))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontaminate.find_leaks(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(d, i) for d, i, _ in expected}
    assert len(rows) == len(expected) > 300
