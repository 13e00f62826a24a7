"""Misspelt payer names and invoices billed twice, against comparing all with all."""

from __future__ import annotations

import datetime
import random
import re

from billwise.operators.double_billing import double_billed_invoices
from billwise.operators.payers import close_names, match_payer_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name: str) -> str:
    return re.sub("[^A-Za-z ]", "", name).strip(" ").lower()


def misspelt(draw: random.Random, name: str) -> str:
    letters = list(name)
    for _ in range(draw.randint(0, 3)):
        at = draw.randrange(len(letters) + 1)
        letters[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "e"])
    return "".join(letters)


def test_payers_equal_comparing_every_name(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcde", k=draw.randint(1, 6)))
    names = [f"{word()} {word()}" for _ in range(60)] + ["long " * 60 + "name", "ONeil Ab", None]
    clients = [(f"C{i:05}", n) for i, n in enumerate(names + names[:5])]
    payers = [misspelt(draw, n) for n in names if n for _ in range(4)]
    payers += [None, "", "N/A", " . ", "a", "O'NEIL  ab", "\tONeil, Ab "]
    known = [(i, plain(n)) for i, n in clients if n]
    expected = {}
    for payer in {plain(p.strip()) for p in payers if p not in (None, "N/A")} - {""}:
        near = min(edits(payer, n) for _, n in known)
        found = [i for i, n in known if near <= 2 and edits(payer, n) == near]
        expected[payer] = (near if found else None, len(found),
                           found[0] if len(found) == 1 else None)
    got = match_payer_names(spark.createDataFrame([(p,) for p in payers], "payer string"),
                            spark.createDataFrame(clients, "client_id string, client_name string"))
    assert {r.payer_name: (r.distance, r.candidates, r.client_id) for r in got.collect()} == expected


def test_forms_of_names_are_not_broadcast(spark):
    wanted = spark.createDataFrame([("ann bea",)], "payer_name string")
    known = spark.createDataFrame([("anne bee",)], "client_name string")
    pairs = close_names(wanted, known)
    assert [tuple(r) for r in pairs.collect()] == [("ann bea", "anne bee", 2)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_double_billed_invoices_equal_comparing_every_pair(spark):
    draw = random.Random(9)
    start = datetime.date(1969, 12, 20)
    rows = [(f"INV-{i:07}", draw.choice(["A", "A", "B", None]), start + datetime.timedelta(
        days=draw.randrange(40)), draw.choice([0, 5])) for i in range(150)]
    rows += [(None, "A", start, 5), ("INV-X", "A", None, 5), ("INV-Y", "A", start, None)]
    fields = "invoice_id string, client_id string, start_date date, total long"
    full = sorted([r for r in rows if None not in r], key=lambda r: (r[2], r[0]))
    expected = [(a[0], b[0], a[1], a[3], (b[2] - a[2]).days) for i, a in enumerate(full)
                for b in full[i + 1:] if a[1::2] == b[1::2] and (b[2] - a[2]).days <= 7]
    got = double_billed_invoices(spark.createDataFrame(rows, fields))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
