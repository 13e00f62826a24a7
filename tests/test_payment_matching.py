"""Payments matched to invoices, against trying every invoice. All names and memos are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from billwise.operators.payment_matching import client_outstanding, match_payments
from test_payers import edits, misspelt, plain

MODEL = ("client_id string, client_name string, invoice_id string, start_date date, "
         "total decimal(18,2), shipment_type string")
PAYMENTS = ("file_name string, line_no long, booked string, payer string, amount string, "
            "memo string")
ORDERS = "file_name string, column_name string, separator string, date_order string"


def test_payments_equal_trying_every_invoice(spark):
    draw = random.Random(3)
    start = dt.date(2025, 10, 1)
    names = {f"C{i}": name for i, name in enumerate(["Ann Bo", "Ana Bo", "Kel Marn", None, "Tor Vex"])}
    invoices = []
    for i in range(120):
        client = draw.choice([*names, None])
        invoices.append((client, names.get(client), f"INV-{i:07}",
                         draw.choice([None] + [start + dt.timedelta(days=draw.randrange(300))] * 9),
                         draw.choice([None, Decimal("5.00")] + [Decimal(n) for n in range(20, 40)]),
                         None))
    invoices.append(("C0", "Ann Bo", None, start, Decimal(7), None))
    payments, expected = [], {}
    for n in range(400):
        day = start + dt.timedelta(days=draw.randrange(400))
        payer = misspelt(draw, draw.choice(["ANN BO", "kel marn", "Tor Vex", "Zed Oo"]))
        payer = draw.choice([payer] * 9 + [None])
        amount = draw.choice([None, "7", "5.00"] + [str(a) for a in range(20, 40)])
        known = f"inv-{draw.randrange(140):07}"
        memo = draw.choice([None, "thanks", f"{known}.", f"x{known}", f"{known}1",
                            f"INV-9999999 {known.upper()}, INV-0000001"])
        payments.append(("p.csv", n, f"{day:%B} {day.day}, {day.year}", payer, amount, memo))
        by_id = {i[2]: i for i in invoices if i[2]}
        named = [m for m in re.findall(r"(?<![A-Z0-9])INV-[A-Z0-9]{7}(?![A-Z0-9])",
                                       (memo or "").upper()) if m in by_id]
        fits = [i[2] for i in by_id.values() if amount and payer and plain(payer) and i[1]
                and i[3] and i[4] == Decimal(amount) and 0 <= (day - i[3]).days <= 150
                and edits(plain(payer), plain(i[1])) <= 2]
        found = ("reference", named[0]) if named else ("payer", fits[0]) if len(fits) == 1 else None
        expected[n] = (day, *found, by_id[found[1]][0]) if found else (day, None, None, None)
    got = match_payments(spark.createDataFrame(payments, PAYMENTS),
                         spark.createDataFrame([], ORDERS), spark.createDataFrame(invoices, MODEL))
    rows = got.collect()
    assert len(rows) == len(payments)
    assert {r.line_no: (r.booked, r.matched_by, r.invoice_id, r.client_id) for r in rows} == expected
    assert {how for _, how, _, _ in expected.values()} == {"reference", "payer", None}


def test_numeric_dates_follow_their_file(spark):
    payments = [("d", 1, "05/06/2026"), ("d", 2, "06/25/2026"), ("m", 1, "05/06/2026"),
                ("m", 2, "2026-03-04"), ("m", 3, "March 4, 2026"), ("m", 4, "Marchen 4, 2026"),
                ("m", 5, None), ("m", 6, "May 4, 2026")]
    got = match_payments(
        spark.createDataFrame([(*p, None, None, None) for p in payments], PAYMENTS),
        spark.createDataFrame([("d", "booked", "/", "day"), ("m", "booked", "/", "month")], ORDERS),
        spark.createDataFrame([], MODEL))
    assert {(r.file_name, r.line_no): str(r.booked) for r in got.collect()} == {
        ("d", 1): "2026-06-05", ("d", 2): "None", ("m", 1): "2026-05-06", ("m", 2): "2026-03-04",
        ("m", 3): "2026-03-04", ("m", 4): "None", ("m", 5): "None", ("m", 6): "2026-05-04"}


def test_outstanding_by_age(spark):
    day = lambda ago: dt.date(2026, 8, 31) - dt.timedelta(days=ago)
    invoices = [("A", "a", "1", day(-5), 10, None), ("A", "a", "2", day(31), 20, None),
                ("A", "a", "3", day(90), -5, None), ("A", "a", "4", day(91), 40, None),
                ("A", "a", "5", dt.date(2025, 9, 30), 80, None), ("A", "a", None, day(1), 9, None),
                ("B", None, "6", day(1), 9, None), ("C", "c", "7", day(30), 3, None)]
    paid = [("1", 4), ("1", 4), ("2", 25), ("4", None), ("5", 80), ("7", 3), (None, 6)]
    got = client_outstanding(spark.createDataFrame(paid, "invoice_id string, amount int"),
                             spark.createDataFrame(invoices, MODEL.replace("decimal(18,2)", "int")))
    assert sorted(map(tuple, got.collect())) == [("A", "a", 65, 33, 32, 2, -5, -5, 40),
                                                 ("C", "c", 3, 3, 0, 0, 0, 0, 0)]
