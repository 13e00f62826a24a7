"""Revenue reports on small hand-built rows; all clients and invoices are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billwise.operators import revenue

CLIENTS = "client_id string, client_name string"
JUDGED = ("feed string, file_name string, line_no bigint, landed_at timestamp, invoice_id string, "
          "client_id string, start_date date, total decimal(18,2), bad_client_id boolean, "
          "bad_invoice_id boolean, bad_name boolean, kept boolean")


def _line(feed, no, invoice, client, total, landed=1, month=1, bad_id=False, bad_name=False):
    return (feed, f"{feed}.csv", no, dt.datetime(2024, landed, 5), invoice, client,
            month and dt.date(2024, month, 3), None if total is None else Decimal(total), bad_id,
            False, bad_name, not bad_id and not bad_name)


def test_concentration_ranks_across_ranges(spark):
    totals = [(f"A{i:05d}", "Ann Lee", Decimal((i * 37) % 50 - 10)) for i in range(200)]
    df = spark.createDataFrame(totals, CLIENTS + ", total decimal(38,2)").repartition(5)
    rows = sorted(revenue.revenue_concentration(df).collect())
    expected = sorted(totals, key=lambda r: (-r[2], r[0]))
    everything, running = sum(t[2] for t in totals), Decimal(0)
    for position, (row, (client, _, total)) in enumerate(zip(rows, expected, strict=True), 1):
        running += total
        assert (row.position, row.client_id, row.cumulative_total) == (position, client, running)
        assert abs(row.cumulative_share - float(running / everything)) < 1e-12


def test_concentration_without_revenue(spark):
    totals = [("A00001", "Ann Lee", Decimal(5)), ("A00002", "Bo Ek", Decimal(-5))]
    df = spark.createDataFrame(totals, CLIENTS + ", total decimal(38,2)")
    assert {r.cumulative_share for r in revenue.revenue_concentration(df).collect()} == {None}
    assert revenue.revenue_concentration(df.limit(0)).count() == 0


def test_every_line_has_one_outcome(spark):
    lines = [
        _line("a", 1, "I1", None, None), _line("a", 2, "I1", None, "10"),
        _line("b", 1, "I1", "A00001", "12"),         # superseded, but names the client
        _line("a", 3, None, None, "-4"), _line("b", 2, None, None, "6"),
        _line("a", 4, "I2", "A00009", "7"), _line("a", 5, "I3", "A00002", "8"),
        _line("b", 3, "x", "A00001", "9", bad_id=True, bad_name=True),
        _line("b", 4, "I4", "A00001", None, bad_name=True),
    ]
    judged = spark.createDataFrame(lines + lines[:4], JUDGED)
    clients = spark.createDataFrame([("A00001", "Ann Lee"), ("A00002", None)], CLIENTS)
    rows = revenue.revenue_reconciliation(judged, clients).collect()
    assert {(r.feed, r.outcome): (r.lines, int(r.amount)) for r in rows} == {
        ("a", "no_amount"): (1, 0), ("a", "billed"): (1, 10), ("b", "superseded"): (2, 18),
        ("a", "unmatched"): (3, 11), ("b", "bad_id"): (1, 9), ("b", "bad_name"): (1, 0)}


def test_restatements_follow_landings(spark):
    judged = spark.createDataFrame([
        _line("b", 1, "I1", None, "10", landed=2, month=1),
        _line("a", 1, "I1", None, "15", landed=4, month=2),   # later, but takes precedence
        _line("a", 2, "I2", None, None, landed=3, month=1),
        _line("a", 3, "I3", None, "99", landed=2, month=None),
    ], JUDGED)
    months = ["2024-02", "2024-03", "2024-04", "2024-05"]
    rows = revenue.revenue_as_of_landing(judged, months).collect()
    assert {(r.as_of_month[-1], r.year_month[-1]): (r.invoices, int(r.total)) for r in rows} == {
        ("2", "1"): (1, 10), ("3", "1"): (2, 10), ("4", "1"): (1, 0), ("4", "2"): (1, 15),
        ("5", "1"): (1, 0), ("5", "2"): (1, 15)}


def test_shared_names_are_not_guessed(spark):
    clients = spark.createDataFrame([("A00001", "Ann Lee"), ("A00002", "Bo Ek"),
                                     ("A00003", "Bo Ek"), ("A00004", None)], CLIENTS)
    lines = spark.createDataFrame([
        ("f", 1, "INV-1", None, " ANN lee\t", "5"), ("f", 2, "NA", "Z99999", "bo ek", "x"),
        ("f", 3, "INV-3", " A00001 ", "Ann Lee", "5"), ("f", 4, None, "a00001", None, None),
        ("f", 1, "INV-1", None, " ANN lee\t", "5"),
    ], "file_name string, line_no bigint, doc string, acct string, payer string, total string")
    rows = revenue.recover_clients_by_payer(lines, clients).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "INV-1", "Ann Lee", 1, "A00001", Decimal("5.00")),
        (2, None, "Bo Ek", 2, None, None), (4, None, None, 0, None, None)]


def test_forecast_is_the_median_month(spark):
    rows = [("A00001", "Ann Lee", m, Decimal(i)) for i, m in enumerate(revenue.HISTORY)]
    rows += [("A00001", "Ann Lee", "2026-01", Decimal(10**6)),
             ("A00002", "Bo Ek", "2025-12", Decimal(50)), ("A00003", "Cy Orr", "2023-12", Decimal(1))]
    monthly = spark.createDataFrame(rows, CLIENTS + ", year_month string, total decimal(38,2)")
    got = {(r.client_id, r.year_month): r.predicted_total
           for r in revenue.client_revenue_forecast(monthly).collect()}
    assert got == {(c, m): value for c, value in (("A00001", 11.5), ("A00002", 0.0))
                   for m in revenue.FORECAST}
