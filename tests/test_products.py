"""Product reports over a few made-up invoice items."""

from __future__ import annotations

import datetime as dt

from billwise.operators.products import product_revenue, products_bought_together

ITEMS = "file_name string, line_no long, doc string, sku string, qty string, amount string"


def test_products_bought_together(spark):
    rows = [("1", "a"), ("1", " A"), ("1", "b"), ("2", "A"), ("2", "B"), ("2", "c"), ("3", "c"),
            (None, "a"), ("4", None), ("NA", "b")]
    items = spark.createDataFrame([("f", n, *r, "1", "1") for n, r in enumerate(rows)], ITEMS)
    got = products_bought_together(items)
    assert {tuple(r) for r in got.collect()} == {
        ("A", "B", 2, 1.5), ("A", "C", 1, 0.75), ("B", "C", 1, 0.75)}
    assert products_bought_together(items.limit(0)).count() == 0


def test_product_revenue_keeps_items_without_invoice_or_product(spark):
    rows = [(2, "1", "a", "2", "5.00"), (2, "1", "a", "2", "5.00"), (3, "1", "A", "2.5", "1,0"),
            (4, "2", "a", "3", "-1"), (5, None, "a", "1", "4"), (6, "9", None, None, None)]
    invoices = spark.createDataFrame([("1", dt.date(2026, 1, 5)), ("2", dt.date(2026, 1, 9)),
                                      (None, dt.date(2026, 2, 9))], "invoice_id string, start_date date")
    listed = spark.createDataFrame([("p", 3, "A", "Late", "TRAY"), ("p", 2, "a ", "Early", None)],
                                   "file_name string, line_no long, sku string, title string, category string")
    got = product_revenue(spark.createDataFrame([("f", *r) for r in rows], ITEMS), invoices, listed)
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("2026-01", "A", "Early", "tray", "5", "4.00", "2"),
        ("None", "A", "Early", "tray", "1", "4.00", "0"),
        ("None", "None", "None", "None", "0", "0.00", "1")}
