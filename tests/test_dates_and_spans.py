"""Date order per file and distinct clients per span of months, against plain counts."""

from __future__ import annotations

import datetime
import random

from billwise.operators.client_spans import distinct_clients_any_span, monthly_client_sketches
from billwise.operators.date_order import date_order_by_file


def real(year: str, month: str, day: str):
    full = int(year) + (0 if len(year) == 4 else 1900 if int(year) >= 69 else 2000)
    try:
        return datetime.date(full, int(month), int(day))
    except ValueError:
        return None


def test_date_order_equals_plain_counts(spark):
    draw = random.Random(4)
    rows, expected = [], {}
    for f in range(12):
        for mark in "/-":
            top = draw.choice([(12, 31), (31, 12), (12, 12), (31, 31)])
            counts, changed = {"month_only": 0, "day_only": 0, "both": 0}, 0
            for _ in range(draw.randint(0, 12)):
                a, b = str(draw.randint(1, top[0])), f"{draw.randint(1, top[1]):02}"
                year = draw.choice(["2024", "71", "30"] if mark == "/" else ["2024", "1999"])
                rows.append((f"f{f}", "day", f" {a}{mark}{b}{mark}{year}"))
                month_first, day_first = real(year, a, b), real(year, b, a)
                if month_first or day_first:
                    counts["both" if month_first and day_first else
                           "month_only" if month_first else "day_only"] += 1
                    changed += month_first != day_first
            if sum(counts.values()):
                usual = "month" if mark == "/" else "day"
                more = counts["day_only"] - counts["month_only"]
                order = "day" if more > 0 else "month" if more < 0 else usual
                expected[f"f{f}", mark] = (*counts.values(), order, changed * (order != usual))
    rows += [("f0", "other", v) for v in (None, "", "2024-01-02", "1-2-24", "99/99/2024", "x")]
    got = date_order_by_file(spark.createDataFrame(
        rows, "file_name string, column_name string, value string")).collect()
    assert {(r.file_name, r.separator): (r.month_only, r.day_only, r.both, r.date_order, r.changed)
            for r in got} == expected


def test_spans_count_clients_once(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, *"abcdefgh"]), datetime.date(2024, draw.choice([1, 2, 5, 11]), 3))
            for _ in range(25)] + [("z", None)]
    sketches = monthly_client_sketches(
        spark.createDataFrame(rows, "client_id string, start_date date"))
    full = [(c, f"{d:%Y-%m}") for c, d in rows if c and d]
    months = sorted({m for _, m in full})
    assert {(r.first_month, r.last_month): r.clients
            for r in distinct_clients_any_span(sketches).collect()} == {
        (a, b): len({c for c, m in full if a <= m <= b}) for a in months for b in months if a <= b}
    assert distinct_clients_any_span(sketches.limit(0)).count() == 0
