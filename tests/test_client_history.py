"""Billing levels against trying every split, and retention of a few clients."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from billwise.operators.client_history import (client_retention_cohorts, client_revenue_breaks,
                                               level_stretches)


def every_split(series: list[float]) -> list[int]:
    size = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2
    found = []
    for cuts in range(size):
        for ends in combinations(range(1, size), cuts):
            parts = np.split(np.array(series), ends)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts)
            found.append((cost + len(parts) * 2 * math.log(size) * noise, len(parts), ends))
    least = min(cost for cost, _, _ in found)
    _, ends = min((n, ends) for cost, n, ends in found if cost <= least * (1 + 1e-9) + 1e-12)
    return [e - 1 for e in ends] + [size - 1]


def test_stretches_equal_trying_every_split():
    draw = random.Random(4)
    series = [[draw.choice([0, 10, 10.1, 90]) for _ in range(8)] for _ in range(60)]
    series += [[0] * 8, [0.1] * 8, [1, 1, 1, 1, 9, 9, 9, 9], [0, 0, 0, 5, 0, 0, 0, 0],
               [5, 0, 0, 0, 0, 0, 0, 5], [1e7 + i % 2 for i in range(8)]]
    series += [[level + draw.gauss(0, 5) for level in (50, 50, 50, 200, 200, 90, 90, 90)]
               for _ in range(40)]
    assert level_stretches(np.array(series, float)) == [every_split(s) for s in series]


MONTHS = "client_id string, client_name string, year_month string, total decimal(38,2)"


def test_breaks_cover_all_months_and_skip_clients_without_any(spark):
    rows = [("A", "Ann", f"2024-{m:02}", m > 6 and 500 or 100) for m in range(1, 13)]
    rows += [("B", "Bob", "2023-12", 7), ("C", "Cy", "2025-01", 0)]
    table = spark.createDataFrame(rows, MONTHS.replace("decimal(38,2)", "int"))
    got = client_revenue_breaks(table, "2024-01", "2024-12").collect()
    assert sorted(map(tuple, got)) == [("A", "Ann", "2024-01", "2024-06", 100.0),
                                       ("A", "Ann", "2024-07", "2024-12", 500.0)]
    assert client_revenue_breaks(table.limit(0)).count() == 0


def test_retention_counts_clients_that_return(spark):
    rows = [("A", "a", "2023-11", 5), ("A", "a", "2024-02", -2), ("B", "b", "2023-11", 1),
            ("C", "c", "2024-02", 0)]
    table = spark.createDataFrame(rows, MONTHS.replace("decimal(38,2)", "int"))
    got = sorted(map(tuple, client_retention_cohorts(table).collect()))
    assert got == [("2023-11", 0, 2, 2, 1.0, 6), ("2023-11", 3, 2, 1, 0.5, -2),
                   ("2024-02", 0, 1, 1, 1.0, 0)]
