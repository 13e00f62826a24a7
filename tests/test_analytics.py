"""Analyses on small hand-built billing models, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from billwise.operators import analytics as A
from billwise.operators import approx
from billwise.operators.linking import shared_name_client_groups

SCHEMA = ("client_id string, client_name string, invoice_id string, start_date date, "
          "total decimal(18,2), shipment_type string")


def _invoices(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _billing(spark, rows):
    """The rows as invoices and as one row per client."""
    rows = _invoices(spark, rows)
    return rows.drop("client_name"), rows.select("client_id", "client_name").distinct()


def test_growth_compares_with_previous_billed_month(spark):
    m = _billing(spark, [
        ("A00001", "Acme Llc", "INV-0000001", dt.date(2024, 1, 5), Decimal("100"), "GROUND"),
        ("A00001", "Acme Llc", "INV-0000002", dt.date(2024, 3, 5), Decimal("150"), "GROUND"),
        ("A00002", "Beta Co", "INV-0000003", dt.date(2024, 2, 5), Decimal("0"), "GROUND"),
        ("A00002", "Beta Co", "INV-0000004", dt.date(2024, 4, 5), Decimal("10"), "GROUND"),
        ("A00002", "Beta Co", "INV-0000005", dt.date(2023, 12, 31), Decimal("999"), "GROUND"),
        ("A00003", None, "INV-0000006", dt.date(2024, 4, 5), Decimal("10"), "GROUND"),
        (None, None, "INV-0000007", dt.date(2024, 4, 5), Decimal("10"), "GROUND"),
    ])
    rows = [tuple(r) for r in A.monthly_growth(*m).collect()]
    assert rows == [
        ("A00001", "Acme Llc", "2024-01", Decimal("100.00"), Decimal("0.00"), 0.0),
        ("A00001", "Acme Llc", "2024-03", Decimal("150.00"), Decimal("50.00"), 50.0),
        ("A00002", "Beta Co", "2024-02", Decimal("0.00"), None, None),
        ("A00002", "Beta Co", "2024-04", Decimal("10.00"), Decimal("10.00"), None),
    ]
    each = [tuple(r)[4:] for r in A.monthly_growth(*m, first_period="each_key").collect()]
    assert each[2] == (Decimal("0.00"), 0.0)


def test_growth_rises_and_falls(spark):
    m = _billing(spark, [
        ("A00001", "Acme Llc", f"INV-000000{i}", dt.date(2024, i, 1), Decimal(t), "GROUND")
        for i, t in ((1, "1000.00"), (2, "1250.00"), (3, "1000.00"))
    ])
    rows = A.monthly_growth(*m).collect()
    assert [r.mom_delta for r in rows] == [Decimal("0.00"), Decimal("250.00"), Decimal("-250.00")]
    assert [round(r.mom_growth_pct, 2) for r in rows] == [0.0, 25.0, -20.0]


def test_empty_model_gives_no_growth_rows(spark):
    assert A.monthly_growth(*_billing(spark, [])).count() == 0


def test_growth_reads_only_the_stored_months(spark, scratch):
    invoices, clients = _billing(spark, [
        ("A00001", "Acme Llc", "INV-0000001", dt.date(2024, 1, 5), Decimal("100"), "GROUND")])
    invoices.write.parquet(f"{scratch}/invoices")
    stored = spark.read.parquet(f"{scratch}/invoices")
    for growth in (A.monthly_growth(stored, clients), A.top_clients_growth(stored, clients)):
        assert growth.count() == 1
        assert growth.inputFiles() == []


def test_invoices_are_summed_before_names_are_joined(spark):
    m = _billing(spark, [
        ("A00001", "Acme Llc", "INV-0000001", dt.date(2024, 1, 5), Decimal("100"), "GROUND")])
    reports = (A.client_totals, A.discounted_totals, A.compare_scenarios, A.savings_rate_sweep,
               A.reclassification_savings, A.monthly_client_totals, A.client_scorecard)
    for report in reports:
        plan = report(*m)._jdf.queryExecution().optimizedPlan().toString()
        below_join = plan[plan.index("Join Inner"):]
        assert "sum(" in below_join, report.__name__
        assert "sum(" not in plan[:plan.index("Join Inner")], report.__name__


def test_distinct_clients_per_month_are_near_exact(spark):
    m = _invoices(spark, [(f"C{i % 3000}", None, None, dt.date(2024, 1 + i % 2, 1), None, None)
                          for i in range(9000)] + [(None, None, None, None, None, None)])
    got = {r.year_month: r.clients for r in approx.approx_distinct_clients_by_month(m).collect()}
    assert set(got) == {"2024-01", "2024-02"}
    assert all(abs(n - 1500) <= 75 for n in got.values())


def test_savings_views_and_zero_totals(spark):
    m = _billing(spark, [
        ("A00001", "Acme Llc", "INV-0000001", None, Decimal("1000000"), "2DAY"),
        ("A00002", "Beta Co", "INV-0000002", None, Decimal("100"), "EXPRESS"),
        ("A00003", "Gamma Co", "INV-0000003", None, None, "EXPRESS"),
        ("A00004", "Delta Co", "INV-0000004", None, Decimal("-50"), "GROUND"),
        ("A00004", "Delta Co", "INV-0000005", None, Decimal("50"), "2DAY"),
    ])
    savings = {r.client_id: r for r in A.reclassification_savings(*m).collect()}
    assert savings["A00001"].savings == Decimal("500000.000")
    assert savings["A00001"].percent_savings == 50.0
    assert savings["A00002"].savings == Decimal("20.000")
    assert savings["A00003"].old_total == Decimal("0.000")
    assert savings["A00003"].percent_savings is None
    assert savings["A00004"].percent_savings is None
    assert A.savings_over_percent(A.reclassification_savings(*m)).count() == 0
    assert A.savings_over_amount(A.reclassification_savings(*m)).count() == 0


def test_top_breaks_ties_by_smaller_client_id(spark):
    m = _billing(spark, [(f"A0000{i}", f"Client {chr(65 + i)}", f"INV-000000{i}", None,
                        Decimal("10"), "GROUND") for i in range(7, 0, -1)])
    assert [r.client_id for r in A.top(A.client_totals(*m)).collect()] == \
        ["A00001", "A00002", "A00003", "A00004", "A00005"]


def test_rate_sweep_matches_single_scenarios(spark):
    m = _billing(spark, [
        ("A00001", "Acme Llc", "INV-0000001", None, Decimal("12.35"), "FREIGHT"),
        ("A00001", "Acme Llc", "INV-0000002", None, Decimal("10.01"), "EXPRESS"),
        ("A00002", "Beta Co", "INV-0000003", None, Decimal("7.77"), "2DAY"),
    ])
    sweep = {(r.scenario, r.client_id): r for r in A.savings_rate_sweep(*m).collect()}
    for name, rates in A.RATE_SCENARIOS.items():
        for r in A.reclassification_savings(*m, rates).collect():
            assert sweep[(name, r.client_id)].discounted_total == r.discounted_total


def test_heavy_hitters_match_exact_shares(spark):
    rng = random.Random(7)
    ids = ["HOT"] * 3000 + [f"C{i}" for i in range(2000)] + [rng.choice(["W1", "W2"]) for _ in range(400)]
    rng.shuffle(ids)
    m = _invoices(spark, [(c, "X Y", None, None, None, None) for c in ids]).repartition(6)
    got = {r.client_id: r.share for r in approx.approx_heavy_hitter_clients(m, k=50).collect()}
    n = len(ids)
    exact = {c: ids.count(c) / n for c in set(ids)}
    for c, share in exact.items():
        if share >= 0.01:
            assert c in got and abs(got[c] - share) <= 0.1 * share
        if share < 0.009:
            assert c not in got


def test_quantiles_are_within_rank_bounds(spark):
    totals = [Decimal(i) / 100 for i in range(1, 5001)]
    m = _invoices(spark, [("A00001", "X Y", None, None, t, "GROUND") for t in totals])
    row = approx.approx_invoice_total_quantiles(m).first()
    ranked = sorted(totals)
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank = ranked.index(value) + 1
        assert abs(rank - q * len(ranked)) <= 0.01 * len(ranked) + 1


def test_linked_groups_match_brute_force(spark):
    rows = [("f.csv", i, cid, name) for i, (cid, name) in enumerate([
        ("A1", "Acme Llc"), ("A2", "Acme Llc"), ("A2", "Beta Co"), ("A3", "Beta Co"),
        ("A4", "Solo Inc"), ("A5", "Gamma Co"), ("A6", "Gamma Co"), (None, "Acme Llc"),
        ("A7", None)])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, client_id string, "
                                        "client_name string")
    got = {(r.client_id, r.group_id, r.group_size)
           for r in shared_name_client_groups(lines).collect()}
    assert got == {("A1", "A1", 3), ("A2", "A1", 3), ("A3", "A1", 3),
                   ("A5", "A5", 2), ("A6", "A5", 2)}
