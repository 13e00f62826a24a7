"""The batch run writes every output, replaces the last run's and agrees with the reports."""

from __future__ import annotations

import os

from billwise.plans import catalog
from billwise.plans.refresh import folder_billing_model, full_refresh
from billwise.sources.csv_io import read_csv_text

REPORTS = {
    "Outputs/Landing_Manifest": catalog.landing_manifest,
    "Outputs/Ingest_Summary": catalog.ingest_summary,
    "Outputs/Invoices_Merged_Cleaned": catalog.merge_invoices,
    "Quarantine/Malformed_Lines": catalog.malformed_line_quarantine,
    "Analysis/Month_Per_Month_Invoice_Growth": catalog.monthly_growth,
    "Analysis/Savings_Over_50percent": catalog.savings_over_percent,
}


def test_refresh_writes_what_the_reports_return(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    full_refresh(spark, root, scratch)
    written = {f"{r.folder}/{r.output}": r.path for r in full_refresh(spark, root, scratch).collect()}
    assert len(written) == 16 and {*REPORTS, "Records/Clients", "Records/Invoices"} <= set(written)
    for name, report in REPORTS.items():
        expected = report(spark, root)
        got = read_csv_text(spark, written[name], expected.columns)
        assert got.count() == expected.count(), name
    records = catalog.landing_ingest(spark, root)
    for family in ("Clients", "Invoices"):
        expected = records.filter(records.family == family.lower())
        got = read_csv_text(spark, written[f"Records/{family}"], records.columns)
        as_text = expected.select([expected[c].cast("string") for c in expected.columns])
        assert got.exceptAll(as_text).count() == 0 and as_text.exceptAll(got).count() == 0


def test_folder_model_holds_the_regular_invoices(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    model = folder_billing_model(spark, root, scratch)
    regular = catalog.invoice_model(spark, root)
    assert model.columns == regular.columns
    assert model.count() == model.select("invoice_id").distinct().count()
    assert regular.select("invoice_id").exceptAll(model.select("invoice_id")).count() == 0
