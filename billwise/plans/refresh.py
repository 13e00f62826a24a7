"""The full batch run: landing folder to curated tables, analysis extracts and quarantines.

Every output is one CSV folder with a header, replaced on each run. Landing records, merged
clients and merged invoices are stored as Parquet in the run's folder first, and everything after
them reads the stored copies, so files are parsed, cleaned and merged once per refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators import analytics as A
from billwise.operators import quality
from billwise.operators.model import invoice_model
from billwise.plans.billing import BillingSources, merge_clients, merge_invoices
from billwise.plans.catalog import standardize_landing_records
from billwise.session import prepare, reliable_checkpoint, scratch_path
from billwise.sources import landing
from billwise.sources.csv_io import read_csv_text, write_csv
from billwise.sources.feeds import LANDING_FILES, LANDING_LINES, read_table


def csv_extract_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged client table as a CSV folder and read it back as text."""
    prepare(spark)
    path = out_dir or scratch_path(spark, "clients-merged-cleaned")
    clients = BillingSources(spark, root).merged_clients
    write_csv(clients, path)
    return read_csv_text(spark, path, clients.columns)


def full_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the whole batch into ``out_dir`` and return one row per written output."""
    prepare(spark)
    out = out_dir.rstrip("/")
    written: list[tuple[str, str, str]] = []

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/_work/{name}")
        return spark.read.parquet(f"{out}/_work/{name}")

    def save(kind: str, name: str, df: DataFrame) -> None:
        path = f"{out}/{kind}/{name}"
        write_csv(df, path)
        written.append((kind, name, path))

    files = read_table(spark, root, LANDING_FILES)
    lines = read_table(spark, root, LANDING_LINES)
    manifest = landing.landing_manifest(files)
    save("Outputs", "Landing_Manifest", manifest)
    save("Outputs", "Ingest_Summary", landing.ingest_summary(manifest))
    save("Quarantine", "Malformed_Lines", landing.malformed_line_quarantine(manifest, lines))

    records = store("records", landing.landing_ingest(manifest, lines))
    for family in landing.FAMILIES:
        save("Records", family.capitalize(), records.filter(F.col("family") == family))

    b = BillingSources(spark, root)
    judged = (b.clients.judged().select(*_REASONS)
              .unionByName(b.invoices.judged().select(*_REASONS)))
    save("Quarantine", "Invalid_Key_Rows", quality.invalid_key_rows(judged))
    save("Quarantine", "Invalid_Name_Rows", quality.invalid_name_rows(judged))

    clients = store("clients", b.merged_clients)
    invoices = store("invoices", b.merged_invoices)
    save("Outputs", "Clients_Merged_Cleaned", clients.orderBy("client_id"))
    save("Outputs", "Invoices_Merged_Cleaned",
         invoices.orderBy(F.col("invoice_id").asc_nulls_last()))
    save("Outputs", "Clients_Invoices_Model", invoice_model(invoices, clients))

    save("Analysis", "Top5_Invoice_Outstanding", A.top(A.client_totals(invoices, clients)))
    save("Analysis", "Month_Per_Month_Invoice_Growth", A.monthly_growth(invoices, clients))
    save("Analysis", "Top5_Invoice_Discounts", A.top(A.discounted_totals(invoices, clients)))
    savings = store("savings", A.reclassification_savings(invoices, clients)).orderBy(
        F.col("discounted_total").desc(), F.col("client_id").asc())
    save("Analysis", "Total_Cost_Savings", savings)
    save("Analysis", "Savings_Over_50percent", A.savings_over_percent(savings))
    save("Analysis", "Savings_Over_500k", A.savings_over_amount(savings))
    return spark.createDataFrame(written, "folder string, output string, path string")


_REASONS = ("feed", "file_name", "line_no", "bad_client_id", "bad_invoice_id", "bad_name",
            "raw_client_id", "raw_invoice_id", "raw_name")


def full_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh folder of the shared work area; lists what was written."""
    prepare(spark)
    return full_refresh(spark, root, scratch_path(spark, "full-refresh"))


def folder_billing_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The billing model of the whole landing folder: the regular exports together with all other
    readable client and invoice files. Writes merged clients, merged invoices and the model as
    CSV folders and returns the model."""
    prepare(spark)
    out = (out_dir or scratch_path(spark, "folder-model")).rstrip("/")
    b = BillingSources(spark, root)
    other = reliable_checkpoint(standardize_landing_records(spark, root))
    merged = []
    for family, regular, merge in (
            ("clients", b.standardized_clients(distinct=False), merge_clients),
            ("invoices", b.standardized_invoices(distinct=False), merge_invoices)):
        lines = other.filter(F.col("family") == family).select(*regular.columns)
        merged.append(reliable_checkpoint(merge(regular.unionByName(lines))))
    clients, invoices = merged
    model = invoice_model(invoices, clients)
    write_csv(clients, f"{out}/Clients_Merged_Cleaned")
    write_csv(invoices, f"{out}/Invoices_Merged_Cleaned")
    write_csv(model, f"{out}/Clients_Invoices_Model")
    return model
