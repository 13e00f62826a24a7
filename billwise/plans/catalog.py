"""Every report and table of the library as a function of (spark, root).

``root`` is the folder holding the feed tables (``client_feed_a`` ... ``invoice_feed_b``) and
the landing-folder tables (``landing_files``, ``landing_lines``) as Parquet. Each function
returns a lazy DataFrame; only the per-file role decisions are computed eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators import analytics as A
from billwise.operators import (approx, catalogs, client_history, client_spans, date_order,
                                double_billing, linking, payers, payment_matching, products, quality,
                                revenue)
from billwise.operators.learned_roles import learned_column_roles as learn_roles
from billwise.operators.profile import column_profile as profile_feeds
from billwise.operators.records import standardize_records
from billwise.operators.standardize import union_all
from billwise.plans.billing import BillingSources
from billwise.session import prepare, reliable_checkpoint, scratch_path
from billwise.sources import landing
from billwise.sources import payments as bank
from billwise.sources.feeds import (ITEM_FEED, LANDING_FILES, LANDING_LINES, PRODUCT_FEED,
                                    distinct_lines, read_table)

# Billing model -------------------------------------------------------------------------------


def standardize_clients(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).standardized_clients()


def standardize_invoices(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).standardized_invoices()


def merge_clients(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).merged_clients


def merge_invoices(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).merged_invoices


def first_row_per_client(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).first_row_per_client()


def invoice_model(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).model


def unmatched_invoices(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).unmatched_invoices()


# Revenue analyses ----------------------------------------------------------------------------


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).merged_invoices


def _billing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Merged invoices and merged clients."""
    sources = BillingSources(spark, root)
    return sources.merged_invoices, sources.merged_clients


def client_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.client_totals(*_billing(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    return A.top(A.client_totals(*_billing(spark, root)))


def discounted_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.discounted_totals(*_billing(spark, root))


def top_discounted_clients(spark: SparkSession, root: str) -> DataFrame:
    return A.top(A.discounted_totals(*_billing(spark, root)))


def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return A.compare_scenarios(*_billing(spark, root))


def invoice_discounts(spark: SparkSession, root: str) -> DataFrame:
    return A.invoice_discounts(_invoices(spark, root))


def reclassified_invoice_prices(spark: SparkSession, root: str) -> DataFrame:
    return A.reclassified_invoice_prices(_invoices(spark, root))


def reclassification_savings(spark: SparkSession, root: str) -> DataFrame:
    return A.reclassification_savings(*_billing(spark, root))


def savings_over_percent(spark: SparkSession, root: str) -> DataFrame:
    return A.savings_over_percent(A.reclassification_savings(*_billing(spark, root)))


def savings_over_amount(spark: SparkSession, root: str) -> DataFrame:
    return A.savings_over_amount(A.reclassification_savings(*_billing(spark, root)))


def savings_rate_sweep(spark: SparkSession, root: str) -> DataFrame:
    return A.savings_rate_sweep(*_billing(spark, root))


def top_savings_clients(spark: SparkSession, root: str) -> DataFrame:
    return A.top(A.reclassification_savings(*_billing(spark, root)), measure="savings")


def monthly_client_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_client_totals(*_billing(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_growth(*_billing(spark, root))


def monthly_growth_each_key(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_growth(*_billing(spark, root), first_period="each_key")


def top_clients_growth(spark: SparkSession, root: str) -> DataFrame:
    return A.top_clients_growth(*_billing(spark, root))


def client_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return A.client_scorecard(*_billing(spark, root))


def client_revenue_share_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_share_by_tier(*_billing(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_concentration(A.billed_totals(*_billing(spark, root)))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    return revenue.revenue_reconciliation(b.invoices.judged(), b.merged_clients)


def revenue_as_of_landing(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    landed = union_all([f.lines.select(F.date_format("landed_at", "yyyy-MM").alias("month"))
                        for f in b.invoices.feeds])
    # One value per calendar month.
    months = sorted(row.month for row in landed.distinct().collect())
    return revenue.revenue_as_of_landing(b.invoices.judged(), months)


def recover_clients_by_payer(spark: SparkSession, root: str) -> DataFrame:
    clients = merge_clients(spark, root)
    return revenue.recover_clients_by_payer(read_table(spark, root, "invoice_feed_b"), clients)


def client_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return revenue.client_revenue_forecast(monthly_client_totals(spark, root))


def client_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return client_history.client_retention_cohorts(monthly_client_totals(spark, root))


def client_revenue_breaks(spark: SparkSession, root: str) -> DataFrame:
    return client_history.client_revenue_breaks(monthly_client_totals(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    invoices = _invoices(spark, root)
    return products.product_revenue(read_table(spark, root, ITEM_FEED), invoices,
                                    read_table(spark, root, PRODUCT_FEED))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return products.products_bought_together(read_table(spark, root, ITEM_FEED))


# Approximate analyses ------------------------------------------------------------------------


def approx_distinct_clients_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_clients_by_month(_invoices(spark, root))


def distinct_clients_any_span(spark: SparkSession, root: str,
                              summaries: str | None = None) -> DataFrame:
    """Billed clients for every span of months. The monthly summaries are stored in the folder
    ``summaries``, which later questions can read without the invoices."""
    folder = summaries or scratch_path(spark, "client-months")
    client_spans.monthly_client_sketches(_invoices(spark, root)).write.mode(
        "overwrite").parquet(folder)
    return client_spans.distinct_clients_any_span(spark.read.parquet(folder))


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_invoice_total_quantiles(_invoices(spark, root))


def approx_heavy_hitter_clients(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_hitter_clients(_invoices(spark, root))


# Profiling and roles -------------------------------------------------------------------------


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    return profile_feeds(b.clients.feeds + b.invoices.feeds)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    return profile_feeds(b.clients.feeds + b.invoices.feeds, sampled=True)


def infer_client_roles(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).clients.roles_long()


def infer_invoice_roles(spark: SparkSession, root: str) -> DataFrame:
    return BillingSources(spark, root).invoices.roles_long()


# Data quality --------------------------------------------------------------------------------


_DROP_REASONS = ("feed", "file_name", "line_no", "kept", "bad_client_id", "bad_invoice_id",
                 "bad_name", "unchecked_client_id", "unchecked_invoice_id", "raw_client_id",
                 "raw_invoice_id", "raw_name")


def _judged(b: BillingSources) -> DataFrame:
    """Drop reasons of every distinct line of both families."""
    return (b.clients.judged().select(*_DROP_REASONS)
            .unionByName(b.invoices.judged().select(*_DROP_REASONS)))


def learned_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """What each export column holds, learned from the values of all other files."""
    b = BillingSources(spark, root)
    return learn_roles(b.clients.feeds + b.invoices.feeds,
                       b.clients.roles_long().unionByName(b.invoices.roles_long()))


def invalid_key_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_key_rows(_judged(BillingSources(spark, root)))


def unchecked_key_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.unchecked_key_rows(_judged(BillingSources(spark, root)))


def invalid_name_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_name_rows(_judged(BillingSources(spark, root)))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    return quality.duplicate_line_report(b.clients.feeds + b.invoices.feeds)


def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    b = BillingSources(spark, root)
    clients = quality.feed_file_quality(b.clients.feeds, b.clients.judged_lines(), False)
    invoices = quality.feed_file_quality(b.invoices.feeds, b.invoices.judged_lines(), True)
    return clients.unionByName(invoices)


def late_invoice_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_invoice_rows(BillingSources(spark, root).invoices.judged())


def client_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.client_attribute_conflicts(
        BillingSources(spark, root).standardized_clients(distinct=False))


def invoice_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_corrections(BillingSources(spark, root).standardized_invoices())


def shared_name_client_groups(spark: SparkSession, root: str) -> DataFrame:
    return linking.shared_name_client_groups(
        BillingSources(spark, root).standardized_clients(distinct=False))


def double_billed_invoices(spark: SparkSession, root: str) -> DataFrame:
    return double_billing.double_billed_invoices(_invoices(spark, root))


# Bank payments -------------------------------------------------------------------------------


def ingest_payments(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The records of all payment files. Those with too many fields go to the ``quarantine``
    folder, a new one among the session's work files by default."""
    prepare(spark)
    parsed = bank.parsed_payments(read_table(spark, root, bank.PAYMENT_LINES))
    bank.quarantined_payments(parsed).write.mode("overwrite").parquet(
        quarantine or scratch_path(spark, "payments-quarantine"))
    return bank.payments(parsed)


def date_order_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Whether day or month comes first in the numeric dates of each export and payment file."""
    dates = [("client_feed_a", "opened"), ("client_feed_b", "since"), ("client_feed_c", "joined"),
             ("invoice_feed_a", "billed"), ("invoice_feed_b", "issued")]
    tables = [(distinct_lines(table.select("file_name", "line_no", column)), column)
              for table, column in _columns(spark, root, dates)]
    tables.append((ingest_payments(spark, root), "booked"))
    return date_order.date_order_by_file(union_all([
        table.select("file_name", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        for table, column in tables]))


def _matched_payments(spark: SparkSession, root: str, model: DataFrame) -> DataFrame:
    payments = reliable_checkpoint(ingest_payments(spark, root))
    orders = date_order.date_order_by_file(payments.select(
        "file_name", F.lit("booked").alias("column_name"), F.col("booked").alias("value")))
    return payment_matching.match_payments(payments, orders, model)


def match_payments(spark: SparkSession, root: str) -> DataFrame:
    return _matched_payments(spark, root, invoice_model(spark, root))


def client_outstanding(spark: SparkSession, root: str) -> DataFrame:
    model = reliable_checkpoint(invoice_model(spark, root))
    return payment_matching.client_outstanding(_matched_payments(spark, root, model), model)


def match_payer_names(spark: SparkSession, root: str) -> DataFrame:
    """The client behind each payer's name on invoices and bank payments."""
    names = (read_table(spark, root, "invoice_feed_b").select("payer")
             .union(ingest_payments(spark, root).select("payer")))
    return payers.match_payer_names(names, BillingSources(spark, root).merged_clients)


# Value catalogs ------------------------------------------------------------------------------


def _columns(spark: SparkSession, root: str, pairs: list[tuple[str, str]]):
    prepare(spark)
    return [(read_table(spark, root, table), column) for table, column in pairs]


def clean_client_names(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.clean_client_names(_columns(spark, root, [
        ("client_feed_a", "client_name"), ("client_feed_b", "label"),
        ("client_feed_c", "shown_as"), ("invoice_feed_b", "payer")]))


def clean_status_values(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.clean_status_values(_columns(spark, root, [
        ("client_feed_a", "status"), ("client_feed_c", "flag")]))


def clean_shipment_types(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.clean_shipment_types(_columns(spark, root, [
        ("invoice_feed_a", "ship"), ("invoice_feed_b", "mode")]))


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.parse_mixed_dates(_columns(spark, root, [
        ("client_feed_a", "opened"), ("client_feed_b", "since"), ("client_feed_c", "joined"),
        ("invoice_feed_a", "billed"), ("invoice_feed_b", "issued")]))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.parse_amounts(_columns(spark, root, [
        ("invoice_feed_a", "subtotal"), ("invoice_feed_a", "tax"), ("invoice_feed_a", "total"),
        ("invoice_feed_b", "total")]))


# Landing folder ------------------------------------------------------------------------------


def _landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    files = read_table(spark, root, LANDING_FILES)
    return landing.landing_manifest(files), read_table(spark, root, LANDING_LINES)


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root)[0]


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return landing.ingest_summary(_landing(spark, root)[0])


def landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_ingest(*_landing(spark, root))


def malformed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return landing.malformed_line_quarantine(*_landing(spark, root))


def landing_header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_header_layouts(*_landing(spark, root))


def standardize_landing_records(spark: SparkSession, root: str) -> DataFrame:
    return standardize_records(landing.landing_records(*_landing(spark, root)))
