"""Run-monitoring reports: duplicate lines, quarantines, conflicts, corrections, late rows.

All reports are built from the judged lines (every feed line with its canonical values and
drop reasons), so quarantines and quality counts agree with what standardizing kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions.dates import utc_date
from billwise.operators.merge import line_order
from billwise.sources.feeds import Feed, distinct_lines

# An invoice line is late when it lands more than this many days after its billing date.
LATE_AFTER_DAYS = 45


def duplicate_line_report(feeds: list[Feed]) -> DataFrame:
    """Every (file_name, line_no) that occurs more than once in a feed table."""
    out = None
    for feed in feeds:
        dup = (feed.lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1)
               .select(F.lit(feed.name).alias("feed"), "file_name", "line_no", "copies"))
        out = dup if out is None else out.unionByName(dup)
    return out


def _key_rows(judged: DataFrame, flag: str) -> DataFrame:
    """One row per distinct line and id role whose column ``flag``_role is true; ``judged`` may hold
    copies of lines."""
    client, invoice = F.col(f"{flag}_client_id"), F.col(f"{flag}_invoice_id")
    found = F.array(
        F.when(client, F.struct(F.lit("client_id").alias("role"),
                                F.col("raw_client_id").alias("raw_value"))),
        F.when(invoice, F.struct(F.lit("invoice_id").alias("role"),
                                 F.col("raw_invoice_id").alias("raw_value"))),
    )
    return (distinct_lines(judged.filter(client | invoice))
            .select("feed", "file_name", "line_no", F.explode(found).alias("f"))
            .filter(F.col("f").isNotNull())
            .select("feed", "file_name", "line_no", "f.role", "f.raw_value"))


def invalid_key_rows(judged: DataFrame) -> DataFrame:
    """One row per line and id role that failed its pattern, for which the line was dropped."""
    return _key_rows(judged, "bad")


def unchecked_key_rows(judged: DataFrame) -> DataFrame:
    """One row per kept line and invalid id in a column that was trusted for its header."""
    return _key_rows(judged.filter("kept"), "unchecked")


def invalid_name_rows(judged: DataFrame) -> DataFrame:
    """Distinct lines dropped only for their name; ``judged`` may hold copies of lines."""
    bad = F.col("bad_name") & ~F.col("bad_client_id") & ~F.col("bad_invoice_id")
    return (distinct_lines(judged.filter(bad))
            .select("feed", "file_name", "line_no", F.col("raw_name").alias("raw_value")))


def feed_file_quality(raw_feeds: list[Feed], judged_lines: DataFrame,
                      with_totals: bool) -> DataFrame:
    """Per feed file: lines, copies, lines dropped per reason, kept lines and missing values."""
    rows = None
    for feed in raw_feeds:
        part = feed.lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows")).select(
            F.lit(feed.name).alias("feed"), "file_name", "_rows")
        rows = part if rows is None else rows.unionByName(part)
    bad_id = F.col("bad_client_id") | F.col("bad_invoice_id")
    null_total = (F.count_if(F.col("kept") & F.col("total").isNull()) if with_totals
                  else F.lit(None).cast("bigint"))
    counts = judged_lines.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad_id).alias("dropped_id"),
        F.count_if(F.col("bad_name") & ~bad_id).alias("dropped_name"),
        F.count_if(F.col("kept")).alias("kept"),
        F.count_if(F.col("kept") & F.col("start_date").isNull()).alias("null_date"),
        null_total.alias("null_total"),
    )
    return (counts.join(rows, ["feed", "file_name"])
            .select("feed", "file_name", "lines",
                    (F.col("_rows") - F.col("lines")).alias("copies"),
                    "dropped_id", "dropped_name", "kept", "null_date", "null_total"))


def late_invoice_rows(judged_invoices: DataFrame,
                      after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct kept invoice lines whose file landed more than ``after_days`` after the billing
    date; ``judged_invoices`` may hold copies of lines."""
    days = F.datediff(utc_date("landed_at"), F.col("start_date"))
    late = (judged_invoices.filter(F.col("kept") & F.col("start_date").isNotNull())
            .select("file_name", "line_no", "invoice_id", "client_id", "start_date",
                    "landed_at", days.cast("int").alias("days_late"))
            .filter(F.col("days_late") > after_days))
    return distinct_lines(late)


def client_attribute_conflicts(standardized_clients: DataFrame) -> DataFrame:
    """Clients whose versions hold two or more distinct non-null values of an attribute, with
    the value the merge keeps (the first non-null by file and line order), as text."""
    order = line_order()
    attrs = [("client_name", F.col("client_name")), ("status", F.col("status")),
             ("start_date", F.date_format("start_date", "yyyy-MM-dd")), ("tier", F.col("tier"))]
    entries = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in attrs
    ])).alias("e")
    long = (standardized_clients.filter(F.col("client_id").isNotNull())
            .select("client_id", order.alias("_order"), entries)
            .select("client_id", "_order", "e.attribute", "e.value")
            .filter(F.col("value").isNotNull()))
    # Distinct values first: one row per client, attribute and value, with its first line.
    per_value = long.groupBy("client_id", "attribute", "value").agg(F.min("_order").alias("_first"))
    return (per_value.groupBy("client_id", "attribute")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.min_by("value", "_first").alias("kept"))
            .filter(F.col("n_values") >= 2))


def invoice_corrections(standardized_invoices: DataFrame) -> DataFrame:
    """Invoices seen with two or more distinct non-null totals, and the total the merge kept."""
    keyed = standardized_invoices.filter(F.col("invoice_id").isNotNull())
    order = line_order()
    return (keyed.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("total").alias("_totals"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.min_by("total", F.when(F.col("total").isNotNull(), order)).alias("kept_total"))
        .filter(F.col("_totals") >= 2)
        .select("invoice_id", "versions", "min_total", "max_total", "kept_total"))
