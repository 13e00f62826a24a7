"""Where revenue comes from and where it gets lost: reconciliation, restatements, concentration,
recovery of unknown clients and a short forecast.

Invoices and clients with very many lines are reduced by partial aggregates before anything is
joined or ordered, so no task ever holds all lines of one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_amount
from billwise.functions.text import clean_text, trim_text
from billwise.functions.values import clean_name
from billwise.operators.analytics import TOTAL_TYPE
from billwise.operators.merge import line_order
from billwise.session import reliable_checkpoint
from billwise.sources.feeds import distinct_lines

# Months that the forecast learns from, and months that it predicts.
HISTORY = tuple(f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13))
FORECAST = ("2026-01", "2026-02", "2026-03")


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(TOTAL_TYPE)


def revenue_reconciliation(judged: DataFrame, clients: DataFrame) -> DataFrame:
    """Lines and amounts of every invoice feed by what became of them.

    A line is dropped for its id (``bad_id``) or payer name (``bad_name``), has ``no_amount``, is
    ``superseded`` by the line that gives its invoice's total, belongs to an invoice without a
    named client (``unmatched``) or is ``billed``. Lines without an invoice id are one invoice.
    """
    lines = judged.dropDuplicates(["feed", "file_name", "line_no"])
    dropped = (F.when(F.col("bad_client_id") | F.col("bad_invoice_id"), F.lit("bad_id"))
               .when(F.col("bad_name"), F.lit("bad_name")))
    has_total, order = F.col("total").isNotNull(), line_order()
    per_feed = (
        lines.withColumn("dropped", dropped)
        .withColumn("invoice", F.when(F.col("dropped").isNull(), F.col("invoice_id")))
        .groupBy("dropped", "invoice", "feed")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("total").alias("with_total"),
             _money(F.sum("total")).alias("amount"),
             F.min(F.when(has_total, F.struct(order.alias("line"), "feed", "total")))
             .alias("chosen"),
             F.min(F.when(F.col("client_id").isNotNull(),
                          F.struct(order.alias("line"), "client_id"))).alias("client")))
    # At most one entry per feed in each list.
    invoices = per_feed.groupBy("dropped", "invoice").agg(
        F.collect_list(F.struct("feed", "lines", "with_total", "amount")).alias("feeds"),
        F.min("chosen").alias("chosen"), F.min("client").alias("client"))
    nobody = F.lit(None).cast("string")

    def outcomes_of(feed: Column) -> Column:
        def row(outcome: Column, lines: Column, amount: Column, client: Column = nobody) -> Column:
            return F.struct(feed["feed"].alias("feed"), outcome.alias("outcome"),
                            lines.cast("bigint").alias("lines"),
                            amount.cast(TOTAL_TYPE).alias("amount"), client.alias("client_id"))

        won = F.coalesce(F.col("chosen.feed") == feed["feed"], F.lit(False))
        won_amount = F.when(won, F.col("chosen.total")).otherwise(F.lit(0))
        kept = F.array(
            row(F.lit("no_amount"), feed["lines"] - feed["with_total"], F.lit(0)),
            row(F.lit("superseded"), feed["with_total"] - won.cast("int"),
                feed["amount"] - won_amount),
            row(F.lit("billed"), won.cast("int"), won_amount, F.col("client.client_id")))
        return F.when(F.col("dropped").isNull(), kept).otherwise(
            F.array(row(F.col("dropped"), feed["lines"], feed["amount"])))

    outcomes = (invoices.select(F.inline(F.flatten(F.transform("feeds", outcomes_of))))
                .filter(F.col("lines") > 0)
                .groupBy("feed", "outcome", "client_id")
                .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    named = clients.filter(F.col("client_name").isNotNull()).select(
        "client_id", F.lit(True).alias("named"))
    unmatched = (F.col("outcome") == "billed") & F.col("named").isNull()
    return (outcomes.join(named, "client_id", "left")
            .groupBy("feed", F.when(unmatched, F.lit("unmatched")).otherwise(F.col("outcome"))
                     .alias("outcome"))
            .agg(F.sum("lines").alias("lines"), _money(F.sum("amount")).alias("amount")))


def revenue_as_of_landing(judged: DataFrame, landing_months: list[str]) -> DataFrame:
    """Merged invoices and their total per billing month, as known at the end of each month in
    which lines landed.

    An invoice changes only in months in which one of its lines landed. Each change takes the
    invoice out of its old billing month and puts it into the new one; summing the changes up to
    a month gives that month's view without merging again. ``landing_months`` lists the months
    (yyyy-MM) to report.
    """
    order = line_order()
    landed = F.date_format("landed_at", "yyyy-MM")
    versions = judged.filter("kept").groupBy("invoice_id", landed.alias("landed")).agg(
        F.min(F.when(F.col("start_date").isNotNull(), F.struct(order.alias("line"), "start_date")))
        .alias("date"),
        F.min(F.when(F.col("total").isNotNull(), F.struct(order.alias("line"), "total")))
        .alias("amount"))
    # One row per invoice and landing month, so a window holds few rows.
    so_far = Window.partitionBy("invoice_id").orderBy("landed")
    known = (versions.withColumn("date", F.min("date").over(so_far))
             .withColumn("amount", F.min("amount").over(so_far))
             .select("invoice_id", "landed",
                     F.date_format("date.start_date", "yyyy-MM").alias("year_month"),
                     _money(F.col("amount.total")).alias("total")))
    before = F.lag(F.struct("year_month", "total")).over(so_far)
    changes = known.withColumn("before", before).select("landed", F.inline(F.array(
        F.struct("year_month", F.lit(1).alias("invoices"), "total"),
        F.struct(F.col("before.year_month").alias("year_month"), F.lit(-1).alias("invoices"),
                 (-F.col("before.total")).alias("total")))))
    monthly = (changes.filter(F.col("year_month").isNotNull()).groupBy("landed", "year_month")
               .agg(F.sum("invoices").alias("invoices"), F.sum("total").alias("total")))
    months = F.array(*[F.lit(m) for m in landing_months]).cast("array<string>")
    return (monthly.withColumn("as_of_month", F.explode(
                F.filter(months, lambda m: m >= F.col("landed"))))
            .groupBy("as_of_month", "year_month")
            .agg(F.sum("invoices").alias("invoices"), _money(F.sum("total")).alias("total"))
            .filter(F.col("invoices") > 0))


def revenue_concentration(totals: DataFrame) -> DataFrame:
    """Clients ranked by total with the running total and its share of all revenue.

    Clients are split into ranges of the ranking, numbered and summed within each range, and
    shifted by the counts and sums of the ranges before it. No task orders all clients.
    """
    ranking = [F.col("total").desc(), F.col("client_id").asc()]
    # Range boundaries come from a sample, which would compute the totals a second time.
    ranges = reliable_checkpoint(reliable_checkpoint(totals).repartitionByRange(*ranking)
                                 .withColumn("range", F.spark_partition_id()))
    inside = (Window.partitionBy("range").orderBy(*ranking)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("sum"))
    # One row per range, as many as there are shuffle partitions.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    shifts = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                          _money(F.sum("sum").over(earlier)).alias("sum_before"),
                          F.sum("sum").over(everything).alias("all"))
    running = _money(F.sum("total").over(inside) + F.col("sum_before"))
    return (ranges.join(F.broadcast(shifts), "range")
            .select((F.row_number().over(inside) + F.col("n_before")).cast("bigint")
                    .alias("position"),
                    "client_id", "client_name", "total", running.alias("cumulative_total"), "all")
            .select("position", "client_id", "client_name", "total", "cumulative_total",
                    F.when(F.col("all") != 0, F.col("cumulative_total").cast("double")
                           / F.col("all").cast("double")).alias("cumulative_share")))


def recover_clients_by_payer(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoice lines whose client id is missing or unknown, with the client of the payer's name.

    ``lines`` has the columns doc, acct, payer and total as raw text. A name that several clients
    share gives no client: ``candidates`` tells how many there are.
    """
    clients = reliable_checkpoint(clients.select("client_id", "client_name"))
    names = clients.filter(F.col("client_name").isNotNull()).groupBy("client_name").agg(
        F.count(F.lit(1)).alias("found"), F.min("client_id").alias("found_id"))
    unknown = (distinct_lines(lines.select("file_name", "line_no", "doc", "acct", "payer", "total"))
               .withColumn("acct", trim_text("acct"))
               .join(clients.select(F.col("client_id").alias("acct")), "acct", "left_anti")
               .select("file_name", "line_no", clean_text("doc").alias("invoice_id"),
                       clean_name("payer").alias("payer_name"),
                       parse_amount("total").alias("total")))
    return (unknown.join(names, F.col("payer_name") == F.col("client_name"), "left")
            .select("file_name", "line_no", "invoice_id", "payer_name",
                    F.coalesce("found", F.lit(0)).alias("candidates"),
                    F.when(F.col("found") == 1, F.col("found_id")).alias("client_id"), "total"))


def client_revenue_forecast(monthly: DataFrame, history: tuple[str, ...] = HISTORY,
                            months: tuple[str, ...] = FORECAST) -> DataFrame:
    """Predicted total per client for each of ``months``: the median of its monthly totals over
    ``history``, where a month without invoices counts as 0.

    The median keeps the absolute error small for clients that are billed irregularly. Clients
    without any invoice in ``history`` get no forecast.
    """
    known = F.collect_list(F.col("total").cast("double"))
    silent = F.array_repeat(F.lit(0.0), F.lit(len(history)) - F.size("totals"))
    ordered = F.array_sort(F.concat("totals", silent))
    low, high = (len(history) - 1) // 2, len(history) // 2
    median = (F.get("ordered", F.lit(low)) + F.get("ordered", F.lit(high))) / 2
    return (monthly.filter(F.col("year_month").isin(*history))
            .groupBy("client_id", "client_name").agg(known.alias("totals"))
            .withColumn("ordered", ordered)
            .select("client_id", "client_name",
                    F.explode(F.array(*[F.lit(m) for m in months])).alias("year_month"),
                    median.alias("predicted_total")))
