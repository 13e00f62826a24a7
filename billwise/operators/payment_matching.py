"""Which invoice a bank payment pays, and what clients still owe.

A payment's memo mostly names the invoice. Where it doesn't, the payer, the amount and the date may
leave just one invoice that it can be for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_amount
from billwise.functions.dates import parse_clean_date
from billwise.functions.text import clean_text
from billwise.operators.analytics import TOTAL_TYPE
from billwise.operators.date_order import NUMERIC_DATE
from billwise.operators.payers import close_names, plain_name
from billwise.session import broadcast_if_small, reliable_checkpoint

INVOICE_IN_MEMO = r"(?<![A-Z0-9])INV-[A-Z0-9]{7}(?![A-Z0-9])"
FULL_MONTH = r"^[A-Za-z]{4,9} \d{1,2}, (?!0000)\d{4}$"
# A payment comes at most this many days after its invoice.
DAYS_TO_PAY = 150

# Payments are known from this day on, and ages are taken at the later one.
PAYMENTS_FROM = dt.date(2025, 10, 1)
AS_OF = dt.date(2026, 8, 31)


def booking_date(text: Column, order: Column) -> Column:
    """The date of a cleaned text that may also start with a full English month name. ``order`` says
    whether ``month`` or ``day`` comes first in a numeric date; null leaves the usual order."""
    usual = F.when(text.contains("/"), F.lit("month")).otherwise(F.lit("day"))
    swapped = F.regexp_replace(text, r"^(\d+)([/-])(\d+)", "$3$2$1")
    numeric = F.when(text.rlike(NUMERIC_DATE) & (order != usual), swapped)
    return (F.when(text.rlike(FULL_MONTH), F.try_to_date(text, "MMMM d, yyyy"))
            .otherwise(parse_clean_date(F.coalesce(numeric, text))))


def _named_invoices(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """file_name, line_no and ``named`` (the first known invoice in the memo)."""
    ids = F.regexp_extract_all(F.upper("memo"), F.lit(INVOICE_IN_MEMO), F.lit(0))
    return (payments.select("file_name", "line_no", F.posexplode(ids).alias("pos", "invoice_id"))
            .join(invoices.select("invoice_id", "client_id"), "invoice_id")
            .groupBy("file_name", "line_no")
            .agg(F.min_by(F.struct("invoice_id", "client_id"), "pos").alias("named")))


def _only_invoices(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """payer, amount, booked and ``only`` (the one invoice that fits them).

    Equal payments are looked up once, and equal invoices of a day are counted first, so a payment
    meets at most one row per day and similar name, however common its amount is.
    """
    asked = payments.select("payer", "amount", "booked").dropna().filter("payer != ''").distinct()
    open_ = (invoices.filter(F.col("client_name").isNotNull() & F.col("total").isNotNull()
                             & F.col("start_date").isNotNull())
             .groupBy(plain_name("client_name").alias("client_name"),
                      F.col("total").alias("amount"), "start_date")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.min(F.struct("invoice_id", "client_id")).alias("invoice")))
    names = close_names(asked.select(F.col("payer").alias("payer_name")).distinct(),
                        open_.select("client_name").distinct())
    return (asked.join(names.select(F.col("payer_name").alias("payer"), "client_name"), "payer")
            .join(open_, ["client_name", "amount"])
            .filter(F.date_diff("booked", "start_date").between(0, DAYS_TO_PAY))
            .groupBy("payer", "amount", "booked")
            .agg(F.sum("n").alias("n"), F.min("invoice").alias("only"))
            .filter("n = 1").drop("n"))


def match_payments(payments: DataFrame, orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every payment with its date, amount and invoice, and what the match rests on: ``reference``
    (the memo names the invoice), ``payer`` (only one invoice fits) or null.

    ``payments`` are raw records, ``orders`` the date orders of their files and ``invoices`` the
    billing model.
    """
    known = reliable_checkpoint(
        invoices.filter(F.col("invoice_id").isNotNull())
        .select("invoice_id", "client_id", "client_name", "total", "start_date"))
    text = clean_text("booked")
    order = broadcast_if_small(reliable_checkpoint(
        orders.filter("column_name = 'booked'").select("file_name", "separator", "date_order")))
    read = reliable_checkpoint(
        payments.withColumn("separator", F.regexp_extract(text, "[/-]", 0))
        .join(order, ["file_name", "separator"], "left")
        .select("file_name", "line_no", booking_date(text, F.col("date_order")).alias("booked"),
                parse_amount("amount").alias("amount"),
                plain_name(clean_text("payer")).alias("payer"), "memo"))
    named = reliable_checkpoint(_named_invoices(read, known))
    unnamed = read.join(named, ["file_name", "line_no"], "left_anti")
    found = F.coalesce("named", "only")
    how = (F.when(F.col("named").isNotNull(), "reference")
           .when(F.col("only").isNotNull(), "payer"))
    return (read.join(named, ["file_name", "line_no"], "left")
            .join(_only_invoices(unnamed, known), ["payer", "amount", "booked"], "left")
            .select("file_name", "line_no", "booked", "amount", how.alias("matched_by"),
                    found["invoice_id"].alias("invoice_id"), found["client_id"].alias("client_id")))


def client_outstanding(matched: DataFrame, invoices: DataFrame, since: dt.date = PAYMENTS_FROM,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """What each client was billed since a day, has paid and still owes, split by the age of its
    invoices in days. Overpaid invoices and credit notes lower what is owed."""
    paid = (matched.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.sum("amount").alias("paid")))
    billed = invoices.filter(F.col("start_date") >= F.lit(since)).dropna(
        subset=["invoice_id", "client_id", "client_name", "total"])
    age = F.date_diff(F.lit(as_of), "start_date")
    open_ = F.col("total") - F.col("paid")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)
    ages = {"age_0_30": age <= 30, "age_31_60": age.between(31, 60),
            "age_61_90": age.between(61, 90), "age_over_90": age > 90}
    return (billed.join(paid, "invoice_id", "left").fillna(0, ["paid"])
            .groupBy("client_id", "client_name")
            .agg(money(F.col("total")).alias("billed"), money(F.col("paid")).alias("paid"),
                 money(open_).alias("outstanding"),
                 *[money(F.when(which, open_)).alias(name) for name, which in ages.items()]))
