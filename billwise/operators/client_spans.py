"""Distinct billed clients for any span of months, from one stored summary per month.

Clients that are billed in several months must count once, so monthly counts can't be added up. A
theta sketch of each month's clients can: sketches of several months merge into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions.dates import year_month

# Sketches of 2^14 entries: a standard error of 0.8 %, exact below 16,384 clients.
SKETCH_BITS = 14


def monthly_client_sketches(invoices: DataFrame) -> DataFrame:
    """month and clients (a sketch) for every month with billed clients; to be stored."""
    return (invoices.filter(F.col("client_id").isNotNull() & F.col("start_date").isNotNull())
            .groupBy(year_month("start_date").alias("month"))
            .agg(F.theta_sketch_agg("client_id", SKETCH_BITS).alias("clients")))


def distinct_clients_any_span(sketches: DataFrame) -> DataFrame:
    """first_month, last_month and the approximate number of clients billed between them, both
    included, for every two months of ``sketches``."""
    # One value per calendar month.
    found = [F.lit(r["month"]) for r in sketches.select("month").collect()]
    months = F.array(*found).cast("array<string>")
    return (sketches.select("month", "clients", F.explode(
                F.filter(months, lambda m: m <= F.col("month"))).alias("first_month"))
            .select("first_month", "clients", F.explode(
                F.filter(months, lambda m: m >= F.col("month"))).alias("last_month"))
            .groupBy("first_month", "last_month")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("clients", SKETCH_BITS))
                 .cast("double").alias("clients")))
