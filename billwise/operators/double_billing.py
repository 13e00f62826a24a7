"""Invoices that were billed twice under different ids: same client, same total, days apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import reliable_checkpoint

DAYS_APART = 7


def double_billed_invoices(invoices: DataFrame, days: int = DAYS_APART) -> DataFrame:
    """Every pair of invoices with equal client and total whose dates are at most ``days`` apart.

    ``first_id`` has the earlier date, on equal dates the smaller id. Dates are cut into spans of
    ``days`` + 1 days, so invoices that close are in one span or in neighbours: each meets only
    those of its own client and total in two spans, however many a client has. Invoices without an
    id, client, date or total are left out.
    """
    keys = ["client_id", "total"]
    complete = reliable_checkpoint(
        invoices.select("invoice_id", "start_date", *keys).dropna()
        .withColumn("span", F.floor(F.unix_date("start_date") / (days + 1))))
    first = complete.select(*keys, F.col("invoice_id").alias("first_id"),
                            F.col("start_date").alias("_date"),
                            F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    apart = F.date_diff("start_date", "_date")
    return (first.join(complete, [*keys, "span"])
            .filter(apart.between(0, days)
                    & ((apart > 0) | (F.col("first_id") < F.col("invoice_id"))))
            .select("first_id", F.col("invoice_id").alias("second_id"), *keys,
                    apart.alias("days_apart")))
