"""The billing model: every merged invoice with its merged client's name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = ("client_id", "client_name", "invoice_id", "start_date", "total",
                 "shipment_type")


def invoice_model(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join on ``client_id``; invoices of unknown clients keep a null name.

    The client side is one row per id. Spark broadcasts it when its estimated size is under
    the broadcast threshold and otherwise plans a sort-merge join, in which adaptive execution
    splits the partitions of very large clients.
    """
    names = clients.select("client_id", "client_name")
    return invoices.join(names, "client_id", "left").select(*MODEL_COLUMNS)


def unmatched_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Merged invoices whose client id is null or names no merged client."""
    known = clients.select("client_id")
    return (invoices.join(known, "client_id", "left_anti")
            .select("invoice_id", "client_id", "start_date", "total",
                    F.when(F.col("client_id").isNull(), F.lit("no_client_id"))
                    .otherwise(F.lit("unknown_client")).alias("reason")))
