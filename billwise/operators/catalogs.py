"""Value catalogs: every distinct raw text of some feed columns with its cleaned value.

A catalog shows exactly how each raw spelling is read, which is what a data team reviews
when a new export version arrives. Distinct values are found with one aggregate per catalog;
the cleaning expressions are the ones standardizing uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_amount
from billwise.functions.dates import parse_mixed_date
from billwise.functions.values import clean_name, is_valid_name, shipment_value, status_value


def distinct_values(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct non-null values of the given (table, column) pairs as column ``raw``."""
    out = None
    for df, col in sources:
        part = df.select(F.col(col).alias("raw")).filter(F.col("raw").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _catalog(sources: list[tuple[DataFrame, str]], *outputs: Column) -> DataFrame:
    return distinct_values(sources).select("raw", *outputs)


def clean_client_names(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    return _catalog(sources, is_valid_name("raw").alias("valid"),
                    clean_name("raw").alias("cleaned"))


def clean_status_values(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    return _catalog(sources, status_value("raw").alias("status"))


def clean_shipment_types(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    return _catalog(sources, shipment_value("raw").alias("shipment_type"))


def parse_mixed_dates(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    return _catalog(sources, parse_mixed_date("raw").alias("parsed"))


def parse_amounts(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    return _catalog(sources, parse_amount("raw").alias("amount"))
