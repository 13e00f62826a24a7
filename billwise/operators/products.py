"""Products on invoices: what each one earns per month, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_amount
from billwise.functions.dates import year_month
from billwise.functions.text import clean_text, matches
from billwise.operators.merge import merge_versions
from billwise.session import reliable_checkpoint
from billwise.sources.feeds import distinct_lines


def _sku():
    return F.upper(clean_text("sku")).alias("sku")


def merge_products(lines: DataFrame) -> DataFrame:
    """One row per product: its first title and its first category, in lower case."""
    clean = lines.select("file_name", "line_no", _sku(), clean_text("title").alias("title"),
                         F.lower(clean_text("category")).alias("category"))
    return merge_versions(clean, "sku", ("title", "category"), drop_null_key=True)


def product_revenue(items: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and invoices per month and product; ``products`` are the product list's lines.

    Items of unknown or undated invoices count under a null month, items without a product under a
    null sku. Items are summed per invoice and product before they meet the invoices, so a product
    on very many invoices is spread over all tasks and invoices are counted without a distinct.
    """
    qty = clean_text("qty")
    units = F.when(matches(qty, "^[0-9]+$"), qty.try_cast("bigint"))
    sold = (distinct_lines(items)
            .select(clean_text("doc").alias("invoice_id"), _sku(), units.alias("units"),
                    parse_amount("amount").alias("amount"))
            .groupBy("invoice_id", "sku")
            .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    months = (invoices.filter(F.col("invoice_id").isNotNull())
              .select("invoice_id", year_month("start_date").alias("year_month")))
    sums = (sold.join(months, "invoice_id", "left").groupBy("year_month", "sku")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                 F.count("invoice_id").alias("invoices")))
    return (sums.join(merge_products(products), "sku", "left")
            .select("year_month", "sku", "title", "category", "units", "revenue", "invoices"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every two products that share an invoice: on how many, and how many times more often than if
    they were bought independently (``lift``).

    A product counts once per invoice. Items without an invoice or product are left out.
    """
    baskets = reliable_checkpoint(
        items.select(clean_text("doc").alias("doc"), _sku()).dropna().distinct())
    sold = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("sold"))
    # One row.
    total = baskets.agg(F.count_distinct("doc").alias("baskets"))
    pairs = (baskets.withColumnRenamed("sku", "sku_a")
             .join(baskets.withColumnRenamed("sku", "sku_b"), "doc")
             .filter(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("invoices")))
    by = lambda side: sold.select(F.col("sku").alias(f"sku_{side}"),
                                  F.col("sold").alias(f"sold_{side}"))
    lift = (F.col("invoices").cast("double") * F.col("baskets")
            / (F.col("sold_a").cast("double") * F.col("sold_b")))
    return (pairs.join(by("a"), "sku_a").join(by("b"), "sku_b").crossJoin(F.broadcast(total))
            .select("sku_a", "sku_b", "invoices", lift.alias("lift")))
