"""Approximate analyses with bounded error and bounded shuffle size.

* Distinct clients per month: HyperLogLog++ (``approx_count_distinct``), whose shuffle carries
  fixed-size sketches instead of client ids.
* Invoice total quantiles: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy hitters: a Misra-Gries summary per partition. Each task keeps at most ``k`` counters
  (under-counting each client by at most n_task / (k + 1)), so only ``k`` rows per task cross
  the shuffle however many clients there are; the merged summary under-counts by at most
  n / (k + 1) in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions.dates import year_month
from billwise.session import reliable_checkpoint

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters kept per task by the heavy-hitter summary: share error at most 1 / (k + 1).
HEAVY_HITTER_COUNTERS = 4_000


def approx_distinct_clients_by_month(invoices: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = invoices.filter(F.col("client_id").isNotNull() & F.col("start_date").isNotNull())
    return (dated.groupBy(year_month("start_date").alias("year_month"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("clients")))


def approx_invoice_total_quantiles(invoices: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    priced = invoices.filter(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("shipment_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("shipment_type", "n",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            c = batch["client_id"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        if counts is None:
            return
        counts = _reduce(counts, k)
        # The task's row count travels as one extra row with a null client id.
        yield pd.DataFrame({"client_id": [*counts.index.astype(str), None],
                            "count": [*counts.values.astype("int64"), rows]})
    return summarize


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all of them."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def approx_heavy_hitter_clients(invoices: DataFrame, min_share: float = 0.01,
                                k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Clients with at least ``min_share`` of the invoices that have a client id.

    Estimated counts are lower bounds within n / (k + 1) of the truth, so every client with a
    true share of ``min_share`` clears ``min_share - 1 / (k + 1)`` and is reported; shares are
    reported from the estimates.
    """
    ids = invoices.select("client_id").filter(F.col("client_id").isNotNull())
    summaries = ids.mapInPandas(_misra_gries(k), "client_id string, count bigint")
    # At most k + 1 rows per task: materialize them once, then read the grand total.
    merged = reliable_checkpoint(summaries.groupBy("client_id").agg(F.sum("count").alias("_est")))
    total = merged.filter(F.col("client_id").isNull()).agg(F.sum("_est")).first()[0] or 0
    slack = 1.0 / (k + 1)
    return (merged.filter(F.col("client_id").isNotNull())
            .select("client_id", (F.col("_est") / F.lit(max(total, 1))).alias("share"))
            .filter(F.col("share") >= F.lit(min_share - slack)))
