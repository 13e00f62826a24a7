"""How clients develop over months: who keeps being billed, and where a billing level changed.

Both read the monthly totals per client, which are few rows whatever the number of invoices.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from billwise.operators.analytics import GROWTH_END, GROWTH_START, TOTAL_TYPE

# Costs of splits that differ by less than this share are equal.
SAME_COST = 1e-9
# Series that are split at once; a block takes about 20 MB at 24 months.
BLOCK = 1000

# Tasks get these functions with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _month_number(year_month: Column) -> Column:
    return (F.substring(year_month, 1, 4).cast("int") * 12
            + F.substring(year_month, 6, 2).cast("int"))


def client_retention_cohorts(months: DataFrame) -> DataFrame:
    """Clients by the month of their first invoice (``cohort``): how many of them were billed again
    so many months later, and for how much. Months without a billed client have no row.

    Takes client_id, year_month and total, one row per client and billed month.
    """
    first = F.min("year_month").over(Window.partitionBy("client_id"))
    since = _month_number(F.col("year_month")) - _month_number(F.col("cohort"))
    counts = (months.withColumn("cohort", first)
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("clients"),
                   F.sum("total").cast(TOTAL_TYPE).alias("total")))
    # All clients of a cohort were billed in its own month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("clients"))).over(
        Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_clients", everyone)
            .select("cohort", "months_since", "cohort_clients", "clients",
                    (F.col("clients") / F.col("cohort_clients")).alias("retention"), "total"))


def level_stretches(series: np.ndarray) -> list[list[int]]:
    """Where each row of ``series`` is best cut into level stretches: their last positions.

    A split costs the squared distances of all values from their stretch's mean, plus a price per
    stretch that grows with the series' noise. Of all splits the cheapest is taken; of equally cheap
    ones that with the fewest stretches, then the one that cuts earlier.
    """
    rows, size = series.shape
    # Moving a series changes no cost, and makes those of a constant one exactly 0.
    moved = series - series[:, :1]
    noise = (np.diff(moved, axis=1) ** 2).mean(axis=1) / 2 if size > 1 else np.zeros(rows)
    price = 2 * np.log(size) * noise
    sums = np.pad(moved.cumsum(axis=1), ((0, 0), (1, 0)))
    squares = np.pad((moved ** 2).cumsum(axis=1), ((0, 0), (1, 0)))
    # cost[:, i, j]: one stretch from position i up to before position j.
    length = np.arange(size + 1)[None, :] - np.arange(size)[:, None]
    cost = (squares[:, None, :] - squares[:, :size, None]
            - (sums[:, None, :] - sums[:, :size, None]) ** 2 / np.maximum(length, 1))
    cost = np.where(length > 0, np.maximum(cost, 0), np.inf)
    # least[k][:, i]: the least cost of the values from position i on in k stretches.
    least = [np.where(np.arange(size + 1) == size, 0.0, np.inf)[None, :].repeat(rows, axis=0)]
    for _ in range(size):
        shorter = (cost + least[-1][:, None, :]).min(axis=2)
        least.append(np.pad(shorter, ((0, 0), (0, 1)), constant_values=np.inf))
    whole = np.stack([found[:, 0] for found in least[1:]], axis=1)
    whole += price[:, None] * np.arange(1, size + 1)
    limit = whole.min(axis=1) * (1 + SAME_COST)
    stretches = (whole <= limit[:, None]).argmax(axis=1) + 1
    found = []
    for row in range(rows):
        left, at, ends = limit[row] - stretches[row] * price[row], 0, []
        for more in range(stretches[row] - 1, 0, -1):
            after = cost[row, at] + least[more][row]
            # The cheapest end always fits but for rounding.
            end = int((after <= max(left, after.min())).argmax())
            left -= cost[row, at, end]
            at = end
            ends.append(end - 1)
        found.append([*ends, size - 1])
    return found


def _stretch_ends(totals: pd.Series) -> pd.Series:
    ends = []
    for start in range(0, len(totals), BLOCK):
        ends += level_stretches(np.stack(totals.iloc[start:start + BLOCK].to_list()))
    return pd.Series(ends, dtype=object)


def client_revenue_breaks(months: DataFrame, first: str = f"{GROWTH_START:%Y-%m}",
                          last: str = f"{GROWTH_END:%Y-%m}") -> DataFrame:
    """Each client's months from ``first`` to ``last`` as stretches of a steady billing level, with
    the mean monthly total of each.

    Takes client_id, client_name, year_month and total. Months without invoices count as 0; clients
    without any invoice in these months have no row.
    """
    names = [str(m) for m in pd.period_range(first, last, freq="M")]
    month_total = lambda m: F.coalesce(F.sum(F.when(F.col("year_month") == m, F.col("total"))),
                                       F.lit(0)).cast("double")
    series = (months.filter(F.col("year_month").between(first, last))
              .groupBy("client_id", "client_name")
              .agg(F.array(*[month_total(m) for m in names]).alias("totals")))
    ends = F.pandas_udf(_stretch_ends, ArrayType(IntegerType()))
    split = series.withColumn("ends", ends("totals"))
    stretch = F.transform("ends", lambda end, i: F.struct(
        F.when(i == 0, F.lit(0)).otherwise(F.get("ends", i - 1) + 1).alias("first"),
        end.alias("last")))
    months_of = F.array(*[F.lit(m) for m in names])
    size = F.col("s.last") - F.col("s.first") + 1
    total = F.aggregate(F.slice("totals", F.col("s.first") + 1, size), F.lit(0.0),
                        lambda a, b: a + b)
    return (split.select("client_id", "client_name", "totals", F.explode(stretch).alias("s"))
            .select("client_id", "client_name", F.get(months_of, F.col("s.first")).alias("first_month"),
                    F.get(months_of, F.col("s.last")).alias("last_month"),
                    (total / size).alias("mean_total")))
