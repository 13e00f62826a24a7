"""Revenue analyses over merged invoices and merged clients.

All measures are sums in decimal arithmetic, exact until the final cast; percentages are
computed in double from the exact decimals. Invoices are summed per client first, with map-side
partial aggregation, and only the sums (one row per client, or per client and month) meet the
client names. A client holding a large share of the invoices so costs one partial row per task,
and no join ever carries invoice rows. The pricing scenarios are extra sums of the same
aggregate instead of a self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions.dates import year_month
from billwise.functions.text import clean_text
from billwise.functions.values import DEFAULT_RECODE, discount_rate, recode
from billwise.session import reliable_checkpoint

TOTAL_TYPE = "decimal(38,2)"
PRICED_TYPE = "decimal(38,3)"

# The billing window of the month-over-month report, both ends inclusive.
GROWTH_START = dt.date(2024, 1, 1)
GROWTH_END = dt.date(2025, 12, 31)

# Discount policies compared by the rate sweep: GROUND, FREIGHT and 2DAY multipliers.
RATE_SCENARIOS = {
    "default": {"GROUND": "0.80", "FREIGHT": "0.70", "2DAY": "0.50"},
    "steep": {"GROUND": "0.40", "FREIGHT": "0.30", "2DAY": "0.20"},
    "mild": {"GROUND": "0.90", "FREIGHT": "0.85", "2DAY": "0.75"},
}

# Thresholds of the two savings views.
SAVINGS_PERCENT_OVER = 50
SAVINGS_AMOUNT_OVER = 500_000


def with_names(sums: DataFrame, clients: DataFrame) -> DataFrame:
    """Per-client sums with the client's name; unknown and unnamed clients fall out of every
    extract. ``clients`` has one row per ``client_id``."""
    names = clients.select("client_id", "client_name").filter(F.col("client_name").isNotNull())
    return sums.join(names, "client_id")


def _sums(invoices: DataFrame, clients: DataFrame, **measures: Column) -> DataFrame:
    """One row per named client with the given aggregates over its invoices."""
    sums = (invoices.filter(F.col("client_id").isNotNull()).groupBy("client_id")
            .agg(*[c.alias(name) for name, c in measures.items()]))
    return with_names(sums, clients).select("client_id", "client_name", *measures)


def _sum_or_zero(c: Column, type_: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_)


def priced(total: Column, shipment: Column, rates: dict[str, str] | None = None) -> Column:
    """The exact discounted amount of one invoice; null when the total is null."""
    return total * discount_rate(shipment, rates)


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double; null when ``whole`` is zero or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def by_total_desc(df: DataFrame, measure: str = "total") -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col("client_id").asc())


def top(df: DataFrame, k: int = 5, measure: str = "total") -> DataFrame:
    """The first ``k`` clients by ``measure``, ties broken by the smaller client id."""
    return by_total_desc(df, measure).limit(k)


def billed_totals(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """The billed total of every named client, in no order."""
    return _sums(invoices, clients, total=_sum_or_zero(F.col("total"), TOTAL_TYPE))


def client_totals(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    return by_total_desc(billed_totals(invoices, clients))


def discounted_totals(invoices: DataFrame, clients: DataFrame,
                      rates: dict[str, str] | None = None) -> DataFrame:
    discounted = priced(F.col("total"), F.col("shipment_type"), rates)
    return by_total_desc(_sums(invoices, clients, total=_sum_or_zero(discounted, PRICED_TYPE)))


def compare_scenarios(invoices: DataFrame, clients: DataFrame,
                      rates: dict[str, str] | None = None) -> DataFrame:
    """Plain and discounted totals side by side.

    Both totals come from the same invoices and the same groups, so one aggregate with two
    sums lines them up without joining two aggregates.
    """
    discounted = priced(F.col("total"), F.col("shipment_type"), rates)
    sums = _sums(invoices, clients, total=_sum_or_zero(F.col("total"), TOTAL_TYPE),
                 discounted_total=_sum_or_zero(discounted, PRICED_TYPE))
    return sums.select("*", (F.col("total") - F.col("discounted_total")).cast(PRICED_TYPE)
                       .alias("difference"))


def invoice_discounts(invoices: DataFrame, rates: dict[str, str] | None = None) -> DataFrame:
    rate = discount_rate(F.col("shipment_type"), rates)
    return invoices.select(
        "invoice_id", "client_id", "shipment_type", "total",
        rate.alias("rate"),
        (F.col("total") * rate).cast(PRICED_TYPE).alias("discounted_total"),
    )


def reclassified_invoice_prices(invoices: DataFrame, rates: dict[str, str] | None = None,
                                rule: tuple[str, str] = DEFAULT_RECODE) -> DataFrame:
    new_type = recode(F.col("shipment_type"), *rule)
    return invoices.select(
        "invoice_id", "client_id", "shipment_type",
        new_type.alias("new_shipment_type"),
        "total",
        priced(F.col("total"), new_type, rates).cast(PRICED_TYPE).alias("new_total"),
    )


def _savings_columns(old: Column, new: Column) -> list[Column]:
    savings = (old - new).cast(PRICED_TYPE)
    return [old.alias("old_total"), new.alias("discounted_total"), savings.alias("savings"),
            percent_of(savings, old).alias("percent_savings")]


def savings_rate_sweep(invoices: DataFrame, clients: DataFrame,
                       scenarios: dict[str, dict[str, str]] | None = None,
                       rule: tuple[str, str] = DEFAULT_RECODE) -> DataFrame:
    """Reclassification savings per client under several rate sets, from one aggregate."""
    scenarios = RATE_SCENARIOS if scenarios is None else scenarios
    new_type = recode(F.col("shipment_type"), *rule)
    names = list(scenarios)
    repriced = {f"_new{i}": _sum_or_zero(priced(F.col("total"), new_type, scenarios[name]),
                                         PRICED_TYPE)
                for i, name in enumerate(names)}
    sums = _sums(invoices, clients, _old=_sum_or_zero(F.col("total"), PRICED_TYPE), **repriced)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.col(f"_new{i}").alias("new"))
        for i, name in enumerate(names)
    ])).alias("s")
    exploded = sums.select("client_id", "client_name", "_old", rows)
    return exploded.select(
        F.col("s.scenario").alias("scenario"), "client_id", "client_name",
        *_savings_columns(F.col("_old"), F.col("s.new")))


def reclassification_savings(invoices: DataFrame, clients: DataFrame,
                             rates: dict[str, str] | None = None,
                             rule: tuple[str, str] = DEFAULT_RECODE) -> DataFrame:
    """Savings if shipments of ``rule[0]`` were billed as ``rule[1]`` and discounted, against
    the undiscounted totals; ordered by discounted total, largest first."""
    new_type = recode(F.col("shipment_type"), *rule)
    sums = _sums(invoices, clients, _old=_sum_or_zero(F.col("total"), PRICED_TYPE),
                 _new=_sum_or_zero(priced(F.col("total"), new_type, rates), PRICED_TYPE))
    out = sums.select("client_id", "client_name", *_savings_columns(F.col("_old"), F.col("_new")))
    return out.orderBy(F.col("discounted_total").desc(), F.col("client_id").asc())


def savings_over_percent(savings: DataFrame, percent: float = SAVINGS_PERCENT_OVER) -> DataFrame:
    return savings.filter(F.col("percent_savings") > F.lit(float(percent)))


def savings_over_amount(savings: DataFrame, amount: float = SAVINGS_AMOUNT_OVER) -> DataFrame:
    return savings.filter(F.col("savings") > F.lit(amount))


def monthly_client_totals(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    months = (invoices.filter(F.col("client_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy("client_id", year_month("start_date").alias("year_month"))
              .agg(_sum_or_zero(F.col("total"), TOTAL_TYPE).alias("total"),
                   F.count(F.lit(1)).alias("invoices")))
    return with_names(months, clients).select("client_id", "client_name", "year_month", "total",
                                              "invoices")


def growth_months(invoices: DataFrame, clients: DataFrame, start: dt.date = GROWTH_START,
                  end: dt.date = GROWTH_END) -> DataFrame:
    """Per named client and month (null for undated invoices): the total of all its invoices,
    and the total and number of those dated in [start, end].

    The growth series reads these few rows more than once, so they are stored here.
    """
    inside = F.col("start_date").between(F.lit(start), F.lit(end))
    months = (invoices.filter(F.col("client_id").isNotNull())
              .groupBy("client_id", year_month("start_date").alias("year_month"))
              .agg(_sum_or_zero(F.col("total"), TOTAL_TYPE).alias("all_total"),
                   _sum_or_zero(F.when(inside, F.col("total")), TOTAL_TYPE).alias("total"),
                   F.count_if(inside).alias("invoices")))
    return reliable_checkpoint(with_names(months, clients))


def growth_series(months: DataFrame, first_period: str = "first_row") -> DataFrame:
    """The change of each month of ``growth_months`` from the client's previous billed month.

    ``first_period`` decides the first month of a client, which has nothing to compare with:
    ``"first_row"`` reports 0 only for the first row of the whole table (smallest client id,
    then earliest month) and null for every other client's first month; ``"each_key"``
    reports 0 for every client's first month.
    """
    if first_period not in ("first_row", "each_key"):
        raise ValueError(f"unknown first_period {first_period!r}")
    months = months.filter(F.col("invoices") > 0)
    # Each client has at most one row per month, so this window is small per partition.
    prev = F.lag("total").over(Window.partitionBy("client_id").orderBy("year_month"))
    series = months.withColumn("_prev", prev)
    delta = (F.col("total") - F.col("_prev")).cast(TOTAL_TYPE)
    pct = percent_of(delta, F.col("_prev"))
    if first_period == "each_key":
        series = series.withColumn("_zero", F.col("_prev").isNull())
    else:
        # The table's first row is the first month of the smallest client id. A one-row
        # aggregate always fits a broadcast.
        first = months.agg(F.min("client_id").alias("_first_client"))
        series = (series.join(F.broadcast(first),
                              F.col("client_id") == F.col("_first_client"), "left")
                  .withColumn("_zero", F.col("_prev").isNull() & F.col("_first_client").isNotNull()))
    return series.select(
        "client_id", "client_name", "year_month", "total",
        F.when(F.col("_zero"), F.lit(0)).otherwise(delta).cast(TOTAL_TYPE).alias("mom_delta"),
        F.when(F.col("_zero"), F.lit(0.0)).otherwise(pct).cast("double").alias("mom_growth_pct"),
    ).orderBy("client_id", "year_month")


def monthly_growth(invoices: DataFrame, clients: DataFrame, start: dt.date = GROWTH_START,
                   end: dt.date = GROWTH_END, first_period: str = "first_row") -> DataFrame:
    """Monthly totals per client in [start, end] with the change from the client's previous
    billed month; see ``growth_series``."""
    return growth_series(growth_months(invoices, clients, start, end), first_period)


def top_clients_growth(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """The growth series of the five clients with the largest total over all dates. The five ids
    are a bounded, broadcast semi-join side; growth is computed over all clients first."""
    months = growth_months(invoices, clients)
    five = top(months.groupBy("client_id").agg(F.sum("all_total").alias("total")))
    return (growth_series(months).join(F.broadcast(five.select("client_id")), "client_id",
                                       "left_semi")
            .orderBy("client_id", "year_month"))


def client_scorecard(invoices: DataFrame, clients: DataFrame,
                     rates: dict[str, str] | None = None,
                     rule: tuple[str, str] = DEFAULT_RECODE) -> DataFrame:
    """One row per billed client: totals under each policy, savings and billing activity.

    Rows are first reduced to one per client and month, which also gives the distinct month
    count without a separate distinct aggregate.
    """
    total = F.col("total")
    new_type = recode(F.col("shipment_type"), *rule)
    rows = invoices.filter(F.col("client_id").isNotNull()).select(
        "client_id", "start_date", total.alias("total"),
        priced(total, F.col("shipment_type"), rates).alias("_disc"),
        priced(total, new_type, rates).alias("_reclass"),
        year_month("start_date").alias("_month"),
    )
    per_month = rows.groupBy("client_id", "_month").agg(
        F.sum("total").alias("_t"), F.sum("_disc").alias("_d"), F.sum("_reclass").alias("_r"),
        F.count(F.lit(1)).alias("_n"), F.min("start_date").alias("_first"),
        F.max("start_date").alias("_last"))
    per_client = per_month.groupBy("client_id").agg(
        _sum_or_zero(F.col("_t"), TOTAL_TYPE).alias("total"),
        _sum_or_zero(F.col("_d"), PRICED_TYPE).alias("discounted_total"),
        _sum_or_zero(F.col("_t"), PRICED_TYPE).alias("_old"),
        _sum_or_zero(F.col("_r"), PRICED_TYPE).alias("_new"),
        F.sum("_n").cast("bigint").alias("invoices"),
        F.count("_month").alias("months_billed"),
        F.min("_first").alias("first_billed"),
        F.max("_last").alias("last_billed"))
    savings = (F.col("_old") - F.col("_new")).cast(PRICED_TYPE)
    return with_names(per_client, clients).select(
        "client_id", "client_name", "total", "discounted_total",
        savings.alias("savings"), percent_of(savings, F.col("_old")).alias("percent_savings"),
        "invoices", "months_billed", "first_billed", "last_billed")


def revenue_share_by_tier(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Billed total per month and client tier with the tier's share of the month.

    Tiers are compared without surrounding white space and in lower case; clients without a tier
    form a group of their own. The share is null in a month that adds up to 0.
    """
    tiers = clients.filter(F.col("client_name").isNotNull()).select(
        "client_id", F.lower(clean_text("tier")).alias("tier"))
    dated = invoices.filter(F.col("client_id").isNotNull() & F.col("start_date").isNotNull())
    months = (dated.groupBy("client_id", year_month("start_date").alias("year_month"))
              .agg(F.sum("total").alias("total")))
    totals = (months.join(tiers, "client_id").groupBy("year_month", "tier")
              .agg(_sum_or_zero(F.col("total"), TOTAL_TYPE).alias("total")))
    # One row per tier and month: a month's rows are few.
    month = F.sum("total").over(Window.partitionBy("year_month"))
    return totals.select("year_month", "tier", "total",
                         F.when(month != 0, F.col("total").cast("double") / month.cast("double"))
                         .alias("share"))
