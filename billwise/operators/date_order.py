"""Whether a file's numeric dates put the day or the month first.

``05-06-2021`` can be read both ways, but ``25-06-2021`` cannot. The dates that have one reading
only decide for all dates of their file and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions.dates import parse_clean_date
from billwise.functions.text import trim_text

NUMERIC_DATE = r"^\d{1,2}(?:/\d{1,2}/(?:\d{2}|\d{4})|-\d{1,2}-\d{4})$"


def date_order_by_file(values: DataFrame) -> DataFrame:
    """One row per file, column and separator with numeric dates: the counts of dates that are real
    only with the month or only with the day first, or with both, and the order they suggest.

    Takes file_name, column_name and value, a row for each time a value occurs. Without more
    evidence for one order, slashes put the month first and dashes the day, as elsewhere.
    ``changed`` counts the dates that are read differently than that.
    """
    text = F.col("text")
    separator = F.regexp_extract(text, "[/-]", 0)
    usual = parse_clean_date(text)
    other = parse_clean_date(F.regexp_replace(text, r"^(\d+)([/-])(\d+)", "$3$2$1"))
    slashes = F.col("separator") == "/"
    read = (values.select("file_name", "column_name", trim_text("value").alias("text"))
            .filter(text.rlike(NUMERIC_DATE))
            .groupBy("file_name", "column_name", "text").agg(F.count(F.lit(1)).alias("times"))
            .select("file_name", "column_name", "times", separator.alias("separator"),
                    usual.alias("usual"), other.alias("other")))
    month, day = (F.when(slashes, F.col(a)).otherwise(F.col(b))
                  for a, b in (("usual", "other"), ("other", "usual")))
    times = lambda which: F.coalesce(F.sum(F.when(which, F.col("times"))), F.lit(0))
    counted = (read.filter(month.isNotNull() | day.isNotNull())
               .groupBy("file_name", "column_name", "separator")
               .agg(times(day.isNull()).alias("month_only"),
                    times(month.isNull()).alias("day_only"),
                    times(month.isNotNull() & day.isNotNull()).alias("both"),
                    times(~F.col("usual").eqNullSafe(F.col("other"))).alias("_differ")))
    usual_order = F.when(slashes, "month").otherwise("day")
    order = (F.when(F.col("day_only") > F.col("month_only"), "day")
             .when(F.col("day_only") < F.col("month_only"), "month").otherwise(usual_order))
    return (counted.withColumn("date_order", order)
            .select("file_name", "column_name", "separator", "month_only", "day_only", "both",
                    "date_order", F.when(F.col("date_order") == usual_order, F.lit(0))
                    .otherwise(F.col("_differ")).cast("long").alias("changed")))
