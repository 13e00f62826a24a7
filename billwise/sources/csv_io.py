"""CSV extracts: one folder per table with a header row, overwritten on every run.

Values are written exactly: surrounding spaces are kept (Spark trims them by default), quotes
are doubled, null is an empty field and an empty string a quoted empty field, so reading the
folder back as text gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV folder with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("multiLine", "true").option("enforceSchema", "false").csv(path))
