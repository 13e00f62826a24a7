"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Texts of one byte per character take Spark's own ``lower``, which does the same to them
    and is several times faster than ``translate``.
    """
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def identity_hash(seed: int, doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit hash of the document's id, or of its text where the id is null."""
    return (F.when(F.col(doc_id).isNull(), F.xxhash64(F.lit(seed), F.lit("text"), F.col(text)))
            .otherwise(F.xxhash64(F.lit(seed), F.col(doc_id))))
