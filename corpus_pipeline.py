"""A training corpus from raw documents: known languages only, no near-duplicates, no benchmark
items, sources mixed to their targets, and every document placed on a shard.

Each stage takes (spark, docs, root), where docs has the columns of the documents table and root
is the folder of tables. Its result is written before the next stage reads it, so a lost
executor never sets a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import decontaminate, language, mixing, near_dedup, sharding
from billwise.llm.text import read_table
from billwise.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are far from every language, or have no letters at all."""
    judged = language.identify_languages(docs).filter(~F.col("language.rejected"))
    return judged.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of the documents that share 80 % of their shingles."""
    return near_dedup.drop_near_copies(docs, least_percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.drop_leaked(docs, read_table(spark, root, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that each source meets its share of the mix."""
    return mixing.materialize_mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; the result is read from the last one's files."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
