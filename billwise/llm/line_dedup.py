"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Documents come in batches. A run holds the lines that a batch was the first to show: a 128-bit
hash of each line, in how many documents it stood, and the largest document id among them. Each
new batch is merged against the runs: lines that no run has yet (an anti-join) become the
batch's own run, the others are noted as seen again. Runs therefore never overlap. When a level
holds ``FANOUT`` runs, they are merged into one sorted run of the next level, so every line is
rewritten only as often as there are levels.

Runs are tables bucketed by hash: a new batch is dealt over the same buckets and meets the runs
there, so that earlier runs are read but never shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.session import broadcast_if_small, reliable_checkpoint, scratch_path

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
FANOUT = 4
BATCHES = 4

_BLANKS = " \t\n\x0b\x0c\r"
_HASH = ["line_a", "line_b"]
_ENTRY = "line_a long, line_b long, documents long, last_id long"


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(_BLANKS)))


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes: among 10^12 lines, even one clash is unlikely."""
    return [F.xxhash64(key).alias("line_a"), F.xxhash64(F.lit("b"), key).alias("line_b")]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, line_a and line_b of each document's distinct lines of ``least_chars`` or more."""
    keys = F.transform(_lines(F.col("text")), line_key)
    return (docs.select("doc_id", F.explode(F.array_distinct(
                F.filter(keys, lambda k: F.length(k) >= least_chars))).alias("key"))
            .select("doc_id", *_hashes(F.col("key"))))


class LineRuns:
    """The runs of one corpus: bucketed tables whose files lie below ``folder``.

    Each batch is written once, its new lines and those seen before in separate partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.batches: list[str] = []
        self.tables: list[str] = []
        self._name = f"line_runs_{uuid.uuid4().hex}"
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, lines: DataFrame) -> str:
        table = f"{self._name}_{len(self.tables)}"
        (lines.write.partitionBy("seen").bucketBy(self._buckets, *_HASH).sortBy(*_HASH)
         .option("path", f"{self.folder}/{table}").saveAsTable(table))
        self.tables.append(table)
        return table

    def _read(self, tables: list[str], seen: bool) -> DataFrame:
        if not tables:
            return self.spark.createDataFrame([], _ENTRY)
        parts = [self.spark.table(t).filter(F.col("seen") == seen).drop("seen") for t in tables]
        return reduce(DataFrame.unionByName, parts)

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame, least_chars: int = LEAST_CHARS) -> None:
        lines = (long_lines(batch, least_chars).groupBy(*_HASH)
                 .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id")))
        # One join per run: Spark forgets the buckets of a union.
        found = []
        for run in self._runs():
            found.append(f"in_{run}")
            known = self._read([run], False).select(*_HASH, F.lit(True).alias(found[-1]))
            lines = lines.join(known, _HASH, "left")
        run = self._write(lines.withColumn("seen", F.coalesce(*found, F.lit(False))).drop(*found))
        self.batches.append(run)
        self.levels[0].append(run)
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                merged = self._read(runs, False).withColumn("seen", F.lit(False))
                self.levels[level + 1].append(self._write(merged))
                self.levels[level] = []

    def frequent(self, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
        """Lines of at least so many documents, with the last document that has each."""
        again = self._read(self.batches, True).groupBy(*_HASH).agg(
            F.sum("documents").alias("more"), F.max("last_id").alias("later_id"))
        joined = [self._read([run], False).join(again, _HASH, "left") for run in self._runs()]
        if not joined:
            return self._read([], False).select(*_HASH, "last_id")
        return (reduce(DataFrame.unionByName, joined)
                .filter(F.col("documents") + F.coalesce("more", F.lit(0)) >= least_documents)
                .select(*_HASH, F.greatest("last_id", "later_id").alias("last_id")))

    def forget(self) -> None:
        """Take the runs' tables out of the catalogue again."""
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _stay_flags(dropped: Column) -> Column:
    """For sorted positions of dropped lines: whether each line up to the last of them stays."""
    before = F.slice(F.concat(F.array(F.lit(-1)), dropped), F.lit(1), F.size(dropped))
    return F.flatten(F.zip_with(dropped, before, lambda at, last: F.concat(
        F.array_repeat(F.lit(True), at - last - 1), F.array(F.lit(False)))))


def drop_repeated_lines(docs: DataFrame, batches: Iterable[DataFrame],
                        least_chars: int = LEAST_CHARS,
                        least_documents: int = LEAST_DOCUMENTS,
                        fanout: int = FANOUT) -> DataFrame:
    """``docs`` (the rows of all ``batches``) with their texts freed of repeated lines, and the
    columns n_lines (before) and n_dropped.

    Lines are compared without white space at their ends and without the case of A-Z. One of at
    least ``least_chars`` characters that stands in ``least_documents`` or more documents stays
    only in the one with the largest id. A null or empty text is one empty line. Every row
    counts as a document, also one that repeats an id; rows with the same id are treated alike,
    and a null id is smaller than any other.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, scratch_path(spark, "line-runs"), fanout)
    try:
        for batch in batches:
            runs.add(batch.select("doc_id", "text"), least_chars)
        # One row per repeated line of the corpus; broadcast only if few, which is checked.
        frequent = broadcast_if_small(reliable_checkpoint(runs.frequent(least_documents)))
    finally:
        runs.forget()

    # Rows that repeat an id may differ in text, and so in the positions of their lines.
    row = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    lines = _lines(F.col("text"))
    placed = F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), line_key(line).alias("key"))), lambda p: F.length(p["key"]) >= least_chars)
    flags = reliable_checkpoint(
        # Hashed in a step of its own: once per text, not once per line.
        docs.select(*row, placed.alias("lines"))
        .select("_id", "_text", F.explode("lines").alias("line"))
        .select("_id", "_text", "line.at", *_hashes(F.col("line.key"))).join(frequent, _HASH)
        .filter(~F.col("_id").eqNullSafe(F.col("last_id")))
        .groupBy("_id", "_text")
        .agg(_stay_flags(F.sort_array(F.collect_set("at"))).alias("_stay")))

    left = F.when(F.col("_stay").isNull(), lines).otherwise(
        F.filter(lines, lambda line, i: F.coalesce(F.get("_stay", i), F.lit(True))))
    return (docs.drop("n_lines", "n_dropped")
            .join(flags, F.col("doc_id").eqNullSafe(F.col("_id"))
                  & (F.xxhash64("text") == F.col("_text")), "left")
            .withColumns({"n_lines": F.size(lines).cast("long"), "_left": left})
            .withColumns({"n_dropped": F.col("n_lines") - F.size("_left"),
                          "text": F.array_join("_left", "\n")})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    "n_lines", "n_dropped"))


def file_batches(docs: DataFrame, batches: int = BATCHES) -> list[DataFrame]:
    """The files behind ``docs`` in up to ``batches`` shares, in order of their names."""
    files = sorted(docs.inputFiles())
    share = max(1, -(-len(files) // batches))
    return [docs.sparkSession.read.schema(docs.schema).parquet(*files[i:i + share])
            for i in range(0, len(files), share)]
