"""Exact de-duplication as a stream with keyed state on disk.

Files of documents arrive as a stream. The state holds, per digest of the normalised text, how
many rows had it, the largest document id among them and where that row's content lies (file
and row); it lives in RocksDB on the executors' disks, is backed up to the checkpoint folder and
never expires. Every micro-batch writes the entries it changed, under its own number, so a
batch that is done again after a stop replaces its earlier output.

A digest that was hit more than once is not yet proof: the full texts behind it are compared,
and should two different texts ever share a digest, their rows are grouped by the texts
themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.session import reliable_checkpoint, scratch_path

# State on disk, without the megabytes that RocksDB otherwise reserves ahead per partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Input of one micro-batch; bounds what a restart has to do again.
BATCH_BYTES = 64 * 2 ** 30


def normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def track_digests(spark: SparkSession, path: str, digest: Callable[[Column], Column],
                  state_dir: str, batch_bytes: int = BATCH_BYTES,
                  files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the files at ``path`` that the state in ``state_dir`` hasn't seen.

    Returns digest, group_size, keep_id and locator (file and row) for every digest so far.
    """
    limit = (("maxFilesPerTrigger", files_per_batch) if files_per_batch
             else ("maxBytesPerTrigger", batch_bytes))
    # Streams read a folder or a pattern. This pattern matches the path alone, file or folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    arriving = spark.readStream.schema(spark.read.parquet(path).schema).option(*limit).parquet(
        pattern).select(
        digest(normalised(F.col("text"))).alias("digest"),
        F.struct("doc_id", F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("holder"))
    state = arriving.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                           F.max("holder").alias("holder"))

    changes = f"{state_dir}/changes"

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (state.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{state_dir}/progress")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # Counts only grow, so the latest entry of a digest is the largest.
    latest = (spark.read.schema("digest string, group_size long, holder struct<doc_id: long, "
                                "file: string, row: long>, batch int").parquet(changes)
              .groupBy("digest").agg(F.max(F.struct("group_size", "holder")).alias("_last")))
    return latest.select("digest", "_last.group_size",
                         F.col("_last.holder.doc_id").alias("keep_id"),
                         F.struct("_last.holder.file", "_last.holder.row").alias("locator"))


def mark_exact_copies(spark: SparkSession, path: str, state_dir: str | None = None,
                      digest: Callable[[Column], Column] = text_digest, **stream) -> DataFrame:
    """For every document at ``path``: doc_id, keep_id (the row of its text that stays),
    group_size, kept and digest.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest
    doc_id of equal texts stays (null ids only where there is no other); of repeated rows with
    that id, the last in file order. An empty table gives an empty result. With a lasting
    ``state_dir``, later calls read only files that are new for the state.
    """
    state_dir = state_dir or scratch_path(spark, "exact-dedup")
    groups = track_digests(spark, path, digest, state_dir, **stream)
    docs = spark.read.parquet(path)
    rows = reliable_checkpoint(docs.select(
        "doc_id", digest(normalised(F.col("text"))).alias("digest"),
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("at")))

    # A digest with two different texts is a clash. Tasks reduce the copies of a text to one before
    # they hand it on, so that even a text with very many copies costs one row per task.
    texts = docs.select(normalised(F.col("text")).alias("text"))
    clashes = reliable_checkpoint(
        texts.withColumn("digest", digest(F.col("text")))
        .groupBy("digest").agg(F.count_distinct("text").alias("texts"))
        .filter(F.col("texts") > 1).select("digest"))
    joined = rows.join(groups, "digest")
    result = joined.select("doc_id", "keep_id", "group_size",
                           (F.col("at") == F.col("locator")).alias("kept"), "digest")
    if clashes.isEmpty():
        return result
    clashing = (docs.select("doc_id", normalised(F.col("text")).alias("text"),
                            F.struct(F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias("at"))
                .withColumn("digest", digest(F.col("text"))).join(clashes, "digest"))
    by_text = clashing.groupBy("text").agg(F.count(F.lit(1)).alias("group_size"),
                                           F.max(F.struct("doc_id", "at")).alias("holder"))
    settled = clashing.join(by_text, "text").select(
        "doc_id", F.col("holder.doc_id").alias("keep_id"), "group_size",
        (F.col("at") == F.col("holder.at")).alias("kept"), "digest")
    return result.join(clashes, "digest", "left_anti").select(settled.columns).union(settled)
