"""Ready-made jobs over a folder of Parquet tables: each takes (spark, root)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import (decontaminate, exact_dedup, language, lexical_search, licenses,
                          line_dedup, mixing, near_dedup, pii, sharding, url_filter,
                          vector_codes, web_text)
from billwise.llm.text import read_table
from billwise.session import broadcast_if_small, reliable_checkpoint, scratch_path


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, ignoring the case of A-Z, and which one stays."""
    marked = exact_dedup.mark_exact_copies(spark, f"{root.rstrip('/')}/documents.parquet")
    return marked.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document, so that sources meet their targets."""
    return (mixing.mix_sources(read_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document is placed on."""
    return sharding.assign_shards(read_table(spark, root, "documents")
                                  .select("doc_id", "text")).drop("text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and highest score of the personal data in each document."""
    found = pii.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["order"] < len(pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[F.size(of(k.name)).cast("long").alias(f"n_{k.name}") for k in pii.BASE_KINDS],
        F.sha2(pii.spans_as_text(base), 256).alias("base_sha256"),
        pii.spans_as_text(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Where licence phrases stand in each document, and the licences that it names."""
    found = licenses.find_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licenses.label_list(base).alias("base_labels"),
        licenses.label_list(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0))
        .alias("score"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the number of edits to each."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"),
                                    read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the labelled documents."""
    return (language.identify_languages(read_table(spark, root, "documents"))
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                    "language.score", "language.rejected"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(docs, line_dedup.file_batches(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are nearly the same, and the one of each that stays."""
    return near_dedup.group_near_copies(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return (web_text.extract_text(read_table(spark, root, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as a 16-byte code, with its own error and that of all with its label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, "
                                         "label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    coded = reliable_checkpoint(vector_codes.encode(vectors, books).select(
        "vec_id", "label", "error",
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
        .alias("code")))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(
        F.sum("error").alias("label_error"))
    return (coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by which rule or by its likeness to ruled ones."""
    return (url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that have most in common with each benchmark item, word by word."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    folder = scratch_path(spark, "lexical-index")
    lexical_search.build_index(docs).write.parquet(folder)
    return lexical_search.search(spark.read.parquet(folder), docs,
                                 read_table(spark, root, "benchmark"))
