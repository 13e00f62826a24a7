"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget of several times the source first takes every
document that many whole times (epochs); the fraction left is drawn by Efraimidis-Spirakis
sampling: a document of quality weight w gets the exponential key -ln(u) / w, with u drawn
from a hash of its id, and the documents with the smallest keys are taken until their words
reach the rest of the budget.

The sorted prefix sum of a source never runs in one task: keys fall into buckets of about
``BUCKET_ROWS`` documents, bucket sums are added up first, and documents are sorted within
their bucket only. What comes out is one rule per source (epochs and a cut-off key), which any
later job can apply to the documents without joining them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import WORD, identity_hash, word_count
from billwise.session import broadcast_if_small, reliable_checkpoint

SOURCE_WEIGHTS = (5, 2, 1)
# Words of the mix, as a share of all words, and the most often a source may be repeated.
SHARE = 1.5
MAX_EPOCHS = 2.0
# Quality weights lie between this and 1, which also bounds how uneven the buckets can be.
LEAST_QUALITY = 0.25
BUCKET_ROWS = 10_000
SEED = 5


def quality_weight(text: str = "text") -> Column:
    """Between ``LEAST_QUALITY`` and 1: how varied the words are, as distinct words over twice
    the root of all words. Text that repeats itself gets a low weight."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    count = F.greatest(F.size(words), F.lit(1))
    variety = F.size(F.array_distinct(words)) / (2 * F.sqrt(count))
    return F.greatest(F.lit(LEAST_QUALITY), F.least(F.lit(1.0), variety))


def sampling_key(quality: Column, seed: int = SEED) -> Column:
    """The exponential key: the same on every run, smaller for better documents on average."""
    u = (F.shiftrightunsigned(identity_hash(seed), 11) + 0.5) / float(2 ** 53)
    return -F.log(u) / quality


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and split ``share`` of
    all words by weight. No target exceeds ``max_epochs`` times its source; the excess goes to
    the others by weight. Seen as filling vessels of width weight and height cap / weight to a
    common level, the level is the highest that any number of full vessels leaves to the rest.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("_height", F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    return (
        sizes
        .withColumn("_turn", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                            F.col("_turn") % len(weights) + 1))
        .withColumn("_cap", max_epochs * F.col("source_size"))
        .withColumn("_height", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", (share * F.sum("source_size").over(everything) - before("_cap"))
                    / (F.sum("_weight").over(everything) - before("_weight")))
        .withColumn("target", F.least(F.col("_cap"), F.col("_weight")
                                      * F.max("_level").over(everything)))
        .select("source", "source_size", "target")
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``sampling_key``."""
    return docs.withColumns({"size": word_count(F.col("text")),
                             "sampling_key": sampling_key(quality_weight())})


def mixing_rules(sized: DataFrame, bucket_rows: int = BUCKET_ROWS, **targets) -> DataFrame:
    """One row per source: source_size, target, ``epochs`` (whole repeats of every document)
    and ``cut_key`` (documents with a key up to it are taken once more; null: none).

    ``sized`` needs source, size and sampling_key and is read several times; pass a stored
    table. The last document taken is the one that brings the sum nearest to the target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("_rows"))
    rules = reliable_checkpoint(
        source_targets(sources.drop("_rows"), **targets)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
            F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
        .join(sources.select("source", "_rows"), F.col("_source").eqNullSafe(F.col("source")))
        .drop("_source"))
    # exp(-key * least weight) lies in (0, 1] and never crowds more than 1 / LEAST_QUALITY
    # times the mean into one bucket.
    place = 1 - F.exp(-F.col("sampling_key") * LEAST_QUALITY)
    keyed = (
        sized.select(F.col("source").alias("_source"), "size", "sampling_key")
        .join(broadcast_if_small(rules.select("source", "_rest", "_rows")),
              F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("_bucket", F.floor(place * F.ceil(F.col("_rows") / bucket_rows)))
        .select("source", "_rest", "_bucket", "size", "sampling_key"))
    sums = keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = (Window.partitionBy("source").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select(F.col("source").alias("_source"), F.col("_bucket").alias("_in"),
                         F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy("source", "_bucket").orderBy("sampling_key", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (
        keyed.join(starts, F.col("source").eqNullSafe(F.col("_source"))
                   & (F.col("_bucket") == F.col("_in")))
        .withColumn("_upto", F.col("_start") + F.sum("size").over(within))
        .filter((F.col("_upto") - F.col("size") / 2 <= F.col("_rest")) & (F.col("_rest") > 0))
        .groupBy(F.col("source").alias("_source")).agg(F.max("sampling_key").alias("cut_key")))
    return reliable_checkpoint(
        rules.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", "epochs", "cut_key"))


def apply_rules(sized: DataFrame, rules: DataFrame) -> DataFrame:
    """``sized`` with source_size, target, ``copies`` (how often the mix holds the document)
    and ``taken`` (its words times copies)."""
    once_more = F.coalesce(F.col("sampling_key") <= F.col("cut_key"), F.lit(False)).cast("long")
    extra = ("source_size", "target", "copies", "taken")
    kept = [c for c in sized.columns if c not in extra]
    return (sized.select(*kept)
            .join(broadcast_if_small(rules.withColumnRenamed("source", "_source")),
                  F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("epochs") + once_more)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*kept, *extra))


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The mix's plan for every document: doc_id, source, size, source_size, target, copies,
    taken.

    A null text has size 0; a null source is a source of its own; a null id is drawn by its
    text. Rows with the same id and weight are taken together. An empty table stays empty.
    """
    sized = reliable_checkpoint(measured(docs.select("doc_id", "source", "text")).drop("text"))
    return apply_rules(sized, mixing_rules(sized, **targets)).drop("sampling_key")


def materialize_mix(docs: DataFrame, **targets) -> DataFrame:
    """The mixed corpus itself: rows of ``docs`` as often as the mix holds them."""
    sized = measured(docs.select("doc_id", "source", "text")).drop("text")
    rules = mixing_rules(reliable_checkpoint(sized.drop("doc_id")), **targets)
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "text")
    repeated = (apply_rules(measured(marked), rules).filter(F.col("copies") > 0)
                .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return repeated.select("_row.*")
