"""The client behind a payer's name, though the name is misspelt.

Two names that are up to two edits apart become equal once up to two letters are deleted from each.
Names are therefore looked up under all their shortened forms, which finds every close name without
comparing all with all, and the edit distance confirms what was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.text import clean_text
from billwise.session import reliable_checkpoint

MOST_EDITS = 2
# Letters that are deleted from the first so many characters only, which names that are close
# share as well. Long names get no more forms than this allows: 301.
HEAD = 24


def plain_name(name: Column | str) -> Column:
    """Lower-case ASCII letters and spaces only."""
    return F.lower(F.trim(F.regexp_replace(name, "[^A-Za-z ]", "")))


def _shortened(name: Column) -> Column:
    """Hashes of the name's head with none, one or two of its letters deleted."""
    head = F.substring(name, 1, HEAD)
    size = F.greatest(F.length(head), F.lit(1))
    without = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(i, size), lambda j: F.xxhash64(F.concat(
            head.substr(F.lit(1), i - 1), head.substr(i + 1, F.greatest(j - i - 1, F.lit(0))),
            head.substr(j + 1, F.lit(HEAD)))))))
    return F.array_distinct(F.array_append(without, F.xxhash64(head)))


def close_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """payer_name, client_name and distance of all pairs at most ``MOST_EDITS`` edits apart.

    Takes distinct plain names: ``payer_name`` of ``wanted`` and ``client_name`` of ``known``. A name
    has up to 301 forms, far more than Spark expects of it, so the forms are never broadcast.
    """
    form = lambda name: F.explode(_shortened(F.col(name))).alias("form")
    distance = F.levenshtein("payer_name", "client_name", MOST_EDITS)
    return (wanted.select("payer_name", form("payer_name"))
            .join(known.select("client_name", form("client_name")).hint("merge"), "form")
            .select("payer_name", "client_name", distance.alias("distance"))
            .filter(F.col("distance") >= 0).distinct())


def match_payer_names(payers: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per distinct plain name in the first column of ``payers``: payer_name, distance,
    candidates and client_id.

    ``distance`` is that to the closest name of ``clients`` (client_id, client_name), null if it is
    over ``MOST_EDITS``; ``candidates`` counts the clients that close. Only a single one is given as
    ``client_id``: names that clients share, or that are equally near to several, stay open.
    """
    raw = clean_text(F.col(payers.columns[0]))
    wanted = reliable_checkpoint(payers.select(plain_name(raw).alias("payer_name")).distinct()
                                 .filter(F.col("payer_name") != ""))
    known = reliable_checkpoint(
        clients.filter(F.col("client_name").isNotNull())
        .groupBy(plain_name("client_name").alias("client_name"))
        .agg(F.count(F.lit(1)).alias("clients"), F.min("client_id").alias("client_id")))
    same = wanted.join(known.select(F.col("client_name").alias("payer_name")), "payer_name")
    misspelt = wanted.join(known, wanted["payer_name"] == known["client_name"], "left_anti")
    pairs = same.select("payer_name", F.col("payer_name").alias("client_name"),
                        F.lit(0).alias("distance")).union(
        close_names(misspelt, known.select("client_name")))
    nearest = (pairs.join(known, "client_name").groupBy("payer_name", "distance")
               .agg(F.sum("clients").alias("candidates"), F.min("client_id").alias("client_id"))
               .groupBy("payer_name")
               .agg(F.min(F.struct("distance", "candidates", "client_id")).alias("nearest")))
    return (wanted.join(nearest, "payer_name", "left")
            .select("payer_name", "nearest.distance",
                    F.coalesce("nearest.candidates", F.lit(0)).alias("candidates"),
                    F.when(F.col("nearest.candidates") == 1, F.col("nearest.client_id"))
                    .alias("client_id")))
