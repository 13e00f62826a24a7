"""URL filter: rules decide where they fit, character language models everywhere else.

The addresses that rules allow or block are examples. Two Markov models of their characters, one
per verdict, give the probability of each character after up to ``ORDER`` others; contexts that a
model knows little about lean on shorter ones. An address is allowed if the models' difference in
log-likelihood per character reaches a limit, which is set on examples that the models never saw.

All of it is counted over every address: a table of distinct character sequences holds the models,
so they grow with the corpus and nothing of them passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.session import broadcast_if_small, reliable_checkpoint

ALLOW, BLOCK = "allow", "block"
# A host, with all below it, and the start of the path.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
# Characters that the next one depends on, at most.
ORDER = 4
# Chance of a character that a model has never seen.
UNSEEN = 1 / 256
# One example in so many sets the limit instead of teaching the models.
FOLDS = 5
# Sequences that make up this share of all text, 10,000 at most, are joined by broadcast.
COMMON_SHARE = 1e-4
_START, _END = "\u0002", "\u0003"


def host_of(url: Column) -> Column:
    """Lower-cased; empty for null and for text without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What the models read: host and path, without scheme, query and fragment."""
    return ascii_lower(F.regexp_replace(F.coalesce(url, F.lit("")),
                                        r"(?s)^[^/?#]*?://|[?#].*$", ""))


def _sequences(text: Column) -> Column:
    """Every character of a text, and its end, each after the ``ORDER`` characters before it."""
    chars = F.split(F.concat(F.lit(_START * ORDER), text, F.lit(_END)), "")
    return F.transform(F.sequence(F.lit(1), F.char_length(text) + 1),
                       lambda i: F.array_join(F.slice(chars, i, ORDER + 1), ""))


def _log_ratios(sequences: DataFrame) -> DataFrame:
    """``ratio`` of each distinct sequence: log-likelihood of its last character among allowed
    addresses less that among blocked ones.

    Takes ``sequence`` and its counts ``allow`` and ``block``. A context seen n times with t
    different characters gives its shorter form a weight of t in n + t.
    """
    shorter = None
    for length in range(1, ORDER + 2):
        last = lambda c, n: F.substring(c, -n, n) if n else F.lit("")
        known = (sequences.groupBy(last(F.col("sequence"), length).alias("sequence"))
                 .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK),
                      F.sum("rows").alias("rows"))
                 .withColumn("_short", last(F.col("sequence"), length - 1)))
        if shorter is None:
            known = known.withColumns({f"_{v}": F.lit(UNSEEN) for v in (ALLOW, BLOCK)})
        else:
            known = known.join(shorter, "_short")
        # As many rows as there are different characters.
        context = Window.partitionBy(F.substring("sequence", 1, length - 1))
        chances = {}
        for v in (ALLOW, BLOCK):
            kinds = F.sum(F.when(F.col(v) > 0, 1).otherwise(0)).over(context)
            times = F.sum(v).over(context)
            chances[v] = F.when(times > 0, (F.col(v) + kinds * F.col(f"_{v}")) / (times + kinds)
                                ).otherwise(F.col(f"_{v}"))
        known = known.select("sequence", "rows", *[c.alias(f"_{v}") for v, c in chances.items()])
        shorter = known.drop("rows").withColumnRenamed("sequence", "_short")
    return known.select("sequence", "rows",
                        (F.log(f"_{ALLOW}") - F.log(f"_{BLOCK}")).alias("ratio"))


def _scores(addresses: DataFrame) -> DataFrame:
    """id and score of each address: the mean ratio of its characters."""
    spelled = addresses.select("id", F.explode(_sequences(F.col("text"))).alias("sequence"))
    teaches = lambda v: F.count_if((F.col("example") == v) & ~F.col("held_out"))
    counted = reliable_checkpoint(
        addresses.select("example", "held_out",
                         F.explode(_sequences(F.col("text"))).alias("sequence"))
        .groupBy("sequence").agg(teaches(ALLOW).alias(ALLOW), teaches(BLOCK).alias(BLOCK),
                                 F.count(F.lit(1)).alias("rows")))
    ratios = reliable_checkpoint(_log_ratios(counted))
    total = ratios.agg(F.sum("rows")).first()[0] or 0
    common = F.col("rows") >= total * COMMON_SHARE
    # Sequences such as "www." stand in most addresses; their rows never meet in one task.
    often = spelled.join(F.broadcast(ratios.filter(common).drop("rows")), "sequence")
    seldom = spelled.join(ratios.filter(~common).drop("rows"), "sequence")
    parts = [p.groupBy("id").agg(F.sum("ratio").alias("ratio"), F.count(F.lit(1)).alias("chars"))
             for p in (often, seldom)]
    return (parts[0].union(parts[1]).groupBy("id")
            .agg((F.sum("ratio") / F.sum("chars")).alias("score")))


def _limit(scored: DataFrame) -> float:
    """The score that best separates the examples set aside: the sum of the shares of allowed
    ones from it on and of blocked ones below it is greatest. Scores count in steps of 0.01."""
    steps = (scored.filter("held_out").groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(*[F.count_if(F.col("example") == v).alias(v) for v in (ALLOW, BLOCK)])
             .orderBy("step").collect())
    allowed, blocked = (sum(s[v] for s in steps) for v in (ALLOW, BLOCK))
    if not allowed or not blocked:
        return 0.0
    best, limit, right = allowed * blocked, steps[0]["step"], allowed * blocked
    for s, following in zip(steps, steps[1:]):
        right += s[BLOCK] * allowed - s[ALLOW] * blocked
        if right > best:
            # Halfway to the next score.
            best, limit = right, (s["step"] + 1 + following["step"]) / 2
    return limit / 100


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (existing columns of these names are
    replaced).

    A rule fits its host and all below it where the path starts with the rule's; the longest one
    decides. ``score`` is null where a rule decides. Pages without a url have nothing against
    them and are allowed, as are all without a rule if rules give no examples of both verdicts.
    """
    added = ("host", "path", "rule", "score", "verdict")
    url = F.col("url")
    placed = (pages.drop(*added).withColumn("host", host_of(url)).withColumn("path", path_of(url))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("_text", _address(url)))
    ruled = F.try_element_at(F.create_map(*[F.lit(x) for r in rules.items() for x in r]),
                             F.col("rule")) if rules else F.lit(None).cast("string")
    # Each address once, however many pages have it.
    addresses = reliable_checkpoint(
        placed.filter(F.col("_text") != "").groupBy(F.col("_text").alias("text"))
        .agg(F.max(ruled).alias("example"))
        .withColumn("held_out", F.col("example").isNotNull()
                    & (F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0))
        .withColumn("id", F.monotonically_increasing_id()))
    examples = {r[0] for r in addresses.select("example").distinct().collect()}
    if {ALLOW, BLOCK} <= examples:
        scored = reliable_checkpoint(addresses.join(_scores(addresses), "id"))
        limit = _limit(scored)
    else:
        scored, limit = addresses.withColumn("score", F.lit(0.0)), 0.0
    # Several urls, with and without a scheme, can have one address.
    open_ones = scored.select(F.col("text").alias("_text"), "score")
    judged = placed.join(broadcast_if_small(open_ones), "_text", "left")
    return judged.select(
        *[c for c in pages.columns if c not in added], "host", "path", "rule",
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"),
        F.coalesce(ruled, F.when(F.col("score") < limit, BLOCK).otherwise(ALLOW)).alias("verdict"))
