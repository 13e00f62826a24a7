"""Finding licence notices with a positional index of rare words.

Licence templates are short passages; the words of their key phrase are mandatory. How rare a
word is, its inverse document frequency, is counted over all documents. The index posts, for
each template, its key words and its rarest other words with their positions. A document is
looked up only if it has the rarest key word of some template; its posted words then vote for
the place where the template would start, and a place counts when every key word and most of
the other posted words stand at the right distance from it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import ascii_lower
from billwise.session import reliable_checkpoint

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rarest words posted per template besides its key phrase, and the share of them to be found.
RARE_WORDS = 8
LEAST_SHARE = 0.75


@dataclass(frozen=True)
class Template:
    """``key`` is the mandatory phrase, a part of ``passage``."""

    label: str
    passage: str
    key: str
    base: bool = False

    def posted(self, frequency: dict[str, int]) -> list[tuple[str, int, bool]]:
        """(word, position, mandatory) of what the index holds."""
        words, key = self.passage.split(), self.key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        inside = range(start, start + len(key))
        others = sorted((i for i in range(len(words)) if i not in inside),
                        key=lambda i: (frequency.get(words[i], 0), i))
        return ([(words[i], i, True) for i in inside]
                + [(words[i], i, False) for i in others[:RARE_WORDS]])


def _phrase(label: str, words: str) -> Template:
    return Template(label, words, words, base=True)


def _title(label: str, words: str) -> Template:
    """A licence's name as it stands in titles and tags: every word is mandatory."""
    return Template(label, words, words)


# Identifiers that source files name after "SPDX-License-Identifier:".
SPDX_TAGS = ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0",
             "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0",
             "Unlicense")
BASE_TEMPLATES = (
    _phrase("gpl", "gnu general public license"),
    _phrase("apache", "apache license"),
    _phrase("cc-by", "cc by"),
    _phrase("mit", "mit license"),
)
TEMPLATES = BASE_TEMPLATES + (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without "
             "modification are permitted", "source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any "
             "purpose", "distribute this software"),
    Template("unlicense", "this is free and unencumbered software released into the public "
             "domain", "unencumbered software"),
    _title("gpl-2.0", "gnu general public license version 2"),
    _title("gpl-3.0", "gnu general public license version 3"),
    _title("lgpl-2.1", "gnu lesser general public license version 2 1"),
    _title("lgpl-3.0", "gnu lesser general public license version 3"),
    _title("apache-2.0", "apache license version 2 0"),
    _title("mpl-2.0", "mozilla public license version 2 0"),
    _title("cc-by", "creative commons attribution"),
    _title("cc-by-sa", "creative commons attribution sharealike"),
    _title("cc-by-nc", "creative commons attribution noncommercial"),
    *[_title(tag.lower(), "spdx license identifier " + re.sub("[.-]", " ", tag.lower()))
      for tag in SPDX_TAGS],
)


def licence_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(LICENCE_WORD),
                                F.lit(0))


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the vocabulary stands; one small row per word."""
    rows = (docs.select(F.explode(F.array_intersect(licence_words(F.col("text")),
                                                    _literal(vocabulary))).alias("word"))
            .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in rows}


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document: doc_id, n_words, ``places`` and ``idf``.

    ``places`` is an array of (start, label, base, share): where a template stands, in words
    from 0, and the share of its posted words found there. ``idf`` is the highest inverse
    document frequency among the words of the matches. Null or empty texts have no words and no
    places; repeated rows each keep their own result.
    """
    total = docs.count()
    frequency = document_frequency(
        docs, sorted({w for t in templates for w in t.passage.split()}))
    postings, anchors = [], set()
    for number, t in enumerate(templates):
        posted = t.posted(frequency)
        anchors.add(min((w for w, _, key in posted if key),
                        key=lambda w: (frequency.get(w, 0), w)))
        for word, position, key in posted:
            postings.append((word, number, position, key,
                             math.log((1 + total) / (1 + frequency.get(word, 0)))))
    index = docs.sparkSession.createDataFrame(
        postings, "word string, template int, position int, key boolean, idf double")
    facts = docs.sparkSession.createDataFrame(
        [(n, t.label, t.base, len(t.key.split()), len(t.posted(frequency)))
         for n, t in enumerate(templates)],
        "template int, label string, base boolean, key_words int, posted_words int")

    indexed = _literal(sorted({p[0] for p in postings}))
    placed = F.transform(F.col("words"), lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    looked_up = reliable_checkpoint(
        docs.select("doc_id", licence_words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.when(F.arrays_overlap("words", _literal(sorted(anchors))),
                       F.filter(placed, lambda p: F.array_contains(indexed, p["word"])))
                .alias("hits"))
        .withColumn("_row", F.monotonically_increasing_id()))

    # The index is as small as the templates, whatever the documents.
    votes = (looked_up.select("_row", F.inline("hits")).join(F.broadcast(index), "word")
             .groupBy("_row", "template", (F.col("at") - F.col("position")).alias("start"))
             .agg(F.count(F.lit(1)).alias("found"), F.count_if("key").alias("found_key"),
                  F.max("idf").alias("idf")))
    places = (votes.join(F.broadcast(facts), "template")
              .withColumn("share", F.col("found") / F.col("posted_words"))
              .filter((F.col("found_key") == F.col("key_words"))
                      & (F.col("share") >= LEAST_SHARE))
              .groupBy("_row").agg(
                  F.array_sort(F.collect_list(F.struct("start", "label", "base", "share")))
                  .alias("places"), F.max("idf").alias("idf")))
    none = F.array().cast("array<struct<start:int,label:string,base:boolean,share:double>>")
    return (looked_up.select("_row", "doc_id", "n_words").join(places, "_row", "left")
            .select("doc_id", "n_words", F.coalesce("places", none).alias("places"), "idf"))


def label_list(places: Column) -> Column:
    """Distinct labels in order, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(
        places, lambda p: p["label"]))), ",")
