"""Language identification by nearest centroid.

A text becomes a vector of hashed three-byte grams, weighted by TF-IDF and normalised. Each
language has several centroids, found by clustering a bounded sample of its labelled texts;
a text gets the language of the centroid with the highest cosine. A text is marked as rejected
if that cosine is nearer to what texts of other languages reach than to what nearly all texts of
the language itself do. Texts of few grams have low cosines everywhere, so less is asked of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.session import reliable_checkpoint

GRAM_BITS = 12
GRAMS = 1 << GRAM_BITS
# Labelled texts that each language's centroids are fitted on, at most about so many.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 3
# With a single language to learn from, a text is rejected below this share of the similarity
# that nearly all sampled texts reach.
REJECT_BELOW = 0.25
# Texts with fewer distinct grams are held to lower cosines.
FULL_GRAMS = 100
UNKNOWN = "und"
SEED = 6

_SLICE = 1 << 21
_TEXTS = 256

# Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256)], dtype=np.uint8)


def gram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed three-byte grams, one row per text, in slices of bounded memory."""
    counts = np.zeros((len(texts), GRAMS), dtype=np.float32)
    for row, text in enumerate(texts):
        if not text:
            continue
        data = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8)]
        for at in range(0, len(data) - 2, _SLICE):
            part = data[at:at + _SLICE + 2].astype(np.uint32)
            grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            grams = grams[grams != 0x202020]
            places = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
            counts[row] += np.bincount(places, minlength=GRAMS)
    return counts


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors; all zero for a text without letters."""
    weighted = np.log1p(gram_counts(texts)) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def expected_share(points: np.ndarray) -> np.ndarray:
    """The share of a long text's cosine that each text can reach with its number of grams."""
    return np.sqrt(np.clip(np.count_nonzero(points, axis=1), 1, FULL_GRAMS) / FULL_GRAMS)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` unit centroids by spherical k-means, and each point's nearest. Starts from
    the point nearest to the mean and then those farthest from the centroids so far."""
    chosen = [int((points @ points.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(points)):
        chosen.append(int((points @ points[chosen].T).max(axis=1).argmin()))
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.stack([points[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32), (points @ centroids.T).argmax(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """``floors``: the cosine under which each centroid rejects a text of many grams."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def judge(self, text: Column) -> Column:
        """(lang, score, rejected) of a text column.

        ``lang`` is ``und``, with score 0 and rejected, if the text is null or has no letter.
        """
        model = self

        @F.pandas_udf("lang string, score double, rejected boolean")
        def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                best, score, share = [], [], []
                for at in range(0, len(texts), _TEXTS):
                    part = vectors(texts.iloc[at:at + _TEXTS].tolist(), model.idf)
                    cosines = part @ model.centroids.T
                    best.append(cosines.argmax(axis=1))
                    score.append(cosines.max(axis=1))
                    share.append(expected_share(part))
                place, near = np.concatenate(best or [[]]).astype(int), np.concatenate(score or [[]])
                yield pd.DataFrame({
                    "lang": np.array(model.languages, dtype=object)[place],
                    "score": np.clip(near, 0, 1).astype(float),
                    "rejected": near < model.floors[place] * np.concatenate(share or [[]])})

        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(True).alias("rejected"))
        if not self.languages:
            return none
        return F.when(has_letter, nearest(text)).otherwise(none)


def document_frequency(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each gram occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(GRAMS, dtype=np.int64), 0
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                seen += (gram_counts(batch["text"].iloc[at:at + _TEXTS].tolist()) > 0).sum(axis=0)
            rows += len(batch)
        yield pd.DataFrame({"gram": np.arange(GRAMS + 1), "texts": np.append(seen, rows)})

    # One row per gram, whatever the input.
    total = (texts.select("text").mapInPandas(count, "gram long, texts long")
             .groupBy("gram").sum("texts").toPandas().set_index("gram")["sum(texts)"]
             .reindex(range(GRAMS + 1), fill_value=0).to_numpy())
    return total[:GRAMS], int(total[GRAMS])


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
        centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    Gram frequencies cover all rows. Centroids are fitted on about ``sample_per_language`` texts
    of each language, drawn by a hash of the text, in one small group per language. A text counts
    once there, however many copies it has.
    """
    known = labelled.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seen, rows = document_frequency(known)
    idf = (np.log((1 + rows) / (1 + seen)) + 1).astype(np.float32)
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "text"), 11) / float(2 ** 53)
    # One row per language.
    sample = reliable_checkpoint(
        known.join(F.broadcast(reliable_checkpoint(sizes)), "lang")
        .filter(draw < sample_per_language / F.col("_rows")).select("text", "lang")
        # Copies are drawn together; each task leaves one of them.
        .distinct())

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        points = vectors(group["text"].tolist(), idf)
        found, nearest = cluster(points, centroids)
        near = (points * found[nearest]).sum(axis=1) / expected_share(points)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "own": float(np.quantile(near, 0.01)),
                             "centroid": [c.tolist() for c in found]})

    learned = (sample.groupBy("lang").applyInPandas(
        centre, "lang string, own double, centroid array<float>").toPandas()
        .sort_values("lang", kind="stable"))
    languages = learned["lang"].to_numpy(dtype=object)
    found = np.array(learned["centroid"].tolist(), dtype=np.float32).reshape(-1, GRAMS)

    def reached(group: pd.DataFrame) -> pd.DataFrame:
        points = vectors(group["text"].tolist(), idf)
        cosines = points @ found.T / expected_share(points)[:, None]
        others = [name for name in np.unique(languages) if name != group["lang"].iloc[0]]
        return pd.DataFrame({
            "lang": pd.Series(others, dtype=object),
            "foreign": pd.Series([np.quantile(cosines[:, languages == name].max(axis=1), 0.95)
                                  for name in others], dtype=float)})

    # One row per pair of languages.
    foreign = (sample.groupBy("lang").applyInPandas(reached, "lang string, foreign double")
               .groupBy("lang").agg(F.max("foreign").alias("foreign")).toPandas()
               .set_index("lang")["foreign"].reindex(languages).to_numpy(dtype=float))
    own = learned["own"].to_numpy(dtype=float)
    floors = np.where(np.isnan(foreign), REJECT_BELOW * own, np.minimum(own, (own + foreign) / 2))
    return LanguageModel(languages.tolist(), idf, found, floors)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """One fold in ``folds``, by checksum of the id as text; rows without an id are in it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out`` and ``language`` (lang, score, rejected), learned from the
    documents that aren't held out. Existing columns of these names are replaced."""
    model = fit(docs.filter(~is_held_out(F.col("doc_id"))))
    return docs.withColumns({"held_out": is_held_out(F.col("doc_id")),
                             "language": model.judge(F.col("text"))})
