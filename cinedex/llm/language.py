"""Language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.llm.common import saved

UNDETERMINED = "und"
DIMENSIONS = 1 << 12
BLOCK = 1 << 20
PARTS = 64


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter pairs and triples of a text, word ends included; None without a letter."""
    counts, found, text = np.zeros(DIMENSIONS), False, text or ""
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        codes = np.where(_letters()[codes], codes, 0)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
        found = found or bool(codes.any())
        two = codes[:-1] * 31_337 + codes[1:] * 7_919
        three = two[:-1] + codes[2:] * 104_729 + 1
        for grams in (two[(codes[:-1] > 0) | (codes[1:] > 0)], three[codes[1:-1] > 0]):
            counts += np.bincount((grams ^ grams >> 12) % DIMENSIONS, minlength=DIMENSIONS)
    return counts if found else None


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and the cosine of each centroid's farthest member."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        used = np.unique(nearest)
        centres = _unit(np.array([rows[nearest == c].mean(axis=0) for c in used]))
    near = rows @ centres.T
    nearest = np.argmax(near, axis=1)
    reach = np.array([near[nearest == c, c].min(initial=1.0) for c in range(len(centres))])
    return centres, reach


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the n-grams, and per centroid its language, direction and reach."""

    weights: np.ndarray
    languages: list[str]
    centres: np.ndarray
    reach: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """struct(lang, score, rejected) of a column of texts.

        score is the cosine to the nearest centroid.  ``rejected`` marks texts
        less than half as close to it as its farthest training text.  A text
        that is NULL or has no letter is ``und`` with score 0.
        """

        @F.pandas_udf("lang string, score double, rejected boolean")
        def nearest(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for counts in map(ngram_counts, texts):
                if counts is None or not self.languages:
                    rows.append((UNDETERMINED, 0.0, True))
                    continue
                near = self.centres @ _unit(np.log1p(counts) * self.weights)
                best = int(np.argmax(near))
                score = float(min(1.0, max(0.0, near[best])))
                rows.append((self.languages[best], score, score < self.reach[best] / 2))
            return pd.DataFrame(rows, columns=["lang", "score", "rejected"])

        return nearest(text)


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 300, centroids: int = 4
) -> LanguageModel:
    """Centroids of labelled texts; rows with a NULL text or label are ignored.

    The ``per_language`` different texts of each language with the smallest
    hashes are used, so the model depends on the texts alone, not on how they
    are stored.  Their TF-IDF vectors are clustered into ``centroids``
    directions per language, one language at a time.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    # Only hashes are ranked, first within parts of each language; then the texts of the drawn ones are fetched.
    drawn = rows.select("lang", "draw").distinct().withColumn("part", F.pmod("draw", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        drawn = drawn.withColumn("place", first).where(F.col("place") <= per_language).drop("place")
    drawn = saved(drawn.select("lang", "draw"), "drawn")
    sample = saved(rows.join(drawn, ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text")), "sample")

    def counts(texts: pd.Series) -> np.ndarray:
        return np.array([c for c in map(ngram_counts, texts) if c is not None]).reshape(-1, DIMENSIONS)

    def presence(group: pd.DataFrame) -> pd.DataFrame:
        found = counts(group["text"])
        return pd.DataFrame({"texts": [len(found)], "having": [(found > 0).sum(axis=0).astype(float)]})

    seen = sample.groupBy("lang").applyInPandas(presence, "texts long, having array<double>").collect()
    total = sum(r.texts for r in seen)
    weights = np.log((1 + total) / (1 + sum((np.array(r.having) for r in seen), np.zeros(DIMENSIONS))))

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        found = _unit(np.log1p(counts(group.sort_values("draw")["text"])) * weights)
        if not len(found):
            return pd.DataFrame({"lang": [], "centre": [], "reach": []})
        centres, reach = _clusters(found, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "reach": reach})

    learned = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<double>, reach double").collect()
    learned.sort(key=lambda r: (r.lang, r.centre))
    centres = np.array([r.centre for r in learned]).reshape(-1, DIMENSIONS)
    return LanguageModel(weights, [r.lang for r in learned], centres, np.array([r.reach for r in learned]))
