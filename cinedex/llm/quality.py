"""Quality of documents: perplexity under an n-gram model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.llm.common import saved

BITS = 21
BLOCK = 1 << 20
ANY = "*"


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct character trigrams of a text, packed into 63 bits, and their counts."""
    codes = np.frombuffer(f"\n\n{text or ''}".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    found = []
    for start in range(0, len(codes) - 2, BLOCK):
        part = codes[start : start + BLOCK + 2]
        found.append(np.unique(part[:-2] << 2 * BITS | part[1:-1] << BITS | part[2:], return_counts=True))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) of all texts, summed within each batch before the shuffle."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [trigrams(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    return docs.mapInPandas(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame, order: int) -> DataFrame:
    """Counts of one order with modified Kneser-Ney discounts taken off.

    (lang, gram, n) -> (lang, gram, own, context, backoff): the share of the
    gram's own count in its context, and what the context leaves to the
    shorter grams.
    """
    met = [F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    rates = counts.groupBy("lang").agg(*met)
    y = F.expr("n1 / greatest(n1 + 2 * n2, 1)")
    rates = rates.select("lang", *[
        F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.greatest(F.col(f"n{k}"), F.lit(1)))).alias(f"d{k}")
        for k in (1, 2, 3)
    ])
    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    context = F.shiftright("gram", BITS) if order > 1 else F.lit(0).cast("long")
    rows = counts.join(F.broadcast(rates), "lang").select("lang", "gram", "n", discount.alias("off"), context.alias("context"))
    totals = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("taken"))
    return rows.join(totals, ["lang", "context"]).selectExpr(
        "lang", "gram", "(n - off) / total as own", "context", "taken / total as backoff"
    )


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities of trigram counts (lang, gram, n).

    Returns (lang, size, gram, p, backoff), also for the pairs and single
    characters: p is a gram's probability after its context, and backoff the
    weight its context gives to shorter grams.  Shorter grams count the
    different characters before them.  One part of the single-character mass is
    left for characters never seen.
    """
    low = (1 << 2 * BITS) - 1
    two = counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit(low)).alias("gram")).agg(F.count("*").alias("n"))
    one = two.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << BITS) - 1)).alias("gram")).agg(F.count("*").alias("n"))
    size = one.groupBy("lang").agg((F.count("*") + 1).alias("characters"))
    found = _discounted(one, 1).join(F.broadcast(size), "lang").selectExpr(
        "lang", "1 as size", "gram", "own + backoff / characters as p", "backoff / characters as backoff", "context"
    )
    tables = [found]
    for order, grams in ((2, two), (3, counts)):
        shorter = found.select("lang", F.col("gram").alias("end"), F.col("p").alias("rest"))
        end = F.col("gram").bitwiseAND(F.lit((1 << (order - 1) * BITS) - 1))
        found = _discounted(grams, order).withColumn("end", end).join(shorter, ["lang", "end"]).selectExpr(
            "lang", f"{order} as size", "gram", "own + backoff * rest as p", "backoff", "context"
        )
        tables.append(found)
    return tables[0].union(tables[1]).union(tables[2])


@dataclass(frozen=True)
class NgramTables:
    """Sorted grams with log probabilities, and contexts with log back-off weights, per size."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
        for size in (3, 2, 1):
            gram = grams & (1 << size * BITS) - 1
            at, hit = _find(self.grams[size][0], gram)
            out += np.where(open_ & hit, self.grams[size][1][at], 0.0)
            open_ &= ~hit
            if size > 1:
                at, hit = _find(self.contexts[size][0], gram >> BITS)
                out += np.where(open_ & hit, self.contexts[size][1][at], 0.0)
        return out + np.where(open_, self.unseen, 0.0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class QualityModel:
    """N-gram tables per language, and the mean and highest accepted log perplexity of trusted text."""

    tables: dict[str, NgramTables]
    usual: dict[str, float]
    limit: dict[str, float]
    weight: int

    def surprise(self, text: str | None, lang: str | None) -> float:
        """Log perplexity per character, drawn towards the usual value for short texts."""
        lang = lang if lang in self.tables else ANY
        grams, n = trigrams(text)
        total = -float(n @ self.tables[lang].log_probability(grams)) if len(grams) else 0.0
        return (total + self.weight * self.usual.get(lang, 0.0)) / (int(n.sum()) + self.weight)

    def score(self, docs: DataFrame, text_col: Column | str = "text", lang_col: Column | str = "lang") -> DataFrame:
        """``docs`` with a struct column ``quality``: perplexity, limit and accepted.

        A language without trusted text is judged by the model of all trusted
        text.  A NULL or empty text has nothing against it and is accepted.
        """

        @F.pandas_udf("perplexity double, limit double, accepted boolean")
        def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
            rows = []
            for text, lang in zip(texts, langs):
                if not self.tables:
                    rows.append((None, None, True))
                    continue
                value, most = self.surprise(text, lang), self.limit[lang if lang in self.limit else ANY]
                rows.append((float(np.exp(value)), float(np.exp(most)), not text or value <= most))
            return pd.DataFrame(rows, columns=["perplexity", "limit", "accepted"])

        return docs.withColumn("quality", judge(text_col, lang_col))

    def accepted(self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
        """The accepted rows of ``docs``, with all their columns as they were."""
        rows = docs.select(F.struct("*").alias("row"))
        judged = self.score(rows, F.col("row")[text_col], F.col("row")[lang_col])
        return judged.where("quality.accepted").select("row.*")


def trusted_sample(docs: DataFrame, trusted: DataFrame | None, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """At most ``per_language`` trusted texts of each language: (lang, text, place), with place from 1.

    The draw looks at ids and languages alone; only the drawn texts are moved.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    named = named.where(F.length("text") > 0)
    ids = named.select("id", "lang")
    if trusted is not None:
        ids = ids.join(trusted.select(F.col(id_col).alias("id")), "id", "left_semi")
    ids = ids.where("id is not null").groupBy("id").agg(F.coalesce(F.min("lang"), F.lit(ANY)).alias("lang"))
    # Parts of a language are cut first, so that no task ranks all ids of a common one.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = ids.withColumn("draw", F.xxhash64("id")).withColumn("part", F.pmod("draw", F.lit(parts)))
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= per_language)
    # Bounded by per_language ids a language.
    drawn = named.select("id", "text").join(F.broadcast(ids.select("id", "lang", "place")), "id")
    return drawn.groupBy("id", "lang", "place").agg(F.min("text").alias("text")).select("lang", "text", "place")


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 2000,
    quantile: float = 0.99,
    allowance: float = 0.9,
    weight: int = 60,
) -> QualityModel:
    """A model of the documents whose ids are in ``trusted`` (by default all).

    At most ``per_language`` trusted texts of each language, drawn by hash,
    train the n-gram model, so its size is bounded.  A language's limit is the
    ``quantile`` of the log perplexity of all its trusted documents, raised by
    the share ``allowance / sqrt(n)``: few documents tell little about the
    rarest, and for many the raise vanishes.  ``weight``
    characters of usual text are added to every text, so that a few odd
    characters do not condemn a short one.  Rows without an id or a text teach
    nothing; rows that share an id count as one document in training.
    """
    sample = saved(trusted_sample(docs, trusted, per_language, id_col, text_col, lang_col), "trusted")
    sample = sample.union(sample.where(F.col("lang") != ANY).withColumn("lang", F.lit(ANY)))
    found = kneser_ney(trigram_counts(sample.select("lang", "text"))).toPandas()
    tables = {str(lang): _tables(rows) for lang, rows in found.groupby("lang")}
    if not tables:
        return QualityModel({}, {}, {}, weight)
    model = QualityModel(tables, {}, {}, 0)

    @F.pandas_udf("double")
    def surprise(texts: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([model.surprise(t, g) for t, g in zip(texts, langs)], dtype=float)

    # Texts are judged where they are; only their figures are joined and gathered.
    tried = docs.where(F.length(text_col) > 0).select(
        F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit(ANY)).alias("lang"), surprise(text_col, lang_col).alias("value"), F.length(text_col).alias("n")
    )
    if trusted is not None:
        tried = tried.join(trusted.select(F.col(id_col).alias("id")), "id", "left_semi")
    tried = saved(tried.select("lang", "value", "n"), "tried")
    tried = tried.union(tried.where(F.col("lang") != ANY).withColumn("lang", F.lit(ANY)))
    usual = {r.lang: r.value for r in tried.groupBy("lang").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).collect()}
    usual = {lang: usual.get(lang, usual.get(ANY, 5.0)) for lang in tables}
    means = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair])
    drawn = (F.col("value") * F.col("n") + means[F.col("lang")] * weight) / (F.col("n") + weight)
    limits = tried.where(F.col("lang").isin(list(tables))).groupBy("lang").agg(F.percentile_approx(drawn, F.lit(quantile), F.lit(10_000)).alias("most"), F.count("*").alias("n"))
    limit = {r.lang: r.most * (1 + allowance / r.n**0.5) for r in limits.collect()}
    return QualityModel(tables, usual, {k: limit.get(k, limit.get(ANY, usual[k] * 2)) for k in usual}, weight)


def _tables(rows: pd.DataFrame) -> NgramTables:
    grams, contexts = {}, {}
    for size in (1, 2, 3):
        part = rows[rows["size"] == size].sort_values("gram")
        grams[size] = part["gram"].to_numpy(), np.log(part["p"].to_numpy())
        part = part.drop_duplicates("context").sort_values("context")
        contexts[size] = part["context"].to_numpy(), np.log(part["backoff"].to_numpy())
    return NgramTables(grams, contexts, float(contexts[1][1][0]))
