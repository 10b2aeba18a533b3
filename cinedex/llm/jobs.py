"""The corpus operators applied to a folder of tables (documents, pages, labels, ...)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    html_text,
    language,
    lm_scoring,
    manifest,
    packing,
    passages,
    quality,
    simhash,
    whitening,
)
from cinedex.llm.common import table

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def word_tokenizer() -> str:
    """Path of the lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that a fixed quarter of them did not train."""
    docs = table(spark, folder, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.QualityModel:
    """Model of the documents labelled as good and not toxic."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality.fit_quality(docs, trusted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is within its language's limit."""
    docs = table(spark, folder, "documents")
    return quality_model(spark, folder, docs).score(docs).select("doc_id", "lang", "quality.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences."""
    return packing.pack(table(spark, folder, "documents"), word_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their formatted text."""
    return chat.conversation_digests(chat.format_conversations(turns))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of the others."""
    return lm_scoring.stupid_backoff(table(spark, folder, "documents"), order=3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and their decoded text, as digests."""
    path = word_tokenizer()
    ids = table(spark, folder, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"),
    )


def verified_documents(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Every document's place in the manifest of ``docs``, and whether ``copy`` still has it unchanged."""
    digest = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest")
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), digest)
    found = manifest.build_manifest(leaves).verify(copy.select(F.col("doc_id").alias("id"), digest))
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    proof = F.sha2(siblings, 256).alias("proof_sha256")
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", "verified")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest directions of all, one row for each.

    Entries are whole 256ths.  Vectors that are NULL, or hold a NULL or
    non-finite entry, are left out.
    """
    rows = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x")
    rows = rows.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select("vec_id", x)
    model = whitening.fit_whitening(rows.select("x"))
    if model is None:
        return spark.createDataFrame([], WHITENED)
    centred = F.zip_with("x", F.lit(model.sums), lambda x, total: x * model.n - total)
    deviation = F.aggregate(centred, F.lit(0).cast("long"), lambda total, c: total + c * c)
    found = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(model.whiten("x")).alias("at", "whitened"))
    explained = F.lit((model.variances / model.total).tolist()).cast("array<double>")
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
