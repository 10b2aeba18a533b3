"""Full-text search of films: an index of all words of their articles, and ranked answers to many requests."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.operators.index import list_folder, saved_folders
from cinedex.session import stored

WORD = r"[\p{L}\p{Nd}]+"
K1, B = 1.2, 0.75
BEST = 50
# Scores are ranked as rounded to six places; documents this close to a limit may still tie.
CLOSE = 1e-5


def text_words(text: Column) -> Column:
    """The lower-cased words of a text, in order; a NULL text has none."""
    return F.transform(F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0), F.array()), lambda w: F.lower(w))


@dataclass(frozen=True)
class WordIndex:
    """``docs`` (doc_id, title), ``postings`` (word, doc_id, score) and ``words`` (word, most, kept).

    ``score`` is what a word adds to the score of a document that holds it,
    ``most`` the greatest of a word's scores and ``kept`` the 50th greatest, 0
    if fewer documents hold the word.
    """

    docs: DataFrame
    postings: DataFrame
    words: DataFrame


def save_word_index(films: DataFrame, path: str) -> WordIndex:
    """Index the words of titles and texts of ``films`` (page_id, title, text), and reopen it.

    An index is written to a new folder under ``path`` and replaces the one
    before when it is complete; searches of that one go on undisturbed.
    """
    spark = films.sparkSession
    name = f"words-{uuid.uuid4().hex}"
    folder = os.path.join(path, name)
    words = F.sort_array(text_words(F.concat_ws("\n", "title", "text"))).alias("words")
    docs = stored(films.select(F.col("page_id").alias("doc_id"), "title", words).withColumn("length", F.size("words")), "film-words")
    docs.select("doc_id", "title").write.parquet(os.path.join(folder, "docs"))

    # Equal words follow each other, so each film's words are counted where it is, and no word is moved for it.
    starts = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda at: ~F.get("words", at).eqNullSafe(F.get("words", at - 1)))
    runs = docs.where("length > 0").withColumn("starts", starts)
    runs = runs.select("doc_id", "length", F.explode_outer(F.transform("starts", lambda start, n: F.struct(
        F.get("words", start).alias("word"), (F.coalesce(F.get("starts", n + 1), "length") - start).alias("f")
    ))).alias("run"))
    counted = stored(runs.select("run.word", "doc_id", "length", "run.f"), "film-word-counts")
    n, mean = docs.agg(F.count("*"), F.avg("length")).first()
    often = counted.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    share = F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    postings = counted.join(often, "word").select("word", "doc_id", (rarity * share).alias("score"))
    postings.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(os.path.join(folder, "postings"))

    postings = spark.read.schema(postings.schema).parquet(os.path.join(folder, "postings"))
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("score")))
    best = postings.select("word", "score", place.alias("place")).where(F.col("place") <= BEST)
    kept = F.coalesce(F.max(F.when(F.col("place") == BEST, F.col("score"))), F.lit(0.0)).alias("kept")
    best.groupBy("word").agg(F.max("score").alias("most"), kept).write.parquet(os.path.join(folder, "words"))
    list_folder(spark, path, name, whole=True)
    return load_word_index(spark, path)


def load_word_index(spark: SparkSession, path: str) -> WordIndex:
    """Reopen the newest complete index under ``path``."""
    folder, _ = saved_folders(spark, path)
    return WordIndex(*(spark.read.parquet(os.path.join(folder, part)) for part in ("docs", "postings", "words")))


def search_words(index: WordIndex, requests: DataFrame) -> DataFrame:
    """The 50 best films with any word of each request: ``lookup_id, rank, doc_id, score, title``.

    ``requests`` has ``lookup_id`` and ``title``, the words asked for.
    Requests with the same words are answered once.

    A word that 50 films hold sets a limit that the 50 best films reach.  The
    weakest words of a request whose greatest scores together stay below it
    can't lift a film over it by themselves.  So films are found by the other
    words, and the weak words, which nearly every film holds, are only looked
    up for the films found.  Nothing is lost by this.
    """
    asked = requests.select("lookup_id", F.array_sort(F.array_distinct(text_words(F.col("title")))).alias("words"))
    asked = stored(asked.where(F.size("words") > 0), "asked")
    queries = stored(asked.select("words").distinct().withColumn("query", F.monotonically_increasing_id()), "word-queries")
    terms = queries.select("query", F.explode("words").alias("word")).join(index.words, "word")
    of_query = Window.partitionBy("query")
    upwards = of_query.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)
    weak = F.sum("most").over(upwards) < F.max("kept").over(of_query) - CLOSE
    terms = stored(terms.select("query", "word", weak.alias("weak")), "query-words")

    found = terms.where("not weak").join(index.postings, "word").groupBy("query", "doc_id").agg(F.sum("score").alias("score"))
    found = stored(found, "found-films")
    more = found.select("query", "doc_id").join(terms.where("weak"), "query").join(index.postings, ["word", "doc_id"])
    scores = found.union(more.select("query", "doc_id", "score")).groupBy("query", "doc_id").agg(F.sum("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 6)), "doc_id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    best = best.join(index.docs, "doc_id").join(queries, "query")
    return asked.join(best, "words").select("lookup_id", F.col("rank").cast("int"), "doc_id", "score", "title")
