"""Keyword index: search documents, postings and term statistics.

A whole field value is one term: no tokenising, stemming or stop words.  An
array field gives one term per element.  Postings are stored partitioned by
field and sorted by term, so a search on one field reads one partition and
Parquet min/max statistics skip row groups that cannot hold the term.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W
from cinedex.operators.numbering import numbered
from cinedex.operators.terms import term_grams
from cinedex.session import path_exists, stored

# BM25 with k1 = 1.2 and b = 0.75 scores idf * tf / (tf + k1 * (1 - b + b * dl / avgdl)).
# A keyword field holds one token, so tf = dl = avgdl = 1 and the score is idf / (1 + k1).
BM25_K1 = 1.2


def bm25_score(df: Column, n_docs: Column) -> Column:
    """Score of one matching keyword term: ln(1 + (N - df + .5) / (df + .5)) / 2.2."""
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5))) / F.lit(1.0 + BM25_K1)


def _lower_names(names: Column) -> Column:
    lowered = F.transform(names, lambda n: F.lower(F.trim(n)))
    return F.when(F.size(names) > 0, lowered)


def clean_search_title(title: Column) -> Column:
    """Title as a search term: cut at the first '(', trimmed, lower-cased."""
    return W.clean_title(title)


def clean_keyword(value: Column) -> Column:
    """A whole string value as one lower-cased term; empty gives NULL."""
    v = F.lower(F.trim(value))
    return F.when(v != F.lit(""), v)


def clean_cast(value: Column) -> Column:
    """A cast string as one term, case kept; empty gives NULL."""
    return F.when(F.trim(value) != F.lit(""), value)


def build_search_docs(films: DataFrame) -> DataFrame:
    """One search document per film, keyed by ``doc_id = page_id``.

    ``title`` is cut at its first '(' and lower-cased; three crew roles are
    lower-cased name arrays; ``movie_cast`` keeps case.  Empty fields are NULL.
    """
    mentions = F.transform("cast", lambda m: F.concat(m["actor"], F.lit(" as "), m["character"]))
    return films.select(
        F.col("page_id").alias("doc_id"),
        W.clean_title(F.col("title")).alias("title"),
        *[_lower_names(F.col("crew")[role]).alias(role) for role in P.INDEXED_ROLES],
        F.when(F.size("cast") > 0, mentions).alias("movie_cast"),
    )


def build_postings(docs: DataFrame, fields=P.SEARCH_FIELDS, unique_docs: bool = True) -> DataFrame:
    """One row per distinct ``(field, term, doc_id)``.

    String fields give one term, array fields one term per distinct element.
    With ``unique_docs`` (one row per ``doc_id``, as for films) the rows are
    distinct by construction and no shuffle is needed; otherwise rows that
    share a ``doc_id`` are merged with a distinct.
    """
    types = dict(docs.dtypes)
    entries = []
    for field in fields:
        value = F.col(field)
        terms = F.array_distinct(value) if types[field].startswith("array") else F.array(value)
        entries.append(F.struct(F.lit(field).alias("field"), terms.alias("terms")))
    exploded = docs.select("doc_id", F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.field").alias("field"), F.explode_outer("e.terms").alias("term"), "doc_id"
    )
    postings = exploded.where(F.col("term").isNotNull() & (F.col("term") != F.lit("")))
    return postings if unique_docs else postings.distinct()


def build_term_stats(postings: DataFrame) -> DataFrame:
    """Per ``(field, term)``: ``df`` documents holding it, ``n_docs`` with the field.

    ``df`` is a partial-aggregated count, so a very common term does not
    overload one task.  ``n_docs`` has one row per field, a table whose size
    is bounded by the number of fields, so it is broadcast.
    """
    df = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = postings.groupBy("field").agg(F.count_distinct("doc_id").alias("n_docs"))
    return df.join(F.broadcast(n_docs), "field")


def term_scores(term_stats: DataFrame) -> DataFrame:
    """BM25 score of every indexed term, as a single-term search ranks it."""
    return term_stats.select("field", "term", bm25_score(F.col("df"), F.col("n_docs")).alias("score"))


@dataclass
class KeywordIndex:
    """An opened index: stored documents, postings, term statistics and terms by the characters they hold."""

    docs: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    path: str | None = None
    grams: DataFrame | None = None
    ordered: DataFrame | None = None

    def term_grams(self) -> DataFrame:
        """Terms by each run of characters they hold: the saved table, or one made from the terms."""
        return term_grams(self.term_stats) if self.grams is None else self.grams

    def in_order(self) -> DataFrame:
        """Documents numbered from 0 by id, with all their terms: doc_id, number, entries; written at first use."""
        if self.ordered is None:
            entries = self.postings.groupBy("doc_id").agg(F.collect_list(F.struct("field", "term")).alias("entries"))
            docs = numbered(self.docs.select("doc_id", F.lit(0).alias("all")), "all", "doc_id").select("doc_id", "number")
            docs = docs.join(entries, "doc_id", "left").withColumn("entries", F.coalesce("entries", F.array()))
            self.ordered = stored(docs.repartitionByRange("number").sortWithinPartitions("number"), "ordered-docs")
        return self.ordered

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(c for c in self.docs.columns if c != "doc_id")


def build_index(docs: DataFrame, fields=P.SEARCH_FIELDS, unique_docs: bool = True) -> KeywordIndex:
    """Postings and statistics for a table of documents with a ``doc_id``."""
    postings = build_postings(docs, fields, unique_docs)
    return KeywordIndex(docs.select("doc_id", *fields), postings, build_term_stats(postings))


def _write_sorted(rows: DataFrame, path: str, *keys: str) -> None:
    # Ranges keep the files sorted for pruning, and split a very common key across several files.
    (
        rows.repartitionByRange("field", *keys)
        .sortWithinPartitions("field", *keys)
        .write.mode("overwrite")
        .partitionBy("field")
        .parquet(path)
    )


def _write_postings(postings: DataFrame, path: str) -> None:
    _write_sorted(postings, path, "term", "doc_id")


def _write_term_stats(term_stats: DataFrame, path: str) -> None:
    _write_sorted(term_stats, path, "term")


def _write_grams(terms: DataFrame, path: str) -> None:
    # Left in the order of the terms: searches read the whole table, and the repeated terms take little space.
    term_grams(terms).write.mode("overwrite").partitionBy("field").parquet(path)


def save_index(index: KeywordIndex, path: str) -> None:
    """Write documents, postings, statistics and terms by their characters to a new folder."""
    index.docs.write.mode("overwrite").parquet(os.path.join(path, "docs"))
    _write_postings(index.postings, os.path.join(path, "postings"))
    _write_term_stats(index.term_stats, os.path.join(path, "term_stats"))
    stats = index.docs.sparkSession.read.schema(TERM_STATS).parquet(os.path.join(path, "term_stats"))
    _write_grams(stats, os.path.join(path, "grams"))


def build_and_save_index(
    spark: SparkSession, docs: DataFrame, path: str, fields=P.SEARCH_FIELDS, unique_docs: bool = True
) -> KeywordIndex:
    """Build an index in stages, each reading the previous stage's files.

    Documents are written first; postings are built from the written
    documents and statistics from the written postings, so the (costly)
    input of the documents is computed once, not once per part or per
    sampling pass of the range partitioning.  Returns the reopened index.
    """
    docs.select("doc_id", *fields).write.mode("overwrite").parquet(os.path.join(path, "docs"))
    stored_docs = spark.read.parquet(os.path.join(path, "docs"))
    _write_postings(build_postings(stored_docs, fields, unique_docs), os.path.join(path, "postings"))
    stored_postings = spark.read.parquet(os.path.join(path, "postings")).select("field", "term", "doc_id")
    _write_term_stats(build_term_stats(stored_postings), os.path.join(path, "term_stats"))
    _write_grams(spark.read.schema(TERM_STATS).parquet(os.path.join(path, "term_stats")), os.path.join(path, "grams"))
    return load_index(spark, path)


POSTINGS = "field string, term string, doc_id long"
TERM_STATS = "field string, term string, df long, n_docs long"
GRAMS = "field string, gram string, term string"
LISTING = "number int, folder string, whole boolean"


def saved_folders(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The folder that holds the whole of a saved index, and those of changes added since, oldest first."""
    listed = os.path.join(path, "additions")
    if not path_exists(spark, listed):
        return path, []
    base, additions = path, []
    # One small row for each addition and compaction.
    for row in spark.read.schema(LISTING).parquet(listed).orderBy("number").collect():
        folder = os.path.join(path, row.folder)
        if row.whole:
            base, additions = folder, []
        else:
            additions.append(folder)
    return base, additions


def list_folder(spark: SparkSession, path: str, folder: str, whole: bool) -> None:
    """Show a finished folder to readers, in one step."""
    listed = os.path.join(path, "additions")
    number = spark.read.schema(LISTING).parquet(listed).count() if path_exists(spark, listed) else 0
    spark.createDataFrame([(number, folder, whole)], LISTING).coalesce(1).write.mode("append").parquet(listed)


def _current(spark: SparkSession, base: str, additions: list[str]) -> tuple[DataFrame, DataFrame]:
    """Documents and postings, each document as its last change left it."""
    docs = spark.read.parquet(os.path.join(base, "docs"))
    postings = spark.read.schema(POSTINGS).parquet(os.path.join(base, "postings")).select("field", "term", "doc_id")
    if not additions:
        return docs, postings
    schema = f"doc_id long, doc {docs.drop('doc_id').schema.simpleString()}"
    changes = [spark.read.schema(schema).parquet(os.path.join(a, "changes")) for a in additions]
    added = [spark.read.schema(POSTINGS).parquet(os.path.join(a, "postings")).select(*postings.columns) for a in additions]
    changed_docs = [c.where("doc is not null").select("doc_id", "doc.*").select(*docs.columns) for c in changes]

    def numbered(tables: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, [t.withColumn("number", F.lit(n)) for n, t in enumerate(tables)])

    last = numbered([c.select("doc_id") for c in changes]).groupBy("doc_id").agg((F.max("number") + 1).alias("last"))

    def live(tables: list[DataFrame]) -> DataFrame:
        rows = numbered(tables).join(last, "doc_id", "left").where("last is null or number = last")
        return rows.select(*tables[0].columns)

    return live([docs, *changed_docs]), live([postings, *added])


def _current_stats(spark: SparkSession, base: str, additions: list[str]) -> DataFrame:
    """Term statistics: those of the whole index, plus the differences that changes made."""
    stats = spark.read.schema(TERM_STATS).parquet(os.path.join(base, "term_stats")).select("field", "term", "df", "n_docs")
    if not additions:
        return stats
    # A difference without a term is that of the documents with the field.
    changes = reduce(
        DataFrame.unionByName,
        [spark.read.schema(TERM_STATS).parquet(os.path.join(a, "term_changes")).select("field", "term", "df") for a in additions],
    )
    df = stats.select("field", "term", "df").union(changes.where("term is not null"))
    df = df.groupBy("field", "term").agg(F.sum("df").alias("df")).where("df > 0")
    n_docs = stats.groupBy("field").agg(F.max("n_docs").alias("n")).union(changes.where("term is null").select("field", "df"))
    # One row for each field.
    return df.join(F.broadcast(n_docs.groupBy("field").agg(F.sum("n").alias("n_docs"))), "field")


def _term_changes(changes: DataFrame, fields: list[str]) -> DataFrame:
    """What changed documents (doc_id, old, doc) add to the number of documents per term and per field."""

    def counted(side: str, sign: int) -> DataFrame:
        docs = changes.where(F.col(side).isNotNull()).select("doc_id", f"{side}.*")
        return build_postings(docs, fields).withColumn("sign", F.lit(sign).cast("long"))

    entries = counted("doc", 1).union(counted("old", -1))
    of_terms = entries.groupBy("field", "term").agg(F.sum("sign").alias("df"))
    of_fields = entries.select("field", "doc_id", "sign").distinct().groupBy("field").agg(F.sum("sign").alias("df"))
    return of_terms.union(of_fields.select("field", F.lit(None).cast("string"), "df")).where("df != 0")


def add_changes(spark: SparkSession, path: str, docs: DataFrame, doc_ids: DataFrame) -> None:
    """Make ``docs`` the documents of ``doc_ids`` in the saved index at ``path``.

    An id without a document is removed.  Only documents that differ from the
    stored ones are written, with their postings and the differences they make
    to the statistics, to a new folder; no stored posting is read.  Readers see
    the changes once the folder is listed, which is the last step, so an index
    can be searched during a change and after one that was cut short.  One
    writer at a time.
    """
    stored, _ = _current(spark, *saved_folders(spark, path))
    fields = [c for c in stored.columns if c != "doc_id"]
    old = stored.join(doc_ids, "doc_id", "left_semi").select("doc_id", F.struct(*fields).alias("old"))
    new = docs.select("doc_id", F.struct(*fields).alias("doc"))
    folder = f"addition-{uuid.uuid4().hex}"
    target = os.path.join(path, folder)
    changes = old.join(new, "doc_id", "full").where("not old <=> doc").select("doc_id", "old", "doc")
    changes.write.parquet(os.path.join(target, "changes"))
    changes = spark.read.schema(changes.schema).parquet(os.path.join(target, "changes"))
    if changes.isEmpty():
        return
    postings = build_postings(changes.where("doc is not null").select("doc_id", "doc.*"), fields)
    _write_postings(postings, os.path.join(target, "postings"))
    _write_grams(postings.select("field", "term").distinct(), os.path.join(target, "grams"))
    _write_term_stats(_term_changes(changes, fields), os.path.join(target, "term_changes"))
    list_folder(spark, path, folder, whole=False)


def compact_index(spark: SparkSession, path: str) -> KeywordIndex:
    """Write the index at ``path`` as one whole again, with all changes in place; returns it reopened.

    Readers switch to it when it is listed, in one step; those that have the
    index open go on with the files they know, which stay.  One writer at a time.
    """
    folder = f"whole-{uuid.uuid4().hex}"
    save_index(load_index(spark, path), os.path.join(path, folder))
    list_folder(spark, path, folder, whole=True)
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> KeywordIndex:
    """Reopen a saved index, with the changes added since."""
    base, additions = saved_folders(spark, path)
    docs, postings = _current(spark, base, additions)
    # A term that no document holds any more may stay among these; it has no postings.
    grams = [spark.read.schema(GRAMS).parquet(os.path.join(f, "grams")).select("field", "gram", "term") for f in (base, *additions)]
    return KeywordIndex(docs, postings, _current_stats(spark, base, additions), path, reduce(DataFrame.union, grams))
