"""Exact duplicates of texts, found by combining equal contents in three stages."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.llm.common import saved

WHITE_SPACE = " \t\n\x0b\f\r"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = 16,
) -> DataFrame:
    """For every document, the document that stays for its text.

    Two texts are equal when they are identical without ASCII white space; a
    NULL text counts as empty.  Of equal texts the longest original stays,
    then the smallest id.

    Equal contents are combined within each input task, then within
    ``salts`` parts of each digest, then across the parts.  Every stage groups
    by the whole content next to its digest, and a group sends at most one row
    per task and part, so neither a text with very many copies nor a digest
    clash does harm.  When the last stage finds one content per digest, the
    digest names the content and only digests are joined back to the
    documents; the texts of clashing digests are compared again.

    Returns id, keep_id, group_size, kept and text_sha256, one row per input
    row.  Rows that repeat an id share their flags; rows without an id are
    kept and counted, and never stand for others.
    """
    content = reduce(lambda c, x: F.replace(c, F.lit(x), F.lit("")), WHITE_SPACE, F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        content.alias("content"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
    ).withColumn("digest", digest(F.col("content")))
    # One sortable number, longest first and then smallest id, keeps the aggregation in hash maps.
    rank = F.col("n_chars").cast("decimal(18,0)") * F.lit(Decimal(2**64)) - F.col("id")
    part = F.pmod(F.xxhash64("id"), F.lit(salts))
    parts = (
        rows.select("digest", "content", "id", rank.alias("rank"), part.alias("part"))
        .groupBy("digest", "part", "content")
        .agg(F.max_by("id", "rank").alias("id"), F.max("rank").alias("rank"), F.count("*").alias("n"))
    )
    groups = saved(
        parts.groupBy("digest", "content")
        .agg(F.max_by("id", "rank").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size"),
        "contents",
    )
    clashes = groups.groupBy("digest").agg(F.count("*").alias("contents")).where("contents > 1").select("digest")
    found = rows.select("id", "digest", sha256(F.col("content")).alias("text_sha256"))
    if clashes.isEmpty():
        found = found.join(groups, "digest")
    else:
        winners = groups.join(clashes, "digest", "left_semi").join(
            rows.select(F.col("id").alias("keep_id"), "content"), "keep_id"
        )
        clashing = rows.withColumn("text_sha256", sha256(F.col("content"))).join(winners, ["digest", "content"])
        columns = ["id", "text_sha256", "keep_id", "group_size"]
        found = (
            found.join(groups.join(clashes, "digest", "left_anti"), "digest")
            .select(columns)
            .union(clashing.select(columns))
        )
    kept = F.col("id").isNull() | (F.col("id") == F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns.

    A row delivered twice, with the same id and text, stays once.  Rows without
    an id stay, once for each text.
    """
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select(id_col).distinct()
    left = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    counts = docs.groupBy(F.col(id_col).alias("of")).agg(F.count("*").alias("copies"))
    repeated = saved(counts.where("copies > 1").select("of"), "repeated-ids")
    if repeated.isEmpty():
        return left
    same = left[id_col].eqNullSafe(repeated["of"])
    again = left.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    return left.join(repeated, same, "left_anti").union(again)
