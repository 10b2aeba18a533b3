"""Exact duplicates against a plain dictionary of contents."""

import hashlib
import re

from pyspark.sql import functions as F

from cinedex.llm.exact_dedup import exact_duplicates, without_exact_duplicates

# Texts made up for the test: copies that differ in white space, empty and missing ones.
ROWS = [
    (1, "a b c"), (2, "ab c"), (3, "a  b\tc\n"), (4, None), (5, ""), (6, " "), (7, "abd"), (8, "ABC"),
    (9, "a b c"), (10, "x" * 200_000), (11, "x " * 200_000), (12, "abd"),
]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, g in groups.items()
        for _, i in g
    }


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_equals_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    assert found(exact_duplicates(docs)) == expected(ROWS)


def test_contents_are_compared_when_digests_clash(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    clashing = exact_duplicates(docs, digest=lambda c: F.substring(F.sha2(c, 256), 1, 0))
    assert found(clashing) == expected(ROWS)


def test_many_copies_and_clashing_column_names(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("same text").alias("text"), F.lit(1).alias("id"), F.lit("x").alias("digest"), F.lit(2).alias("n")
    )
    assert {r.keep_id for r in exact_duplicates(docs).collect()} == {0}
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [0]


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (3, "a")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()) == [
        ("3", 3, 4, True), ("3", 3, 4, True), ("None", 3, 4, True), ("None", 3, 4, True),
    ]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_rows_delivered_twice_stay_once(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "b", "z"), (None, "c", "u"), (None, "c", "u"), (None, "d", "v")]
    left = without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, of string"))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, {rows[0], rows[3], rows[4], rows[6]}))
