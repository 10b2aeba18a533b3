"""Counts, rankings and estimates over extracted films and credits.

Every aggregate is computed partially before its shuffle, so a person or a
role holding a large share of all rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.functions import patterns as P

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of N.
QUANTILE_ACCURACY = 10000


def count_films(films: DataFrame) -> DataFrame:
    """Number of films."""
    return films.agg(F.count(F.lit(1)).alias("n_films"))


def role_fill_rates(films: DataFrame, roles=P.ROLES) -> DataFrame:
    """Per role: films with at least one name, and their share of all films."""
    counts = films.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.size(F.col("crew")[r]) > 0, 1)).alias(r) for r in roles],
    )
    stacked = counts.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("k")) for r in roles])).alias("e"),
    )
    return stacked.select(
        F.col("e.role").alias("role"),
        F.col("e.k").cast("long").alias("n_films"),
        F.when(F.col("n") > 0, F.col("e.k") / F.col("n")).otherwise(F.lit(0.0)).alias("share"),
    )


def person_credit_counts(credits: DataFrame) -> DataFrame:
    """Per (person, role): distinct films crediting that person in that role."""
    return credits.groupBy("person", "role").agg(F.count_distinct("page_id").alias("n_films"))


def top_people_per_role(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most credited people of each role; ties by person."""
    window = Window.partitionBy("role").orderBy(F.desc("n_films"), "person")
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("role", F.col("rank").cast("int"), "person", "n_films")


def role_co_credits(credits: DataFrame, roles=P.ROLES) -> DataFrame:
    """People credited in two different crew roles on the same film.

    One row per ``(person, role_a, role_b)``, ``role_a`` before ``role_b`` in
    role order, with the number of films crediting the person in both.  Each
    (film, person) is first reduced to one flag per role by an aggregation
    computed partially before its shuffle; the pairs come from that fixed set
    of flags, so repeated credits add no pairing work and no group is
    gathered into one task.
    """
    named = credits.where(F.col("person").isNotNull())
    flags = named.groupBy("page_id", "person").agg(
        *[F.bool_or(F.col("role") == F.lit(r)).alias(r) for r in roles]
    )
    pairs = F.array(
        *[
            F.when(F.col(a) & F.col(b), F.struct(F.lit(a).alias("role_a"), F.lit(b).alias("role_b")))
            for i, a in enumerate(roles)
            for b in roles[i + 1 :]
        ]
    )
    both = flags.select("person", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("pair"))
    return both.groupBy("person", F.col("pair.role_a").alias("role_a"), F.col("pair.role_b").alias("role_b")).agg(
        F.count(F.lit(1)).alias("n_films")
    )


def director_cast_pairs(credits: DataFrame, cast: DataFrame, min_films: int = 2) -> DataFrame:
    """(director, actor) pairs sharing at least ``min_films`` distinct films.

    Both sides are first reduced to distinct (film, name) rows, so the join
    pairs each film's directors with its distinct actors only.
    """
    directors = credits.where(F.col("role") == "director").select("page_id", F.col("person").alias("director")).distinct()
    actors = cast.select("page_id", "actor").distinct()
    pairs = directors.join(actors, "page_id")
    return (
        pairs.groupBy("director", "actor")
        .agg(F.count(F.lit(1)).alias("n_films"))
        .where(F.col("n_films") >= min_films)
    )


def approx_distinct_people_per_role(credits: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the distinct people of each role."""
    return credits.groupBy("role").agg(
        F.approx_count_distinct("person", DISTINCT_RSD).cast("double").alias("approx_people")
    )


def approx_top_people(credits: DataFrame, share: float = 0.01) -> DataFrame:
    """People holding at least ``share`` of all credit rows, with their counts.

    Counts are exact, from a partial-aggregated group-by; only people above
    the threshold reach the result, so its size is at most 1 / share rows.
    """
    per_person = credits.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    total = credits.count()
    return per_person.where(F.col("n") >= F.lit(share * total)).select(
        "person", F.col("n").cast("double").alias("approx_credits")
    )


def approx_text_length_quantiles(pages: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantile-sketch estimates of the text length of pages with text."""
    lengths = pages.where(F.col("text").isNotNull()).select(F.length("text").alias("n"))
    est = lengths.agg(F.percentile_approx("n", list(qs), QUANTILE_ACCURACY).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("v"))).alias("e")
    ).select(F.col("e.q").alias("q"), F.col("e.v").cast("long").alias("approx_length"))


def remake_groups(docs: DataFrame) -> DataFrame:
    """Search titles held by two or more documents, with their doc ids."""
    return (
        docs.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_films"), F.array_sort(F.collect_list("doc_id")).alias("page_ids"))
        .where(F.col("n_films") >= 2)
    )


def duplicate_title_keys(films: DataFrame) -> DataFrame:
    """Lower-cased full titles shared by several films, and the page kept."""
    return (
        films.groupBy(F.lower("title").alias("title_key"))
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.array_sort(F.collect_list("page_id")).alias("page_ids"),
            F.max("page_id").alias("kept_page_id"),
        )
        .where(F.col("n_films") >= 2)
    )


def title_substring_scan(docs: DataFrame, s: str) -> DataFrame:
    """Documents whose search title contains ``s``, compared exactly."""
    return docs.where(F.col("title").contains(s)).select("doc_id", "title")
