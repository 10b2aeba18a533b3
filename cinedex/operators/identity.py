"""Person identity resolution: which differently written names are one person.

Names are compared by their keys: accents removed, lower case, one space for
each run of other characters.  Two names are linked by the first rule that holds:

* ``spelling``: their keys are equal;
* ``link``: a credit displays one and links to the other, and every credit
  with that displayed name links to the same person;
* ``initial``: one key becomes the other by cutting the first name to its
  initial or by leaving out middle initials, and no other key does.

So ``Ada B. Hale`` and ``Ada Hale`` are one person unless there is also an
``Ada C. Hale``, and a director and a composer of one name stay apart.
Names without a letter or digit are linked to nobody.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinedex.functions import wikitext as W
from cinedex.operators.extract import film_credits, filter_film_pages, with_crew
from cinedex.operators.graph import connected_components


@F.pandas_udf(T.StringType())
def strip_accents(names: pd.Series) -> pd.Series:
    """Names with combining marks removed after canonical decomposition."""

    def strip(name):
        if name is None:
            return None
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return names.map(strip)


def name_key(name: Column) -> Column:
    """Matching key of a name; '' if it has no letter or digit."""
    return F.trim(F.regexp_replace(F.lower(strip_accents(name)), r"[^\p{L}\p{N}]+", " "))


def credited_people(pages: DataFrame) -> DataFrame:
    """``page_id, crew, links`` of every film page: names, and the links they were read from."""
    films = with_crew(filter_film_pages(pages).select("page_id", "text"))
    block = W.strip_noise(W.infobox_block(W.normalize_newlines(F.col("text"))))
    return films.select("page_id", "crew", block.alias("block")).select("page_id", "crew", W.credit_links(F.col("block")).alias("links"))


def credit_links(people: DataFrame) -> DataFrame:
    """Distinct ``target, label`` of the links that credits were read from."""
    return people.select(F.explode_outer("links").alias("l")).where("l IS NOT NULL").select("l.target", "l.label").distinct()


def keyed_names(people: DataFrame) -> DataFrame:
    """``name, key, n_credits`` of every credited name and link target."""
    credited = film_credits(people).select(F.col("person").alias("name"), F.lit(1).alias("n"))
    targets = credit_links(people).select(F.col("target").alias("name"), F.lit(0).alias("n"))
    counted = credited.unionByName(targets).where("name != ''").groupBy("name").agg(F.sum("n").alias("n_credits"))
    return counted.select("name", name_key(F.col("name")).alias("key"), "n_credits")


def trusted_links(names: DataFrame, links: DataFrame) -> DataFrame:
    """``target, label, target_key, label_key`` of links whose label means one person."""
    keys = names.where("key != ''").select("name", "key")
    keyed = links.join(keys.toDF("target", "target_key"), "target").join(keys.toDF("label", "label_key"), "label")
    clear = keyed.groupBy("label_key").agg(F.min("target_key").alias("low"), F.max("target_key").alias("high"))
    clear = clear.where("low = high").select("label_key")
    return keyed.join(clear, "label_key", "left_semi").where("target_key != label_key")


def initial_links(names: DataFrame) -> DataFrame:
    """``long, short``: keys that differ by initials only, where one long form fits."""
    keys = names.where("key != ''").select("key").distinct()
    words = F.split("key", " ")
    last = F.size(words) - 1
    first_cut = F.concat(F.substring("key", 1, 1), F.substring(F.col("key"), F.length(words[0]) + 1, F.length("key")))
    no_middle = F.array_join(F.filter(words, lambda w, i: (F.length(w) > 1) | (i == 0) | (i == last)), " ")
    forms = keys.where(F.size(words) > 1).select(
        F.col("key").alias("long"), F.explode(F.array_distinct(F.array(first_cut, no_middle))).alias("short")
    )
    known = forms.where("long != short").join(keys.withColumnRenamed("key", "short"), "short", "left_semi")
    single = known.groupBy("short").agg(F.min("long").alias("long"), F.max("long").alias("other"))
    return single.where("long = other").select("long", "short")


def alias_pairs(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name_a, name_b, rule`` for every two names directly judged the same person."""
    left = names.where("key != ''").select(F.col("name").alias("a"), F.col("key").alias("a_key"))
    right = left.toDF("b", "b_key")
    spelling = left.join(right, F.col("a_key") == F.col("b_key")).where("a < b").select("a", "b", F.lit(1).alias("rule"))
    linked = trusted_links(names, links).select(F.col("target").alias("a"), F.col("label").alias("b"), F.lit(2).alias("rule"))
    initial = initial_links(names).join(left, F.col("long") == F.col("a_key")).join(right, F.col("short") == F.col("b_key"))
    pairs = spelling.unionByName(linked).unionByName(initial.select("a", "b", F.lit(3).alias("rule")))
    first = pairs.groupBy(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b")).agg(F.min("rule").alias("rule"))
    rules = F.array(F.lit("spelling"), F.lit("link"), F.lit("initial"))
    return first.select("name_a", "name_b", F.element_at(rules, F.col("rule")).alias("rule"))


def resolve_people(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name, canonical, key, n_credits``: each name with its person's most credited spelling.

    Two names share a canonical name iff a chain of :func:`alias_pairs` joins them.
    """
    joined = trusted_links(names, links).select(F.col("target_key").alias("a"), F.col("label_key").alias("b"))
    joined = joined.unionByName(initial_links(names).toDF("a", "b")).distinct()
    # Each link of two keys is a "film" that both take part in.
    edges = joined.select(F.struct("a", "b").alias("page_id"), F.explode(F.array("a", "b")).alias("person"))
    person = connected_components(edges).withColumnRenamed("person", "key")
    alone = F.when(F.col("key") == "", F.struct("key", "name")).otherwise(F.struct("key", F.lit("").alias("name")))
    grouped = names.join(person, "key", "left").withColumn(
        "person", F.when(F.col("component").isNotNull(), F.struct(F.col("component").alias("key"), F.lit("").alias("name"))).otherwise(alone)
    )
    best = grouped.groupBy("person").agg(F.min(F.struct(-F.col("n_credits"), "name")).alias("best"))
    return grouped.join(best, "person").select("name", F.col("best.name").alias("canonical"), "key", "n_credits")
