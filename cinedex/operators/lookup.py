"""Title lookups against the title directory, and title suggestions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.numbering import numbered, with_neighbours
from cinedex.operators.terms import close_strings
from cinedex.session import stored

SUGGESTION_EDITS = 2


def lookup_titles(lookups: DataFrame, directory: DataFrame, films: DataFrame) -> DataFrame:
    """Answer every lookup with all crew credits of the matched film, or a miss.

    A request's key is its title lower-cased, untrimmed.  A hit gives one row
    per crew name of the film (``found`` true), or one row with NULL credit
    columns for a film without names; a miss gives one row with ``found`` false.
    """
    keyed = lookups.select("lookup_id", F.lower("title").alias("title_key"))
    matched = keyed.join(directory, "title_key", "left")
    hits = matched.where("page_id is not null").join(films.select("page_id", "crew"), "page_id")
    people = F.flatten(F.transform(F.map_entries("crew"), lambda of: F.transform(
        of["value"], lambda person, pos: F.struct(of["key"].alias("role"), pos.alias("pos"), person.alias("person"))
    )))
    known = F.filter(people, lambda credit: credit["person"].isNotNull())
    hits = hits.select("lookup_id", F.lit(True).alias("found"), "page_id", F.explode_outer(known).alias("credit"))
    hits = hits.select("lookup_id", "found", "page_id", "credit.role", "credit.pos", "credit.person")
    misses = matched.where("page_id is null").select("lookup_id", F.lit(False).alias("found"), "page_id")
    return hits.unionByName(misses, allowMissingColumns=True)


def late_answers(lookups: DataFrame, periods: DataFrame) -> DataFrame:
    """Lookups without a film when they were asked (``asked_at``) that have one later.

    ``periods`` says when each page was a film under a title.  The periods of
    all pages with a title leave gaps in which a lookup misses; each lookup in
    a gap is answered by the film that ends it, the one with the greatest
    ``page_id`` of several.  A lookup falls into one gap at most, so a title
    that many ask for adds no rows.
    """
    until = F.coalesce("valid_to", F.lit(datetime(9999, 12, 31)))
    starts = periods.groupBy("title_key", F.col("valid_from").alias("found_at"))
    starts = starts.agg(F.max("page_id").alias("page_id"), F.max(until).alias("until"))
    earlier = Window.partitionBy("title_key").orderBy("found_at").rowsBetween(Window.unboundedPreceding, -1)
    gaps = starts.withColumn("gone_at", F.max("until").over(earlier)).where("gone_at is null or gone_at < found_at")
    asked = lookups.select("lookup_id", "asked_at", F.lower("title").alias("title_key")).join(gaps, "title_key")
    missed = asked.where("asked_at < found_at and (gone_at is null or asked_at >= gone_at)")
    return missed.select("lookup_id", "found_at", "page_id")


def miss_suggestions(lookups: DataFrame, directory: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` directory keys within two edits of each missed lookup."""
    keyed = lookups.where(F.col("title").isNotNull()).select("lookup_id", F.lower("title").alias("value"))
    misses = keyed.join(directory, keyed.value == directory.title_key, "left_anti")
    wanted = misses.select("value", F.lit(SUGGESTION_EDITS).alias("max_edits")).distinct()
    pairs = close_strings(wanted, directory.select(F.col("title_key").alias("term")))
    best = Window.partitionBy("value").orderBy("edits", "term")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return misses.join(ranked, "value").select(
        "lookup_id", F.col("rank").cast("int"), F.col("term").alias("title_key"), F.col("edits").cast("int")
    )


def _shared_length(a: str, b: str) -> Column:
    """How many characters two strings share from their start; 0 with a NULL."""
    most = F.least(F.length(a), F.length(b))
    differ = F.filter(F.sequence(F.lit(1), most), lambda at: F.substring(a, at, 1) != F.substring(b, at, 1))
    length = F.coalesce(F.array_min(differ) - 1, most)
    return F.when(F.col(a).isNull() | F.col(b).isNull() | (most == 0), 0).otherwise(length)


# No character sorts after this one.
LAST = "\U0010ffff"
BLOCK = 1000


def longest_prefix_suggestions(lookups: DataFrame, directory: DataFrame, suggested: DataFrame) -> DataFrame:
    """For missed lookups without a row in ``suggested``, all keys that share the longest prefix with them.

    Of all keys, the two next to a request in sorted order share the most with
    it, and keys with one prefix follow each other.  So two searches among
    sorted neighbours give each request its prefix and the first and last of
    its keys; nothing is compared prefix by prefix.
    """
    keyed = lookups.where(F.col("title").isNotNull()).select("lookup_id", F.lower("title").alias("request"))
    misses = keyed.join(directory, keyed.request == directory.title_key, "left_anti").join(suggested, "lookup_id", "left_anti")
    misses = stored(misses, "misses")
    keys = directory.select("title_key").distinct().withColumn("all", F.lit(0))
    keys = stored(numbered(keys, "all", "title_key").select("title_key", "number"), "keys")

    listed = keys.select(F.col("title_key").alias("text"), F.col("title_key").alias("key"))
    asked = misses.select(F.col("request").alias("text")).distinct().withColumn("key", F.lit(None).cast("string"))
    near = with_neighbours(listed.union(asked), "key", "text").where("key is null")
    length = F.greatest(_shared_length("text", "lower"), _shared_length("text", "upper"))
    near = near.select(F.col("text").alias("request"), length.alias("prefix_len")).where("prefix_len > 0")
    prefixes = near.withColumn("prefix", F.expr("substring(request, 1, prefix_len)"))

    ends = prefixes.select("prefix").distinct().select("prefix", F.explode(F.array(F.lit(""), F.lit(LAST))).alias("end"))
    ends = ends.select(F.concat("prefix", "end").alias("text"), F.lit(None).cast("long").alias("number"), "prefix")
    places = keys.select(F.col("title_key").alias("text"), "number", F.lit(None).cast("string").alias("prefix"))
    bounds = with_neighbours(places.union(ends), "number", "text", "number").where("prefix is not null")
    # A key equal to the prefix sorts after its mark, as NULL numbers come first.
    first = F.min(F.when(F.col("text") == F.col("prefix"), F.col("upper"))).alias("first")
    last = F.max(F.when(F.col("text") != F.col("prefix"), F.col("lower"))).alias("last")
    bounds = bounds.groupBy("prefix").agg(first, last)

    wanted = misses.join(prefixes, "request").join(bounds, "prefix")
    blocks = F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("block")
    found = wanted.select("lookup_id", "prefix_len", "first", "last", blocks)
    found = found.join(keys.withColumn("block", F.floor(F.col("number") / BLOCK)), "block").where("number between first and last")
    return found.select("lookup_id", "title_key", F.col("prefix_len").cast("int"))


def prefix_suggestions(term_stats: DataFrame, prefix: str, k: int = 10) -> DataFrame:
    """The ``k`` title terms with the largest ``df`` starting with ``prefix``."""
    wanted = prefix.strip(" ").lower()
    titles = term_stats.where((F.col("field") == "title") & F.col("term").startswith(wanted))
    best = titles.select("term", "df").orderBy(F.desc("df"), "term").limit(k)
    # At most k rows reach this window.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("df"), "term")))
    return ranked.select(F.col("rank").cast("int"), "term", "df")
