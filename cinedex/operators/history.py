"""Revision history: how each revision changed a film's credits, and when each credit stood."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W
from cinedex.operators.extract import film_credits, with_crew
from cinedex.operators.numbering import numbered
from cinedex.session import stored


def predecessors(revisions: DataFrame) -> DataFrame:
    """Each distinct revision with the ``rev_id`` of the one before it in its page.

    Order is by ``(rev_ts, rev_id)``.  A much-edited page must not become one
    task, so revisions are first ordered within (page, day); the first of a
    day takes the last revision of the page's previous active day, found over
    the much smaller table of one row per (page, day).
    """
    revs = revisions.select("page_id", "rev_id", "rev_ts").dropDuplicates(["rev_id"])
    revs = revs.withColumn("day", F.to_date("rev_ts"))
    key = F.struct("rev_ts", "rev_id")
    in_day = Window.partitionBy("page_id", "day").orderBy("rev_ts", "rev_id")
    within = revs.withColumn("prev", F.lag(key).over(in_day))
    last_of_day = revs.groupBy("page_id", "day").agg(F.max(key).alias("last"))
    by_day = Window.partitionBy("page_id").orderBy("day")
    day_prev = last_of_day.select("page_id", "day", F.lag("last").over(by_day).alias("day_prev"))
    joined = within.join(day_prev, ["page_id", "day"])
    prev = F.coalesce(F.col("prev"), F.col("day_prev"))
    return joined.select("page_id", "rev_id", prev["rev_id"].alias("prev_rev_id"))


def credit_changes(revisions: DataFrame, roles=P.ROLES) -> DataFrame:
    """Names added or removed per role by each film revision against its predecessor.

    Both revisions must pass the film test; crews are compared as sets.
    Each revision's crew is extracted once: every (revision, predecessor)
    pair asks for its two crews as two rows of one join, and the two are
    brought together again per pair.
    """
    texts = revisions.select("rev_id", "text").dropDuplicates(["rev_id"])
    crews = with_crew(texts.where(W.is_film(F.col("text"))), roles=roles).select("rev_id", "crew")
    pairs = predecessors(revisions).where(F.col("prev_rev_id").isNotNull())
    sides = pairs.select(
        "page_id",
        F.col("rev_id").alias("pair"),
        F.explode(
            F.array(
                F.struct(F.col("rev_id").alias("member"), F.lit(True).alias("is_new")),
                F.struct(F.col("prev_rev_id").alias("member"), F.lit(False).alias("is_new")),
            )
        ).alias("side"),
    ).select("page_id", "pair", F.col("side.member").alias("rev_id"), F.col("side.is_new").alias("is_new"))
    is_new = F.col("is_new")
    both = (
        sides.join(crews, "rev_id")
        .groupBy("page_id", "pair")
        .agg(
            F.first(F.when(is_new, F.col("crew")), ignorenulls=True).alias("new_crew"),
            F.first(F.when(~is_new, F.col("crew")), ignorenulls=True).alias("old_crew"),
        )
        .where(F.col("new_crew").isNotNull() & F.col("old_crew").isNotNull())
        .withColumnRenamed("pair", "rev_id")
    )

    def tagged(names, role: str, change: str):
        return F.transform(
            names, lambda p: F.struct(F.lit(role).alias("role"), p.alias("person"), F.lit(change).alias("change"))
        )

    changes = []
    for role in roles:
        n, o = F.array_distinct(F.col("new_crew")[role]), F.array_distinct(F.col("old_crew")[role])
        changes.append(tagged(F.array_except(n, o), role, "added"))
        changes.append(tagged(F.array_except(o, n), role, "removed"))
    rows = both.select("page_id", "rev_id", F.explode_outer(F.flatten(F.array(*changes))).alias("c"))
    rows = rows.where(F.col("c").isNotNull())
    return rows.select("page_id", "rev_id", "c.role", "c.person", "c.change")


def credit_periods(revisions: DataFrame) -> DataFrame:
    """Every unbroken period in which a page credited a person in a role.

    A page's state changes at each time it has a revision; of several at one
    time the greatest ``rev_id`` counts.  ``valid_to`` is exclusive, and NULL
    while the latest state has the credit.  States are numbered in parallel and
    each credit is joined to the states before and after, so a much-edited page
    is spread over all tasks; only the ends of periods are sorted per credit.
    """
    states = revisions.groupBy("page_id", F.col("rev_ts").alias("since")).agg(F.max("rev_id").alias("rev_id"))
    states = stored(numbered(states, "page_id", "since").select("page_id", "since", "rev_id", "number"), "states")
    films = revisions.where(W.is_film(F.col("text"))).select("rev_id", "text")
    crews = with_crew(films).select(F.col("rev_id").alias("page_id"), "crew")
    credits = film_credits(crews).select(F.col("page_id").alias("rev_id"), "role", "person").distinct()
    held = stored(states.join(credits, "rev_id").select("page_id", "role", "person", "number", "since"), "held")

    return _unbroken(states, held, ["page_id", "role", "person"])


def _unbroken(states: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """Periods of consecutive states of a page that hold the same ``key``, which includes the page."""
    after = held.select(*key, (F.col("number") + 1).alias("number"))
    before = held.select(*key, (F.col("number") - 1).alias("number"))
    starts = held.join(after, [*key, "number"], "left_anti").select(*key, F.col("since").alias("valid_from"))
    lasts = held.join(before, [*key, "number"], "left_anti").select(*key, (F.col("number") + 1).alias("number"))
    ends = lasts.join(states.select("page_id", "number", "since"), ["page_id", "number"], "left")
    ends = ends.select(*key, F.col("since").alias("valid_to"))
    # The periods of a key don't overlap, so its first start belongs to its first end, and so on.
    by_key = Window.partitionBy(*key)
    starts = starts.withColumn("period", F.row_number().over(by_key.orderBy("valid_from")))
    ends = ends.withColumn("period", F.row_number().over(by_key.orderBy(F.col("valid_to").asc_nulls_last())))
    return starts.join(ends, [*key, "period"]).select(*key, "valid_from", "valid_to")


def credits_as_of(periods: DataFrame, when: datetime) -> DataFrame:
    """The credits (page_id, role, person) that stood at a time."""
    stood = (F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when)))
    return periods.where(stood).select("page_id", "role", "person")


def title_periods(revisions: DataFrame) -> DataFrame:
    """Every unbroken period in which a page was a film under one lower-cased title.

    Times are those of :func:`credit_periods`: ``valid_to`` is exclusive, and
    NULL while the page still is that film.
    """
    film = F.coalesce(W.is_film(F.col("text")), F.lit(False)).alias("film")
    state = F.struct("rev_id", film, F.lower("title").alias("title_key")).alias("state")
    states = revisions.select("page_id", F.col("rev_ts").alias("since"), state)
    states = states.groupBy("page_id", "since").agg(F.max("state").alias("state"))
    numbers = numbered(states, "page_id", "since")
    states = stored(numbers.select("page_id", "since", "number", "state.film", "state.title_key"), "states")
    return _unbroken(states, states.where("film"), ["page_id", "title_key"])


def vanished_films(revisions: DataFrame) -> DataFrame:
    """Pages whose latest revision is no film though an earlier one is.

    Each comes with its last film revision, and the time and contributor of
    the revision after it, which lost the film.  Texts are only read for the
    film test; what is grouped and joined are ids, times and names.
    """
    film = F.coalesce(W.is_film(F.col("text")), F.lit(False)).alias("film")
    tested = stored(revisions.select("page_id", "rev_ts", "rev_id", "title", "contributor", film), "tested")
    place = F.struct("rev_ts", "rev_id", "title")
    last = tested.where("film").groupBy("page_id").agg(F.max(place).alias("last"))
    later = tested.where("not film").join(last, "page_id")
    later = later.where(F.struct("rev_ts", "rev_id") > F.struct("last.rev_ts", "last.rev_id"))
    first = F.min(F.struct("rev_ts", "rev_id", "contributor")).alias("lost")
    return later.groupBy("page_id", "last").agg(first).select(
        "page_id",
        "last.title",
        F.col("last.rev_id").alias("last_film_rev_id"),
        F.col("lost.rev_id").alias("lost_rev_id"),
        F.col("lost.rev_ts").alias("lost_at"),
        "lost.contributor",
    )
