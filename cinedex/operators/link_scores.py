"""Importance of pages by the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.operators.redirects import resolve_redirects
from cinedex.session import stored

DAMPING = 0.85
TOLERANCE = 0.0005


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between different pages that are no redirects.

    A title leads to the page with exactly that title, the one with the
    largest id of several, and through redirects to the page at their end.
    """
    ends = resolve_redirects(pages).select(F.col("page_id").alias("owner"), "status", "target_page_id")
    owners = pages.groupBy("title").agg(F.max("page_id").alias("owner")).join(ends, "owner", "left")
    leads_to = F.when(F.col("status").isNull(), F.col("owner")).otherwise(F.col("target_page_id"))
    owners = owners.select("title", leads_to.alias("target")).where("target is not null")
    titles = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(P.LINK_TARGET), 1), lambda t: F.trim(t)))
    named = _articles(pages).select(F.col("page_id").alias("source"), F.explode_outer(titles).alias("title"))
    return named.join(owners, "title").where("source <> target").select("source", "target").distinct()


def _articles(pages: DataFrame) -> DataFrame:
    return pages.where(~F.coalesce(F.col("text").rlike(P.REDIRECT), F.lit(False)))


def link_scores(pages: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``page_id, n_linking, score`` of every page that is no redirect.

    A page's score is the chance to be on it when following links at random,
    with a jump to any page at a chance of ``1 - damping`` and from pages
    without links.  Every score is within ``tolerance`` of its true value,
    relative to it.

    The jumps give every page the same amount, so the scores are first summed
    up for an amount of 1 and then divided by their total.  A step passes on
    what the last step added.  What is still to come is bounded in two ways: by
    the largest ratio between the last two additions of any page, and by the
    total of the last additions.  The steps end when either bound is small for
    every page; without circles of links they end with the longest chain.
    """
    pages = stored(pages.select("page_id", "title", "text"), "pages")
    links = stored(page_links(pages), "links")
    out = links.groupBy(F.col("source").alias("page_id")).agg(F.count("*").alias("n_out"))
    linking = links.groupBy(F.col("target").alias("page_id")).agg(F.count("*").alias("n_linking"))
    known = _articles(pages).select("page_id").join(out, "page_id", "left").join(linking, "page_id", "left")
    known = known.select("page_id", "n_out", F.coalesce("n_linking", F.lit(0)).alias("n_linking"))
    one = F.lit(1.0)
    state = stored(known.select("*", one.alias("score"), one.alias("added"), F.lit(None).cast("double").alias("before")), "scores")
    ratio = F.when(F.col("added") > 0, F.coalesce(F.try_divide("added", "before"), F.lit(float("inf"))))
    # Pages that link to none pass nothing on.
    passing = F.sum(F.when(F.col("n_out").isNotNull(), F.col("added")))
    while True:
        total, left, growth, share = state.agg(
            F.sum("score"), passing, F.max(ratio), F.max(F.col("added") / F.col("score"))
        ).first()
        steady = growth is None or growth < 1 and share * growth / (1 - growth) <= tolerance
        if not left or steady or left * damping / (1 - damping) <= tolerance:
            return state.select("page_id", "n_linking", (F.col("score") / F.lit(total)).alias("score"))
        passed = state.where("added > 0").select(F.col("page_id").alias("source"), (F.col("added") / F.col("n_out")).alias("part"))
        passed = links.join(passed, "source").groupBy(F.col("target").alias("page_id")).agg(F.sum("part").alias("part"))
        added = damping * F.coalesce("part", F.lit(0.0))
        state = state.join(passed, "page_id", "left").select(
            *known.columns, (F.col("score") + added).alias("score"), added.alias("added"), F.col("added").alias("before")
        )
        state = stored(state, "scores")
