"""Redirect pages and the pages they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W
from cinedex.session import ensure_checkpoint_dir


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """``page_id, status, target_page_id, hops, is_film`` for every redirect page.

    A title leads to the page with exactly that title, the one with the
    largest id if there are several.  Status is ``resolved``, ``missing`` (a
    title on the way has no page) or ``loop``; the other columns are NULL
    unless resolved.

    Each round, every open redirect jumps to where the redirect it has reached
    leads, which doubles the distance covered.  On a chain that ends, each
    round settles some redirect, so a round that settles none leaves loops.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    text = F.col("text")
    target = F.when(text.rlike(P.REDIRECT), F.trim(F.regexp_extract(text, P.REDIRECT, 1)))
    known = pages.select(
        "page_id", "title", target.alias("target"), F.coalesce(W.is_film(text), F.lit(False)).alias("is_film")
    ).checkpoint()
    owners = known.groupBy(F.col("title").alias("target")).agg(
        F.max_by(F.struct("page_id", F.col("target").isNotNull().alias("redirects"), "is_film"), "page_id").alias("next")
    )
    status = F.when(F.col("next").isNull(), "missing").when(~F.col("next.redirects"), "resolved")
    ways = known.where(F.col("target").isNotNull()).select("page_id", "target").join(owners, "target", "left")
    ways = ways.select(
        "page_id", status.alias("status"), F.col("next.page_id").alias("at"), F.lit(1).alias("hops"), "next.is_film"
    ).checkpoint()
    while True:
        ahead = ways.select(F.col("page_id").alias("at"), *[F.col(c).alias(f"_{c}") for c in ("status", "at", "hops", "is_film")])
        moved = ways.where("status IS NULL").select("page_id", "at", "hops").join(ahead, "at").select(
            "page_id",
            F.col("_status").alias("status"),
            F.col("_at").alias("at"),
            (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_is_film").alias("is_film"),
        ).checkpoint()
        ways = ways.where("status IS NOT NULL").unionByName(moved)
        if moved.where("status IS NOT NULL").limit(1).count() == 0:
            break
    found = F.col("status") == "resolved"
    return ways.select(
        "page_id",
        F.coalesce("status", F.lit("loop")).alias("status"),
        *[F.when(found, F.col(c)).alias(name) for c, name in (("at", "target_page_id"), ("hops", "hops"), ("is_film", "is_film"))],
    )
