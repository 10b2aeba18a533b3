"""Wiki revision tables: loading and choosing the current revision of a page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One current row per page: greatest ``rev_ts``, ties by greatest ``rev_id``.

    Repeated deliveries are identical rows and late rows carry their own
    ``rev_ts``, so taking the maximum of a struct led by ``(rev_ts, rev_id)``
    handles both without a sort.  The aggregate is computed partially before
    the shuffle, so a much-edited page sends at most one row per map task.
    """
    latest = F.max(F.struct("rev_ts", "rev_id", "ns", "title", "text")).alias("r")
    return revisions.groupBy("page_id").agg(latest).select(
        "page_id", "r.rev_id", "r.rev_ts", "r.ns", "r.title", "r.text"
    )


def revision_duplicates(revisions: DataFrame) -> DataFrame:
    """Revisions delivered more than once, with their number of copies."""
    return (
        revisions.groupBy("rev_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def page_edit_stats(revisions: DataFrame) -> DataFrame:
    """Per-page history summary, counting a repeated delivery once.

    Copies share their ``rev_id``, so the counts of revisions are distinct
    counts over ``rev_id`` and need no separate de-duplication pass.
    """
    return revisions.groupBy("page_id").agg(
        F.count_distinct("rev_id").alias("n_revisions"),
        F.min("rev_ts").alias("first_ts"),
        F.max("rev_ts").alias("last_ts"),
        F.count_distinct("contributor").alias("n_contributors"),
        F.count_distinct(F.when(F.col("contributor_id").isNull(), F.col("rev_id"))).alias("n_anonymous"),
        F.count_distinct(F.when(F.col("text").isNull(), F.col("rev_id"))).alias("n_null_text"),
    )
