"""Positions of rows in a sorted order, found in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.session import stored


def _in_ranges(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows sorted into ranges, as (row, place), written and read back.

    The upper bits of ``place`` are the range, the others count its rows.
    """
    keys = [F.col("row")[c] for c in keys]
    ranges = rows.select(F.struct("*").alias("row")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ranges")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``number``, from 0 by ``order`` within each ``group``, and ``n_rows`` of the group.

    Only the counts per range and group, at most one row for each range and
    one for each group more, go through a window; so a group may hold any
    share of the rows.  A NULL group is a group, and comes first.
    """
    ranges = _in_ranges(rows, (group, *order))
    part, of = F.shiftright("place", 33), F.col("row")[group]
    counts = ranges.groupBy(part.alias("part"), of.alias("of")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("of")
    before = F.sum("n").over(of_group.orderBy("part")) - F.col("n")
    counts = counts.select("part", "of", (before - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("n_rows"))
    joined = ranges.join(counts, (part == F.col("part")) & of.eqNullSafe(F.col("of")))
    return joined.select("row.*", (F.col("place") + F.col("shift")).alias("number"), "n_rows")


def with_neighbours(rows: DataFrame, value: str, *order: str) -> DataFrame:
    """``rows`` with the last non-NULL ``value`` up to each row (``lower``) and the first one from it on (``upper``).

    Each range of rows is searched by itself; what lies beyond its ends comes
    from a table with one row for each range.  Following values are found from
    the end, as Spark reads a frame up to the last row anew for every row.
    """
    ranges = _in_ranges(rows, order).select("*", F.shiftright("place", 33).alias("part"), F.col("row")[value].alias("value"))
    ends = ranges.where("value is not null").groupBy("part").agg(F.min_by("value", "place").alias("first"), F.max_by("value", "place").alias("last"))
    parts = ranges.select("part").distinct().join(ends, "part", "left").withColumn("all", F.lit(0))
    over_parts, before = Window.partitionBy("all"), (Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        F.last("last", True).over(over_parts.orderBy("part").rowsBetween(*before)).alias("below"),
        F.last("first", True).over(over_parts.orderBy(F.desc("part")).rowsBetween(*before)).alias("above"),
    )
    inside, so_far = Window.partitionBy("part"), (Window.unboundedPreceding, 0)
    lower = F.last("value", True).over(inside.orderBy("place").rowsBetween(*so_far))
    upper = F.last("value", True).over(inside.orderBy(F.desc("place")).rowsBetween(*so_far))
    found = ranges.select("row", "part", lower.alias("lower"), upper.alias("upper")).join(parts, "part")
    return found.select("row.*", F.coalesce("lower", "below").alias("lower"), F.coalesce("upper", "above").alias("upper"))
