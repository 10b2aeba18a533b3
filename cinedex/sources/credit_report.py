"""The plain-text credit report and the title directory.

The report holds one block per film: ``MOVIE NAME: <title>``, one
``role = name`` line per crew name in role order, then an empty line.  The
title directory maps each lower-cased full title to one film page and is
stored as JSON lines of ``title_key, page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import patterns as P

TITLE_PREFIX = "MOVIE NAME: "
DIRECTORY_SCHEMA = "title_key string, page_id long"


def report_blocks(films: DataFrame, roles=P.ROLES) -> DataFrame:
    """One report block per film: ``page_id, block``."""
    def role_lines(role: str):
        prefix = F.lit(role + " = ")
        return F.transform(F.col("crew")[role], lambda n: F.concat(prefix, n, F.lit("\n")))

    lines = F.flatten(F.array(*[role_lines(role) for role in roles]))
    block = F.concat(F.lit(TITLE_PREFIX), F.col("title"), F.lit("\n"), F.array_join(lines, ""), F.lit("\n"))
    return films.select("page_id", block.alias("block"))


def write_credit_report(blocks: DataFrame, path: str) -> None:
    """Write the blocks as UTF-8 text in ascending ``page_id`` order.

    A range partitioning sorts the blocks across files, so no single task
    holds the whole report; file names keep the order.
    """
    ordered = blocks.repartitionByRange("page_id").sortWithinPartitions("page_id")
    # Each block already ends with its blank line; an empty line separator
    # keeps the text exactly as the blocks spell it.
    ordered.select(F.regexp_replace("block", r"\n\z", "").alias("value")).write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(path)


def read_credit_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report blocks back as ``title, role, pos, person`` rows.

    Blocks end at an empty line.  ``pos`` counts the block's earlier lines of
    the same role.  A block without credit lines gives one row with its title
    and NULL role, pos and person.
    """
    raw = spark.read.option("lineSep", "\n\n").text(path)
    lines = F.split(F.regexp_replace("value", r"^\n+|\n+\z", ""), "\n")
    blocks = raw.select(lines.alias("lines")).where(F.get(F.col("lines"), 0).startswith(TITLE_PREFIX))
    credits = F.transform(
        F.slice("lines", 2, 1 << 30),
        lambda l: F.struct(
            F.substring_index(l, " = ", 1).alias("role"),
            F.substring(l, F.instr(l, " = ") + 3, 1 << 30).alias("person"),
        ),
    )
    parsed = blocks.select(
        F.substring(F.get(F.col("lines"), 0), len(TITLE_PREFIX) + 1, 1 << 30).alias("title"),
        credits.alias("credits"),
    )
    with_pos = F.transform(
        "credits",
        lambda c, i: F.struct(
            c["role"].alias("role"),
            F.size(F.filter(F.slice("credits", 1, i), lambda e: e["role"] == c["role"])).alias("pos"),
            c["person"].alias("person"),
        ),
    )
    rows = parsed.select("title", F.explode_outer(with_pos).alias("c"))
    return rows.select("title", "c.role", F.col("c.pos").cast("int").alias("pos"), "c.person")


def title_directory(films: DataFrame) -> DataFrame:
    """Lower-cased full title to the largest ``page_id`` holding it."""
    return films.groupBy(F.lower("title").alias("title_key")).agg(F.max("page_id").alias("page_id"))


def save_title_directory(directory: DataFrame, path: str) -> None:
    """Replace the directory at ``path`` with JSON lines."""
    directory.select("title_key", "page_id").write.mode("overwrite").json(path)


def load_title_directory(spark: SparkSession, path: str) -> DataFrame:
    """Reopen a saved title directory."""
    return spark.read.schema(DIRECTORY_SCHEMA).json(path)
