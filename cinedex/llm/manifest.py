"""Merkle manifest of a dataset: which documents of a copy are still the original ones.

A node of a tree is labelled with the interval of leaf numbers that it covers.
Ancestors are attached by joining each node to the interval of the next level
that contains its own, and the siblings of a node are the parts of its parent's
interval that its own leaves over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.llm.common import saved
from cinedex.operators.numbering import numbered

RUN = 8
SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values, each led by its number of bytes and a colon; NULL is a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    values = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*values), 256)


def _together(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _bucket(width: int) -> Column:
    """Which interval of ``width`` leaves a node lies in."""
    return F.floor(F.col("lo") / F.lit(width)).alias("bucket")


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``leaves`` (tree, n_rows, lo, hi, digest), and the last node of each tree.

    Every ``RUN`` neighbours become one node, which keeps them in ``nodes``.
    """
    level = leaves.select("tree", "n_rows", "lo", "hi", "digest")
    levels, tops, width = [], level.where("n_rows = 1").select("tree", "digest"), 1
    most = leaves.agg(F.max("n_rows")).first()[0] or 0
    while width < most:
        nodes = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("nodes")
        runs = level.where(F.col("n_rows") > width).groupBy("tree", "n_rows", _bucket(width * RUN)).agg(nodes)
        first, last = F.col("nodes")[0], F.element_at("nodes", -1)
        digest = F.sha2(_together(F.col("nodes")), 256)
        level = saved(
            runs.select("tree", "n_rows", first["lo"].alias("lo"), last["hi"].alias("hi"), digest.alias("digest"), "nodes"),
            "tree-level",
        )
        levels.append(level)
        width *= RUN
        tops = tops.union(level.where(F.col("n_rows") <= width).select("tree", "digest"))
    return levels, tops


def _climb(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with the siblings of each and of its ancestors, from the leaf up."""
    none = F.array().cast(SIBLINGS).alias("siblings")
    above = None
    for k in range(len(levels), -1, -1):
        nodes = levels[k - 1] if k else leaves
        if above is None:
            above = nodes.select("*", none)
            continue
        parents = above.select(
            "tree", _bucket(RUN ** (k + 1)), F.col("lo").alias("from"), F.col("hi").alias("to"),
            F.col("nodes").alias("held"), F.col("siblings").alias("higher"),
        )
        parents, nodes = parents.alias("parent"), nodes.select("*", _bucket(RUN ** (k + 1))).alias("node")
        contains = (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
        same = (F.col("parent.tree") == F.col("node.tree")) & (F.col("parent.bucket") == F.col("node.bucket"))
        joined = nodes.join(parents, same & contains, "left")
        left = _together(F.filter("held", lambda other: other["hi"] < F.col("lo")))
        right = _together(F.filter("held", lambda other: other["lo"] > F.col("hi")))
        beside = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("higher"))
        above = joined.select("node.*", F.coalesce(beside, none).alias("siblings")).drop("bucket")
    return above


@dataclass
class Manifest:
    """Leaves, the levels above them, and each tree's last node with what lies above it."""

    leaves: DataFrame
    levels: list[DataFrame]
    subroots: DataFrame
    root: str | None

    def verify(self, copy: DataFrame) -> DataFrame:
        """Judge the rows of a copy, given as (id, digest), by the manifest.

        Returns for every leaf: id, leaf, subroot, root, siblings (digests left
        and right of the way to the root, from the leaf up), folded_root (the
        root that the copy's digest and the siblings give) and verified.  A row
        that the copy lacks has a NULL folded_root and is not verified; rows
        that only the copy has give nothing.  Ids are taken to be unique: of
        copies with one id the smallest digest counts.
        """
        copy = copy.groupBy("id").agg(F.min("digest").alias("copied"))
        leaves = self.leaves.join(copy, "id", "left").join(self.subroots, "tree")
        siblings = F.concat("siblings", "above")
        found = _climb(leaves, self.levels).withColumn("siblings", siblings)
        folded = F.aggregate("siblings", F.col("copied"), lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))
        found = found.withColumn("folded_root", folded).withColumn("root", F.lit(self.root))
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
        return found.select("id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "folded_root", verified)


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of rows given as (id, part, digest).

    The rows of each ``part`` are the leaves of a tree, ordered by id and then
    digest.  The last nodes of these trees, ordered by part (NULL first, then by
    bytes), are the leaves of one more tree, whose last node is the root.  A
    part of any share of the rows spreads over all tasks.  No rows give no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("")).alias("tree")
    leaves = numbered(rows.select("id", "digest", tree), "tree", "id", "digest")
    leaves = saved(leaves.select("*", F.col("number").alias("lo"), F.col("number").alias("hi")).drop("number"), "leaves")
    levels, subroots = _grow(leaves)
    tops = numbered(subroots.select(F.lit("").alias("all"), F.col("tree").alias("part"), "digest"), "all", "part")
    tops = tops.select(F.col("all").alias("tree"), "part", "n_rows", F.col("number").alias("lo"), F.col("number").alias("hi"), "digest")
    tops = saved(tops, "subroots")
    higher, root = _grow(tops)
    crown = _climb(tops, higher).select(F.col("part").alias("tree"), F.col("digest").alias("subroot"), F.col("siblings").alias("above"))
    root = root.first()
    return Manifest(leaves, levels, saved(crown, "crown"), root and root.digest)
