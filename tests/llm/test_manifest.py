"""Merkle manifests against a plain walk over runs of eight."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cinedex.llm.manifest import build_manifest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def walk(leaves, at):
    """Root over ``leaves`` and the siblings of leaf ``at``, level by level."""
    sides = []
    while len(leaves) > 1:
        first = at // 8 * 8
        run = leaves[first : first + 8]
        sides.append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
        leaves = [sha(*leaves[i : i + 8]) for i in range(0, len(leaves), 8)]
        at //= 8
    return leaves[0], sides


def test_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (11, None, "")], "a long, b string, c string")
    found = [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()]
    assert found == [sha("1:1", "-", "2:é"), sha("1:1", "0:", "2:é"), sha("2:11", "-", "0:")]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 8, "a": 1, "é": 65}, {str(i): i + 1 for i in range(11)}])
def test_manifest_equals_a_walk(spark, sizes):
    parts, rows = {}, []
    for part in sorted(sizes, key=lambda p: (p is not None, (p or "").encode())):
        ids = range(len(rows), len(rows) + sizes[part])
        parts[part] = [sha(str(i)) for i in ids]
        rows += [(i, part, sha(str(i)), i) for i in ids]
    data = spark.createDataFrame(rows, "id long, part string, digest string, lo long").repartition(5)
    # Every third row of the copy is changed and every seventh is missing.
    digest = F.when(F.col("id") % 3 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest"))
    copy = data.where("id % 7 != 5").select("id", digest.alias("digest"))
    found = {r.id: r for r in build_manifest(data).verify(copy.union(copy)).collect()}
    assert len(found) == len(rows)
    subroots = [walk(leaves, 0)[0] for leaves in parts.values()]
    for number, (part, leaves) in enumerate(parts.items()):
        root, higher = walk(subroots, number)
        for at, leaf in enumerate(leaves):
            row = found[next(i for i, p, d, _ in rows if d == leaf)]
            subroot, sides = walk(leaves, at)
            assert (row.leaf, row.subroot, row.root) == (leaf, subroot, root)
            assert [tuple(s) for s in row.siblings] == sides + higher
            assert row.verified == (row.id % 3 != 0 and row.id % 7 != 5)
            assert (row.folded_root is None) == (row.id % 7 == 5)
            assert not row.verified or row.folded_root == root


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, part string, digest string")
    manifest = build_manifest(rows)
    assert manifest.root is None and manifest.verify(rows).count() == 0
