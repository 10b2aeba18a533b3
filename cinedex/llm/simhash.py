"""Near duplicates by SimHash: fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.common import connected_components, saved, spanning_links

BLOCK = 1 << 18
PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    parts, n, ones = iter(parts), max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in islice(parts, size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a long) of every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle) for t in texts), np.int64, len(texts)))

    return docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col).alias("print"))


def _cells(prints: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(cell, fingerprint, is probe) rows: each part's bit counts, and those with one count raised."""
    pairs = np.arange(32)
    counts = np.bitwise_count((prints.view(np.uint64)[:, None] >> (2 * pairs).astype(np.uint64)) & np.uint64(3)).astype(np.int64)
    for part, segments in enumerate(np.array_split(pairs, parts)):
        weights = 3 ** np.arange(len(segments), dtype=np.int64)
        cell = (counts[:, segments] @ weights) * parts + part
        yield cell, prints, np.zeros(len(prints), bool)
        for segment, weight in zip(segments, weights):
            more = counts[:, segment] < 2
            yield cell[more] + weight * parts, prints[more], np.ones(more.sum(), bool)


def _link_cells(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each cell, from rows sorted by cell with the cell's own members first."""
    found = [np.empty(0, np.int64), np.empty(0, np.int64)]

    def compare(cell: np.ndarray, value: np.ndarray, probe: np.ndarray) -> None:
        ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
        end = np.repeat(ends, np.diff(ends, prepend=0))
        members = np.flatnonzero(~probe)
        partners = end[members] - members - 1
        members, partners = members[partners > 0], partners[partners > 0]
        steps = np.cumsum(partners)
        start = 0
        while start < len(members):
            done = steps[start - 1] if start else 0
            stop = max(start + 1, np.searchsorted(steps, done + PAIRS_AT_ONCE, "right"))
            n = partners[start:stop]
            left = np.repeat(members[start:stop], n)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            close = np.bitwise_count(value[left] ^ value[right]) <= max_distance
            if close.any():
                a, b = (x[close].view(np.int64) for x in (value[left], value[right]))
                found[:] = spanning_links(np.concatenate([found[0], a]), np.concatenate([found[1], b]))
            start = stop

    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [batch["cell"].to_numpy(), batch["print"].to_numpy().view(np.uint64), batch["probe"].to_numpy()]
        rows = [np.concatenate(x) for x in zip(held, rows)] if held else rows
        last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        compare(*(x[:last] for x in rows))
        held = [x[last:] for x in rows]
        if len(found[0]) > BLOCK:
            yield pd.DataFrame({"a": found[0], "b": found[1]})
            found[:] = [np.empty(0, np.int64), np.empty(0, np.int64)]
    if held:
        compare(*held)
    yield pd.DataFrame({"a": found[0], "b": found[1]})


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    A fingerprint is cut into ``max_distance // 2 + 1`` parts, so two close
    ones differ by at most one bit in some part.  Each part is embedded as the
    number of set bits in each of its two-bit segments; the Manhattan distance
    of two such points never exceeds the differing bits.  Every fingerprint is
    put in the grid cell of its point and sent to the neighbouring cells one
    count higher, which brings all candidates together.  Candidates are
    verified by their exact distance, and each task returns only as many links
    as connect what it linked.
    """
    parts = max_distance // 2 + 1

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, value, probe in _cells(batch["print"].to_numpy(), parts):
                yield pd.DataFrame({"cell": cell, "print": value, "probe": probe})

    return (
        prints.select("print")
        .distinct()
        .mapInPandas(spread, "cell long, print long, probe boolean")
        .repartition("cell")
        .sortWithinPartitions("cell", "probe")
        .mapInPandas(lambda batches: _link_cells(batches, max_distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Every document with its fingerprint and the smallest id it is linked to, directly or over others.

    Words are separated by ASCII white space and compared without the case of
    A-Z; fingerprints link at ``max_distance`` or fewer differing bits.  Equal
    fingerprints are joined as one, so copies cost nothing.  A NULL text counts
    as empty, and texts without a word share the fingerprint 0.  Rows without
    an id get a component but never name one.

    Returns id, fingerprint (16 hexadecimal digits) and component_id.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = connected_components(close_fingerprints(prints, max_distance)).withColumnRenamed("node", "print")
    firsts = prints.groupBy("print").agg(F.min("id").alias("first")).join(groups, "print", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "print"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with its own columns."""
    found = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
