"""Stupid-backoff scores of documents from the n-gram counts of the whole corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.common import saved

BACKOFF = 0.4
MIX = np.uint64(0x9E3779B97F4A7C15)
# Ids use the upper 56 bits, the lowest of them set: the empty last byte takes no room in packed tables.
USED, SET = np.uint64(0xFFFFFFFFFFFFFF00), np.uint64(0x100)


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed byte by byte position."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = zstandard.decompress(data)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def ngrams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """56-bit ids of the n-grams ending at each word, per size (0: none), and each word's text number."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    parts = []
    for text in texts:
        tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
        parts.append(np.fromiter(map(index.__getitem__, tokens), np.int64, len(tokens)))
    text_no = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index))
    one = hashes[np.concatenate(parts)] & USED | SET if parts else np.empty(0, np.uint64)
    sizes = [one]
    for size in range(2, order + 1):
        longer = np.zeros_like(one)
        longer[1:] = (sizes[-1][:-1] * MIX ^ sizes[-1][:-1] >> np.uint64(29)) + one[1:] * np.uint64(2 * size + 1)
        inside = np.zeros(len(one), bool)
        inside[size - 1 :] = text_no[size - 1 :] == text_no[: len(one) - size + 1] if len(one) >= size else False
        longer = (longer ^ longer >> np.uint64(32)) * MIX
        sizes.append(np.where(inside, longer & USED | SET, np.uint64(0)))
    return sizes, text_no


def _counts(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each block of documents with their counts, cut into hash ranges."""
    held: dict[int, list] = {}
    for batch in batches:
        for block, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            held.setdefault(block, []).append(text)
    for block, texts in held.items():
        grams, n = np.unique(np.concatenate(ngrams(texts, order)[0]), return_counts=True)
        cuts = np.searchsorted(grams, np.arange(1, 1 << bits).astype(np.uint64) << np.uint64(64 - bits))
        rows = [
            (shard, block, _packed(np.diff(g, prepend=g[:1] * 0)), _packed(k.astype(np.uint32)))
            for shard, (g, k) in enumerate(zip(np.split(grams, cuts), np.split(n, cuts)))
            if len(g)
        ]
        columns = list(zip(*rows)) if rows else [()] * 4
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "block", "grams", "n"])


def _elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block's n-grams in a hash range, how often other blocks have them; rows come range by range."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for shard, parts in groupby(rows, itemgetter(0)):
        asked = [(block, np.cumsum(_unpacked(grams, np.uint64)), _unpacked(n, np.uint32)) for _, block, grams, n in parts]
        grams, at = np.unique(np.concatenate([g for _, g, _ in asked]), return_inverse=True)
        total = np.bincount(at, np.concatenate([n for _, _, n in asked]))
        rest = np.split(total[at], np.cumsum([len(g) for _, g, _ in asked])[:-1])
        others = [_packed((r - n).astype(np.uint64)) for r, (_, _, n) in zip(rest, asked)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard] * len(asked), pa.int32()), pa.array([b for b, _, _ in asked], pa.int64()), pa.array(others, pa.binary())],
            ["shard", "block", "others"],
        )


def _score(docs: pd.DataFrame, counts: pd.DataFrame, order: int) -> pd.DataFrame:
    """Log scores of a block's documents, without the corpus size, and how many words need it."""
    sizes, text_no = ngrams(list(docs["text"]), order)
    grams, at, n = np.unique(np.concatenate(sizes), return_inverse=True, return_counts=True)
    if len(grams):
        n = n + np.concatenate([_unpacked(x, np.uint64) for x in counts.sort_values("shard")["others"]]).astype(np.int64)
    at = at.reshape(order, -1)
    # A document is no evidence for itself: its own n-grams are taken off the counts.
    left = n[at]
    for size in range(order):
        _, own, times = np.unique(text_no * max(1, len(grams)) + at[size], return_inverse=True, return_counts=True)
        left[size] -= times[own]
    value, plain, open_ = np.zeros(len(text_no)), np.zeros(len(text_no)), np.ones(len(text_no), bool)
    for size in range(order, 1, -1):
        real = sizes[size - 1] > 0
        seen = open_ & real & (left[size - 1] > 0)
        context = np.roll(left[size - 2], 1)
        value[seen] += np.log(left[size - 1][seen] / np.maximum(context[seen], left[size - 1][seen]))
        open_ &= ~seen
        value[open_ & real] += np.log(BACKOFF)
    value[open_] += np.log(np.maximum(left[0][open_], 1))
    plain[open_] = 1
    total = [np.bincount(text_no, x, len(docs)) for x in (value, plain)]
    words = np.bincount(text_no, minlength=len(docs)).astype(np.int64)
    return pd.DataFrame({"id": docs["id"], "n_words": words, "value": total[0], "plain": total[1].astype(np.int64)})


def stupid_backoff(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2, blocks: int | None = None) -> DataFrame:
    """Every document's log score under the n-gram counts of all other documents.

    A word scores the count of its n-gram over the count of its context, or
    0.4 times the score with a shorter context if the n-gram occurs in no other
    document; a word that occurs nowhere else counts as seen once.  Words are
    separated by ASCII white space and compared without the case of A-Z.

    Documents are dealt into ``blocks`` (by default twice the shuffle
    partitions).  Each block sends its distinct n-grams with their counts to
    tables cut by hash into about as many parts as there are blocks; the tables
    join the blocks' counts and answer each block once, which then sums per
    document.  So an n-gram in every document is one row per block.  A task
    holds one block or one table part, whose sizes follow from the number of
    shuffle partitions.

    Returns id, n_words, log_score and mean_log_score (NULL for a text without
    a word); NULL texts count as empty, repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"), F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")
    ).repartition(blocks, "block")
    counts = dealt.mapInArrow(lambda b: _counts(b, order, (blocks - 1).bit_length()), "shard int, block long, grams binary, n binary")
    others = counts.repartition("shard").sortWithinPartitions("shard").mapInArrow(_elsewhere, "shard int, block long, others binary")
    scored = saved(
        dealt.groupBy("block")
        .cogroup(others.groupBy("block"))
        .applyInPandas(lambda d, c: _score(d, c, order), "id string, n_words long, value double, plain long"),
        "scores",
    )
    size = scored.agg(F.sum("n_words")).first()[0] or 0
    rest = F.greatest(F.lit(size) - F.col("n_words"), F.lit(1))
    log_score = F.col("value") - F.col("plain") * F.log(rest)
    return scored.select(
        F.col("id").cast("long").alias(id_col), "n_words", log_score.alias("log_score"),
        F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"),
    )
