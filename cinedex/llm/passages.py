"""Passages that repeat across documents: near-equal paragraphs and equal runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.llm.common import connected_components, saved

SHINGLE = 5
# A pair of paragraphs of similarity 0.8 shares a band with probability 1 - (1 - 0.8**3)**8 > 0.99.
BANDS, BAND_ROWS = 8, 3
SALTS = np.arange(1, 2 * BANDS * BAND_ROWS, 2, dtype=np.uint64).reshape(BANDS, BAND_ROWS, 1)
# Lines and words of one block of a large band.
CELL_LINES, CELL_WORDS = 4096, 1 << 19
LEAST_WORDS = 6
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
UNITS = "doc_id long, start int, n_words int, digest long, bands array<long>, before int, context long"
TEXTS = "doc_id long, start int, digest long, line string"
SHARED = "digest long, doc_id long, start int, first boolean"


def _words(text: str | None) -> list[list[bytes]]:
    return [line.split() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ x >> np.uint64(32)
    x *= MIX
    x ^= x >> np.uint64(29)
    return x


class _Text:
    """Word hashes of a text with the digest of any run of words."""

    def __init__(self, text: str | None):
        lines = _words(text)
        words = list(chain.from_iterable(lines))
        self.size = len(words)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, self.size)
        ends = np.cumsum([len(line) for line in lines])
        self.line_ends = np.unique(ends[ends > 0])
        steps = np.full(self.size, BASE, np.uint64)
        self.up = np.append(np.uint64(1), np.cumprod(steps))
        self.down = np.append(np.uint64(1), np.cumprod(np.full(self.size, pow(BASE, -1, 2**64), np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(self.hashes * self.up[:-1]))

    def digest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def anchors(self, size: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of ``size`` words with the least digest in some run of ``run`` words, the first of equal ones.

        The runs of an anchor follow each other; the start of the first one and the end of the last are returned too.
        """
        if self.size < run:
            return (np.empty(0, np.int64),) * 3
        at = np.arange(self.size - size + 1)
        around = np.lib.stride_tricks.sliding_window_view(self.digest(at, at + size), run - size + 1)
        chosen = around.argmin(axis=1) + at[: len(around)]
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        return chosen[first], first, np.append(first[1:], len(chosen)) - 1 + run


def _bands(text: _Text, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """MinHash bands of the five-word shingles of each line."""
    counts = end - start - SHINGLE + 1
    offsets = np.cumsum(counts) - counts
    at = np.repeat(start - offsets, counts) + np.arange(counts.sum())
    shingles = text.digest(at, at + SHINGLE)
    least = np.array([np.minimum.reduceat(_mixed(shingles * salts + salts), offsets, axis=1) for salts in SALTS])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(start), axis=1)
    for row in range(BAND_ROWS):
        keys = _mixed(keys + least[:, row])
    return keys.T.view(np.int64)


def _anchor_words(min_words: int) -> int:
    return max(1, 2 * min_words // 5)


def _units(
    batches: Iterator[pa.RecordBatch], min_words: int, with_lines: bool = True, with_anchors: bool = True
) -> Iterator[pa.RecordBatch]:
    """The lines of each text with their bands, and its anchors with the digest of all words of their runs."""
    size = _anchor_words(min_words)
    names = ["doc_id", "start", "n_words", "digest", "bands", "before", "context"]
    for batch in batches:
        lines, anchors = [np.empty((4 + BANDS, 0), np.int64)], [np.empty((6, 0), np.int64)]
        for doc_id, value in zip(*(c.to_pylist() for c in batch.columns)):
            text = _Text(value)
            if text.size < min(LEAST_WORDS, min_words):
                continue
            line_start = np.append(0, text.line_ends[:-1])
            long = text.line_ends - line_start >= LEAST_WORDS
            start, end = line_start[long], text.line_ends[long]
            if with_lines and len(start):
                digests = text.digest(start, end).view(np.int64)
                lines.append(np.vstack([np.full(len(start), doc_id), start, end - start, digests, _bands(text, start, end).T]))
            if not with_anchors:
                continue
            at, first, last = text.anchors(size, min_words)
            digests, contexts = text.digest(at, at + size).view(np.int64), text.digest(first, last).view(np.int64)
            anchors.append(np.array([np.full(len(at), doc_id), at, last - first, digests, at - first, contexts]))
        doc_id, start, n_words, digest, *bands = np.hstack(lines)
        bands = pa.ListArray.from_arrays(np.arange(len(start) + 1, dtype=np.int32) * BANDS, np.array(bands).T.ravel())
        places = [pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(n_words.astype(np.int32)), pa.array(digest)]
        none = pa.nulls(len(start), pa.int32()), pa.nulls(len(start), pa.int64())
        yield pa.RecordBatch.from_arrays([*places, bands, *none], names)
        doc_id, start, n_words, digest, before, context = np.hstack(anchors)
        places = [pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(n_words.astype(np.int32)), pa.array(digest)]
        none = pa.nulls(len(start), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*places, none, pa.array(before.astype(np.int32)), pa.array(context)], names)


def _shingles(line: str) -> np.ndarray:
    """Digests of the different five-word shingles of a line."""
    text = _Text(line)
    at = np.arange(text.size - SHINGLE + 1)
    return np.unique(text.digest(at, at + SHINGLE))


def _links(lines: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect all lines whose shingles are similar enough, one less than lines at most."""
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes) - sizes
    shingles = np.unique(np.concatenate(lines), return_inverse=True)[1]
    asked = np.zeros(shingles.max() + 1, np.int32)
    group = np.arange(len(lines))
    for i in range(len(lines) - 1):
        if (group == group[0]).all():
            break
        own = shingles[starts[i] : starts[i] + sizes[i]]
        asked[own] = 1
        common = np.add.reduceat(asked[shingles], starts)
        asked[own] = 0
        near = (common / (sizes + sizes[i] - common) >= similarity) & (group != group[i])
        groups, firsts = np.unique(group[near], return_index=True)
        yield from ((i, int(j)) for j in np.flatnonzero(near)[firsts])
        group[np.isin(group, groups)] = group[i]


def _link_cells(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Links within each cell, from rows sorted by cell."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        digests, found = rows["digest"].to_numpy(), []
        ends = np.append(np.flatnonzero(np.diff(rows["cell"])) + 1, len(rows))
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1:
                lines = [_shingles(x) for x in rows["line"].iloc[start:end]]
                found += [(digests[start + i], digests[start + j]) for i, j in _links(lines, similarity)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        last = rows["cell"].searchsorted(rows["cell"].iloc[-1]) if len(rows) else 0
        yield compare(rows.iloc[:last])
        held = rows.iloc[last:]
    if held is not None:
        yield compare(held)


def _colliding_lines(units: DataFrame) -> DataFrame:
    """(digest, place, band, blocks, block) of the lines that share a band with other lines.

    The lines of a large band are dealt into blocks of bounded size.  Of bands
    with the same lines one is returned.
    """
    lines = units.where("bands is not null")
    different = lines.groupBy("digest").agg(F.min("n_words").alias("n_words"), F.min("bands").alias("bands"))
    same, alike = Window.partitionBy("band"), Window.partitionBy("n", "words", "members")
    banded = different.select("digest", "n_words", F.explode("bands").alias("band")).select(
        "digest", "band", F.count("*").over(same).alias("n"), F.sum("n_words").over(same).alias("words"),
        F.bit_xor(F.xxhash64("digest")).over(same).alias("members"),
    )
    met = banded.where("n > 1").withColumn("least", F.min("band").over(alike)).where("band = least")
    blocks = F.ceil(F.greatest(F.col("n") / CELL_LINES, F.col("words") / CELL_WORDS))
    places = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "n_words")).alias("place"))
    met = met.join(places, "digest").select("digest", "place", "band", blocks.alias("blocks"))
    return met.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))


def _similar_lines(met: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the digests of all similar lines that share a band.

    The lines of a block are compared in one cell; of a band with several
    blocks, every two meet in a cell of their own.
    """
    others = F.expr("if(blocks = 1, array(block), array_remove(sequence(0, blocks - 1), block))")
    cells = met.select("digest", "band", "block", F.explode(others).alias("other"))
    cells = cells.select("digest", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    lines = texts.where("line is not null").groupBy("digest").agg(F.min("line").alias("line"))
    return (
        cells.join(lines, "digest")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInPandas(lambda batches: _link_cells(batches, similarity), "a long, b long")
    )


def _shared(rows: DataFrame) -> DataFrame:
    """The rows (digest, doc_id, start) whose digest several documents have; ``first`` marks its first place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last digest may go on in the next batch: its rows wait for a second document, then its first place is enough.
        held, told = np.empty((3, 0), np.int64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.hstack([held, np.array([c.to_numpy() for c in batch.columns], np.int64)])
            begins = np.flatnonzero(np.append(True, found[0, 1:] != found[0, :-1]))
            ends = np.append(begins[1:], found.shape[1])
            several = found[1, ends - 1] != found[1, begins]
            wanted = np.repeat(several, ends - begins)
            wanted[:told] = False
            first = (found[1:] == np.repeat(found[1:, begins], ends - begins, axis=1)).all(axis=0)
            digest, doc_id, start = found[:, wanted]
            columns = [pa.array(digest), pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(first[wanted])]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "start", "first"])
            held, told = (found[:, begins[-1] :][:, :1], 1) if several[-1] else (found[:, begins[-1] :], 0)

    rows = rows.select("digest", "doc_id", "start").repartition("digest").sortWithinPartitions("digest", "doc_id", "start")
    return rows.mapInArrow(run, SHARED)


def _shared_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors that several documents have; ``open`` marks those whose runs must be compared one by one.

    Where an anchor stands amid the same words in several documents, all its runs are shared.  Only the first place
    (``first``) can hold first occurrences, and does if the anchor has no other surroundings.  Of each surroundings
    of an anchor that has several, the first place and those of the last document stand for all.
    """
    same, amid = Window.partitionBy("digest"), Window.partitionBy("digest", "context")
    shared = anchors.select(
        "digest", "context", "doc_id", "start", "n_words", "before",
        (F.min("doc_id").over(same) < F.max("doc_id").over(same)).alias("shared"),
        (F.min("context").over(same) < F.max("context").over(same)).alias("varied"),
    ).where("shared")
    shared = shared.withColumn("first", F.rank().over(amid.orderBy("doc_id", "start")) == 1)
    last = F.max("doc_id").over(amid) == F.col("doc_id")
    return shared.withColumn("open", F.col("varied") & (F.col("first") | last)).drop("context", "shared", "varied")


def _read(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The lines asked of each text, and all runs of ``min_words`` words that hold one of its anchors."""
    before = np.arange(min_words - _anchor_words(min_words) + 1)
    names = ["doc_id", "start", "digest", "line"]
    for batch in batches:
        lines: list[tuple[int, str]] = []
        runs = [np.empty((3, 0), np.int64)]
        for doc_id, value, asked, anchors in zip(*(c.to_pylist() for c in batch.columns)):
            if asked:
                words = list(chain.from_iterable(_words(value)))
                lines += [(x["digest"], b" ".join(words[x["start"] : x["start"] + x["n_words"]]).decode("utf-8", "replace")) for x in asked]
            if anchors:
                text = _Text(value)
                at = np.unique(np.array(anchors)[:, None] - before)
                at = at[(at >= 0) & (at <= text.size - min_words)]
                runs.append(np.array([np.full(len(at), doc_id), at, text.digest(at, at + min_words).view(np.int64)]))
        digests, texts = zip(*lines) if lines else ((), ())
        none = pa.nulls(len(lines), pa.int64()), pa.nulls(len(lines), pa.int32())
        yield pa.RecordBatch.from_arrays([*none, pa.array(digests, pa.int64()), pa.array(texts, pa.string())], names)
        doc_ids, starts, digests = np.hstack(runs)
        columns = [pa.array(doc_ids), pa.array(starts.astype(np.int32)), pa.array(digests), pa.nulls(len(starts), pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names)


def _texts(docs: DataFrame, met: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """What ``_read`` finds for colliding lines and shared anchors, in one pass over the texts."""
    lines = met.select("digest", "place.*").distinct().select("doc_id", F.struct("start", "n_words", "digest").alias("line"), F.lit(None).cast("int").alias("anchor"))
    asked = lines.unionByName(anchors.select("doc_id", F.col("start").alias("anchor")), allowMissingColumns=True)
    asked = asked.groupBy("doc_id").agg(F.collect_list("line").alias("lines"), F.collect_list("anchor").alias("anchors"))
    return docs.join(asked, "doc_id").select("doc_id", "text", "lines", "anchors").mapInArrow(lambda b: _read(b, min_words), TEXTS)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, min_words: int = 20
) -> DataFrame:
    """Passages of at least ``min_words`` words that occur in several documents.

    Paragraphs are the lines of a text.  MinHash bands bring similar paragraphs
    together; their exact Jaccard similarity over five-word shingles decides.
    Equal passages are found wherever they stand, to the word: a word belongs
    to one if any run of ``min_words`` words around it occurs in another
    document.  Every such run holds an anchor, a few words chosen by the run
    alone, so only runs around anchors that documents share are compared, and
    runs amid the same words only once.
    All but the first occurrence, by document id and position, can be removed.
    Overlapping and adjoining finds of a document become one row.

    Returns id, start_word, end_word (words separated by ASCII white space, the
    end not included), clusters (of linked paragraphs, and shared anchors) and
    ``keep``, which marks a passage made only of first occurrences.  Rows
    without an id, and NULL or short texts, have no passages; repeated rows
    with one id count as one document.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Anchors are many: they go straight to those of other documents, and only shared ones are saved.
    anchors = docs.mapInArrow(lambda b: _units(b, min_words, with_lines=False), UNITS)
    anchors = saved(_shared_anchors(anchors), "anchors")
    lines = saved(docs.mapInArrow(lambda b: _units(b, min_words, with_anchors=False), UNITS), "paragraphs")
    met = saved(_colliding_lines(lines), "bands")
    texts = saved(_texts(docs, met, anchors.where("open"), min_words), "texts")
    components = connected_components(_similar_lines(met, texts, similarity)).toDF("digest", "component")
    placed = lines.select("doc_id", "start", "n_words", "digest").join(components, "digest", "left").withColumn("cluster", F.coalesce("component", "digest"))
    place = F.struct("doc_id", "start")
    clusters = placed.groupBy("cluster").agg(F.min(place).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    found = placed.join(clusters, "cluster").select(
        "doc_id", "start", (F.col("start") + F.col("n_words")).alias("end"), "cluster", (F.col("first") == place).alias("keep")
    )
    runs = _shared(texts.where("line is null")).select(
        "doc_id", "start", (F.col("start") + min_words).alias("end"), F.lit(None).cast("long").alias("cluster"), F.col("first").alias("keep")
    )
    begin = F.col("start") - F.col("before")
    whole = anchors.where("not open").select(
        "doc_id", begin.alias("start"), (begin + F.col("n_words")).alias("end"), F.col("digest").alias("cluster"),
        F.col("first").alias("keep"),
    )
    # Open anchors name the passages that hold them, but do not make or extend one: they have no ``keep``.
    names = anchors.where("open").select(
        "doc_id", "start", (F.col("start") + _anchor_words(min_words)).alias("end"), F.col("digest").alias("cluster"), F.lit(None).cast("boolean").alias("keep")
    )
    find = F.col("keep").isNotNull()
    order = Window.partitionBy("doc_id").orderBy("start", F.desc(find), F.desc("end"), "cluster")
    before = F.max(F.when(find, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.union(runs).union(whole).union(names).withColumn("new", F.when(~find | (before >= F.col("start")), 0).otherwise(1))
    found = found.withColumn("run", F.sum("new").over(order))
    passages = found.groupBy("doc_id", "run").agg(
        F.min(F.when(find, F.col("start"))).alias("start_word"), F.max(F.when(find, F.col("end"))).alias("end_word"),
        F.collect_set(F.when(F.col("cluster").isNotNull(), F.struct("cluster", "end"))).alias("names"), F.min("keep").alias("keep"),
    )
    inside = F.filter("names", lambda x: x["end"] <= F.col("end_word"))
    return passages.where(F.col("end_word") - F.col("start_word") >= min_words).select(
        F.col("doc_id").alias(id_col), "start_word", "end_word",
        F.array_sort(F.array_distinct(F.transform(inside, lambda x: x["cluster"]))).alias("clusters"), "keep",
    )
