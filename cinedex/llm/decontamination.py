"""Benchmark items inside training documents, found with a BM25 index of the items."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
ITEMS_PER_INDEX = 20_000
ITEMS_PER_BLOCK = 8
SHINGLE = 5


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _shingles(tokens: list[str]) -> set[tuple[str, ...]]:
    return {tuple(tokens[i : i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))} if tokens else set()


def question_and_answer(text: str) -> tuple[set, set]:
    """Shingles of an item's question and of its answer, the last sentence; all is question if there is one sentence."""
    sentences = SENTENCE.split(text.strip())
    answer = words(sentences[-1]) if len(sentences) > 1 else []
    return _shingles(words(" ".join(sentences[:-1] if answer else sentences))), _shingles(answer)


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of one bounded part of the items.

    ``postings`` has per term the items and their share of the item's own BM25
    score; ``blocks`` has per term the largest share in each block of items.
    """

    items: list[tuple[int, set, set]]
    terms: dict[str, int]
    highest: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    blocks: list[tuple[np.ndarray, np.ndarray]]
    window: int

    def search(self, tokens: list[str], threshold: float, overlap: float) -> list[tuple]:
        """(item_id, score, question overlap, answer overlap) of the items found in a text."""
        if not tokens or not self.items:
            return []
        get = self.terms.get
        ids = np.fromiter((get(t, -1) for t in tokens), np.int64, len(tokens))
        at = np.flatnonzero(ids >= 0)
        # Every word lies in two windows of twice the longest item, so each item lies whole in one.
        window = at // self.window
        pairs = np.unique(np.concatenate([window, window - 1]) * len(self.terms) + np.tile(ids[at], 2))
        window, term = pairs // len(self.terms), pairs % len(self.terms)
        starts = np.flatnonzero(np.diff(window, prepend=window[:1] - 1))
        bound = np.add.reduceat(self.highest[term], starts) if len(starts) else np.empty(0)
        found: dict[int, tuple] = {}
        ends = np.append(starts[1:], len(window))
        for i in np.flatnonzero(bound >= threshold):
            first = max(0, int(window[starts[i]])) * self.window
            last = (int(window[starts[i]]) + 2) * self.window
            passage = None
            for item, score in self._above(term[starts[i] : ends[i]], threshold):
                item_id, question, answer = self.items[item]
                passage = passage or _shingles(tokens[first:last]) | {tuple(tokens[j : j + n]) for n in range(1, SHINGLE) for j in range(first, min(last, len(tokens)) - n + 1)}
                shares = [len(part & passage) / len(part) if part else 1.0 for part in (question, answer)]
                if min(shares) >= overlap and score > found.get(item_id, (0, 0))[1]:
                    found[item_id] = (item_id, score, *shares)
        return list(found.values())

    def _above(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items whose score reaches the threshold; only blocks whose bound does are scored."""
        bound = np.bincount(
            np.concatenate([self.blocks[t][0] for t in terms]), np.concatenate([self.blocks[t][1] for t in terms])
        )
        if not (bound >= threshold).any():
            return []
        item = np.concatenate([self.postings[t][0] for t in terms])
        share = np.concatenate([self.postings[t][1] for t in terms])
        open_ = bound[item // ITEMS_PER_BLOCK] >= threshold
        score = np.bincount(item[open_], share[open_])
        return [(int(i), float(min(1.0, score[i]))) for i in np.flatnonzero(score >= threshold)]


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[ItemIndex]:
    """Indexes over all items, each of at most about ``ITEMS_PER_INDEX`` of them.

    BM25 weights use the document frequencies and the mean length of the whole
    set.  Items without a word are left out.
    """
    tokens = F.expr(f"filter(regexp_extract_all(lower({text_col}), '(?U)\\\\w+', 0), w -> w <> '')")
    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"), tokens.alias("words"))
    rows = rows.where(F.size("words") > 0).distinct()
    n, mean, longest = rows.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    if not n:
        return []
    df = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    parts, indexes = -(-n // ITEMS_PER_INDEX), []
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    for number in range(parts):
        mine = rows.where(part == number)
        known = dict(mine.select(F.explode("words").alias("word")).distinct().join(df, "word").collect())
        indexes.append(_index([(r.item_id, r.text) for r in mine.collect()], known, n, mean, longest))
    return indexes


def _index(items: list[tuple[int, str]], df: dict[str, int], n: int, mean: float, longest: int) -> ItemIndex:
    terms: dict[str, int] = {}
    postings: list[list[tuple[int, float]]] = []
    for number, (_, text) in enumerate(items):
        tokens = words(text)
        weights = {}
        for word in set(tokens):
            tf, often = tokens.count(word), df.get(word, 1)
            idf = np.log(1 + (n - often + 0.5) / (often + 0.5))
            weights[word] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(tokens) / mean))
        whole = sum(weights.values())
        for word, weight in weights.items():
            if terms.setdefault(word, len(terms)) == len(postings):
                postings.append([])
            postings[terms[word]].append((number, weight / whole))
    arrays = [tuple(map(np.array, zip(*p))) for p in postings]
    blocks = []
    for item, share in arrays:
        starts = np.flatnonzero(np.diff(item // ITEMS_PER_BLOCK, prepend=-1))
        blocks.append((item[starts] // ITEMS_PER_BLOCK, np.maximum.reduceat(share, starts)))
    highest = np.array([share.max() for _, share in arrays])
    return ItemIndex([(i, *question_and_answer(t)) for i, t in items], terms, highest, arrays, blocks, longest)


def found_items(text: Column | str, indexes: list[ItemIndex], threshold: float = 0.6, overlap: float = 0.8) -> Column:
    """The benchmark items that a text contains, as an array of structs.

    Every passage of the text is a query to the BM25 index; an item is a
    candidate when the passage reaches ``threshold`` of the score the item gives
    itself.  Blocks of items whose largest weights cannot reach it are skipped.
    A candidate counts when at least ``overlap`` of the five-word shingles of
    its question and of its answer occur in the passage.  A NULL or empty text
    contains nothing.
    """
    kind = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"

    def searched(index: ItemIndex) -> Column:
        @F.pandas_udf(kind)
        def search(texts: pd.Series) -> pd.Series:
            names = ("item_id", "score", "question_overlap", "answer_overlap")
            return pd.Series([[dict(zip(names, x)) for x in index.search(words(t), threshold, overlap)] for t in texts], dtype=object)

        return search(text)

    return F.concat(F.array().cast(kind), *map(searched, indexes))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains."""
    found = docs.select(id_col, F.explode(found_items(text_col, item_indexes(items))).alias("found"))
    return found.select(id_col, "found.*")


def without_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    return docs.where(F.size(found_items(text_col, item_indexes(items))) == 0)
