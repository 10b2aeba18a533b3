"""Byte-pair encoding of whole texts into token ids, and back.

Words that were not met before are merged together, one pair of each word at a
time, as array operations.  The merges of a long word are found with a segment
tree over the ranks of its adjacent pairs: its root names the leftmost pair of
the lowest rank, and each merge changes at most three leaves.  So a word of any
length is encoded in time proportional to its length, times a logarithm.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEPT = 800_000
SHORT = 40
TEXTS_AT_ONCE = 500
STOP = re.compile(r"(?<=[a-zß-öø-ÿ])([.,])(?=\s|\Z)")


class Merges:
    """Mergeable pairs of ids: ``pairs`` in the order of their rank, and the id that each gives."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.merged = merged
        # Both ids of a pair in one number: ids have less than 30 bits.
        self.ranks = {left << 30 | right: rank for rank, (left, right) in enumerate(pairs)}
        self.sorted_pairs = np.array([*sorted(self.ranks), 1 << 60])
        self.sorted_ranks = np.array([self.ranks.get(pair, len(merged)) for pair in self.sorted_pairs.tolist()])

    def apply(self, ids: list[int]) -> list[int]:
        """Merge adjacent ids, the leftmost pair of the lowest rank first, until no pair can be merged."""
        count, rank_of = len(ids), self.ranks.get
        bits = (count - 2).bit_length()
        size = 1 << bits
        none = len(self.merged) << bits
        tree = [none] * (2 * size)
        for at in range(count - 1):
            if (rank := rank_of(ids[at] << 30 | ids[at + 1])) is not None:
                tree[size + at] = rank << bits | at
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, count + 1)), list(range(-1, count))
        while (best := tree[1]) < none:
            at = best & size - 1
            gone = after[at]
            ids[at], ids[gone] = self.merged[best >> bits], -1
            end = after[at] = after[gone]
            before[end] = at
            changed = [(at, end), (before[at], at)] if at else [(at, end)]
            if end < count:
                changed.append((gone, count))
            for left, right in changed:
                rank = rank_of(ids[left] << 30 | ids[right]) if right < count else None
                node = size + left
                low = none if rank is None else rank << bits | left
                tree[node] = low
                while node > 1:
                    beside = tree[node ^ 1]
                    if beside < low:
                        low = beside
                    node >>= 1
                    if tree[node] == low:
                        break
                    tree[node] = low
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 30 | right
        at = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(self.sorted_pairs[at] == pairs, self.sorted_ranks[at], len(self.merged))

    def apply_all(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``apply`` for many short words at once: ids and the ascending number of the word that each belongs to."""
        none, merged = len(self.merged), np.array(self.merged)
        ids, found, place, words = ids.copy(), np.full(len(ids), -1), np.arange(len(ids)), word
        last = np.append(word[1:] != word[:-1], True)[: len(ids)]
        ranks = np.where(last, none, self._ranks(ids, np.append(ids[1:], 0)[: len(ids)]))
        while len(ids):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            more = best >> 32 < none
            kept = np.repeat(more, np.diff(np.append(starts, len(ids))))
            found[place[~kept]] = ids[~kept]
            best = best[more]
            at = best & 0xFFFFFFFF
            ids[at], last[at], kept[at + 1] = merged[best >> 32], last[at + 1], False
            at = np.cumsum(kept)[at] - 1
            ids, last, place, ranks = ids[kept], last[kept], place[kept], ranks[kept]
            before = at[at > 0] - 1
            for changed in (at, before):
                ranks[changed] = none
                changed = changed[~last[changed]]
                ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        return found[found >= 0], words[found >= 0]


class BytePairs:
    """Vocabulary and merges of a tokenizers file, for tokens that never cross a space.

    The file's own rules normalise a text and cut it into words.  The ids of
    words are remembered, up to a bounded number.
    """

    def __init__(self, path: str):
        self.rules = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["byte_fallback"] or model["unk_token"]:
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        vocabulary = model["vocab"]
        self.vocabulary, self.end = vocabulary, model["end_of_word_suffix"] or ""
        merges = model["merges"]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in merges], [vocabulary[a + b] for a, b in merges])
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: token for token, i in (vocabulary | self.special).items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.first_ids, self.last_ids = self._symbols(""), self._symbols(self.end)
        # Words are fewer in lower case and without the stop behind them, if the rules read them alike.
        cut = [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str("a.")]
        self.folds = bool(self.rules.normalizer) and self.rules.normalizer.normalize_str("AÉ") == "aé" and cut == ["a", "."]
        self.known: dict[str, bytes] = {"": b""}

    def _symbols(self, end: str) -> np.ndarray:
        """Ids of single characters followed by ``end``, by code point; -1 where there is none."""
        found = {ord(s[0]): i for s, i in self.vocabulary.items() if s[1:] == end and s}
        ids = np.full(max(found, default=0) + 2, -1)
        ids[list(found)] = list(found.values())
        return ids

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and the number of the piece that each belongs to."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4").astype(np.int64)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ids = self.first_ids[np.minimum(points, len(self.first_ids) - 1)]
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last_ids[np.minimum(points[ends], len(self.last_ids) - 1)]
        ids, piece = ids[ids >= 0], piece[ids >= 0]
        long = sizes[piece] > SHORT
        found, of = self.merges.apply_all(ids[~long], piece[~long])
        for number in np.unique(piece[long]).tolist():
            merged = self.merges.apply(ids[slice(*np.searchsorted(piece, [number, number + 1]))].tolist())
            at = np.searchsorted(of, number)
            found, of = np.insert(found, at, merged), np.insert(of, at, [number] * len(merged))
        return found, of

    def _word(self, word: str) -> bytes:
        ids = b""
        for part in self.special_cut.split(word) if self.special_cut else [word]:
            if part in self.special:
                ids += np.array(self.special[part], "<i4").tobytes()
            elif part:
                if self.rules.normalizer:
                    part = self.rules.normalizer.normalize_str(part)
                if pieces := [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(part)]:
                    ids += self._merged(pieces)[0].astype("<i4").tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, which the file's rules read in one go where each of them stays one word."""
        joined = " ".join(words)
        # White space other than spaces could move the ids of one word to the next.
        if joined.split() == words and not (self.special_cut and self.special_cut.search(joined)):
            if self.rules.normalizer:
                joined = self.rules.normalizer.normalize_str(joined)
            plain = joined.split(" ")
            if len(plain) == len(words):
                pieces = self.rules.pre_tokenizer.pre_tokenize_str(joined)
                if pieces:
                    ends = np.cumsum([len(word) + 1 for word in plain])
                    word = np.searchsorted(ends, [start for _, (start, _) in pieces], "right")
                    ids, piece = self._merged([piece for piece, _ in pieces])
                    cuts = (4 * np.searchsorted(word[piece], np.arange(len(words) + 1))).tolist()
                    packed = ids.astype("<i4").tobytes()
                    self.known.update(zip(words, [packed[start:end] for start, end in pairwise(cuts)]))
                else:
                    self.known.update(dict.fromkeys(words, b""))
                return
        for word in words:
            self.known[word] = self._word(word)

    def _words(self, text: str) -> list[str]:
        if self.folds and "<|" not in text:
            try:
                text.encode("latin-1")
                text = STOP.sub(r" \1", text.lower())
            except UnicodeEncodeError:
                pass
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts as 32-bit numbers."""
        found = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.known) > KEPT:
                self.known = {"": b""}
            words = list(map(self._words, texts[start : start + TEXTS_AT_ONCE]))
            new = set().union(*words).difference(self.known)
            odd = [word for word in new if word.split() != [word] or "<|" in word]
            if new := list(new.difference(odd)):
                self._learn(new)
            for word in odd:
                self.known[word] = self._word(word)
            found += [b"".join(map(self.known.__getitem__, w)) for w in words]
        return found


@cache
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a Python worker, which keeps its words from task to task."""
    return BytePairs(path)


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of whole texts, without special tokens around them; a NULL text gives none.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        model = byte_pairs(tokenizer)
        found = model.encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *[len(f) // 4 for f in found]], dtype="int32")
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

    return ids(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Tokens of ids, special ones too, joined by spaces; NULL ids give NULL."""

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        tokens = byte_pairs(tokenizer).tokens.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)], dtype="int32")
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")
        return pc.if_else(ids.is_null(), None, joined)

    return texts(ids)
