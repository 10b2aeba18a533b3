"""Documents and examples as token sequences of fixed length with little padding."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARK = "\x01"
WORDS_AT_ONCE = 2000
WORDS_KEPT = 1_500_000
STOP = re.compile(r"(?<=[a-zß-öø-ÿ])([.,])(?=\s|\Z)")
POOL = 512

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long"
)
ARROW_PIECES = pa.schema([(column.split()[0], pa.int64()) for column in PIECES.split(", ")])


def _words(text: str | None) -> list[str]:
    """The words between spaces; in Latin-1 texts lower-cased and with a stop set apart, to meet fewer words."""
    text = text or ""
    if "<|" not in text:
        try:
            text.encode("latin-1")
            text = STOP.sub(r" \1", text.lower())
        except UnicodeEncodeError:
            pass
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Token ids of texts for a lower-case tokenizer whose tokens never cross a space.

    Every word between spaces is encoded once and then remembered, up to a
    bounded number of words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self._ids(MARK)
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        words = list(map(_words, texts))
        if len(self.known) > WORDS_KEPT:
            self.known = {"": b""}
        new = list(set().union(*words).difference(self.known))
        for word in [w for w in new if MARK in w]:
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()
        new = [w for w in new if MARK not in w]
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start : start + WORDS_AT_ONCE]
            ids = np.array(self._ids(f" {MARK} ".join(part)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            at = 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.known[word] = ids[at:end].tobytes()
                at = end + 1
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


class Packer:
    """Places pieces of examples into sequences under three limits at once.

    ``limits`` are tokens, segments and loss-bearing tokens per sequence.  The
    next piece is the one whose demand has the largest dot product with what
    is left of the limits.  Examples may be cut: what is left of a sequence is
    filled by the start of another piece, and a sequence that cannot be filled
    is cut back to a power of two, which needs no padding.
    """

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, float)
        self.sequence = first_sequence
        self.pieces: list[tuple] = []
        self.demand = np.zeros((0, 3))

    def add(self, doc_id: int | None, ids: bytes, prompt: int) -> None:
        n, start, most = len(ids) // 4, 0, int(self.limits[0])
        while start < n:
            self.put((doc_id, start, min(most, n - start), prompt, n, ids))
            start += most

    def put(self, piece: tuple) -> None:
        self.pieces.append(piece)
        if len(self.pieces) > len(self.demand):
            self.demand = np.vstack([self.demand, np.zeros((max(64, len(self.demand)), 3))])
        self.demand[len(self.pieces) - 1] = piece[2], 1, _loss(piece)

    def take(self, at: int) -> tuple:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.demand[at] = self.demand[len(self.pieces)]
        return piece

    def split(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` tokens of a piece; the rest goes back to the pool."""
        doc_id, start, whole, prompt, n, ids = piece
        self.put((doc_id, start + length, whole - length, prompt, n, ids))
        return doc_id, start, length, prompt, n, ids

    def next_sequence(self) -> list[tuple]:
        """Rows of one sequence."""
        left, chosen = self.limits.copy(), []
        while self.pieces and left[0] > 0 and left[1] > 0:
            demand = self.demand[: len(self.pieces)]
            fits = (demand <= left).all(axis=1)
            score = (demand / self.limits) @ (left / self.limits)
            at = int(np.argmax(np.where(fits, score, -1.0)))
            if fits[at]:
                piece = self.take(at)
            else:
                # Nothing fits whole: the longest piece gives as many tokens as the limits allow.
                at = int(np.argmax(demand[:, 0]))
                _, start, length, prompt, _, _ = self.pieces[at]
                length = min(length, int(left[0]), max(0, prompt - start) + int(left[2]))
                if length <= 0:
                    break
                piece = self.take(at)
                if length < piece[2]:
                    piece = self.split(piece, length)
            chosen.append(piece)
            left -= (piece[2], 1, _loss(piece))
        total = sum(p[2] for p in chosen)
        surplus = total - (1 << total.bit_length() - 1) if total < self.limits[0] else 0
        while surplus:
            piece = chosen.pop()
            if piece[2] > surplus:
                chosen.append(self.split(piece, piece[2] - surplus))
                break
            self.put(piece)
            surplus -= piece[2]
        rows, offset = [], 0
        for piece in chosen:
            doc_id, start, length, _, n, ids = piece
            crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
            rows.append((doc_id, start, length, crc, n, _loss(piece), self.sequence, offset))
            offset += length
        self.sequence += 1
        return rows


def _loss(piece: tuple) -> int:
    _, start, length, prompt, _, _ = piece
    return max(0, start + length - max(start, prompt))


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    max_tokens: int = 4096,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Documents or instruction examples as pieces of token sequences, one row per piece.

    An example is the tokens of its prompt, if ``prompt_col`` is given, and its
    text, then ``end_id``; only text and end bear loss.  A sequence holds at
    most ``max_tokens`` tokens, ``max_segments`` pieces and ``max_loss_tokens``
    loss-bearing tokens.  Each input partition is packed on its own as its rows
    stream by, with a bounded pool of waiting pieces, so nothing is shuffled.

    Returns doc_id, start (tokens of the example before the piece), length,
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens,
    loss_tokens, sequence_id and offset in the sequence.  A NULL text counts as
    empty and gives the end token alone; repeated rows are packed each.

    ``tokenizer`` is the path of a tokenizers file that every executor can
    read, for a lower-case vocabulary whose tokens never cross a space.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, rows = batch.slice(start, 256), []
                prompts = encoder.encode(part.column(2).to_pylist())
                texts = encoder.encode(part.column(1).to_pylist())
                for doc_id, prompt, ids in zip(part.column(0).to_pylist(), prompts, texts):
                    packer.add(doc_id, prompt + ids + end, len(prompt) // 4)
                    while len(packer.pieces) > POOL:
                        rows += packer.next_sequence()
                yield _rows(rows)
        while packer.pieces:
            yield _rows(packer.next_sequence())

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    return rows.mapInArrow(run, PIECES)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(ARROW_PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=ARROW_PIECES)
