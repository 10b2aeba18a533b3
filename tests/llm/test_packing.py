"""Packed pieces give back every token once."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cinedex.llm.packing import Packer, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts, some with control strings and odd characters.
TEXTS = ["Hello, World. It's 1999.", None, "", "ΑΣ ς́ \x01 a\x01b <|endoftext|> <|ENDOFTEXT|>", "one two, three... " * 3000, "x", "x", "ÉTÉ. \x1c end ."]


def test_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    rows = pack(docs, PATH, max_tokens=1024, max_segments=4).collect()
    tokenizer = Tokenizer.from_file(PATH)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, len(ids)))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        total = sum(n for _, n in spans)
        assert len(spans) <= 4 and total <= 1024 and total & (total - 1) == 0
    assert len(pieces) == len(TEXTS)
    for spans in pieces.values():
        spans.sort()
        assert [s for s, _, _ in spans] == [sum(n for _, n, _ in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n, _ in spans) == spans[0][2]
    assert pack(docs.limit(0), PATH).count() == 0


def test_limits_hold_together():
    packer, rows = Packer((64, 5, 20), 0), []
    for doc in range(200):
        packer.add(doc, bytes(4 * (doc % 37 + 1)), doc % 30)
    while packer.pieces:
        rows.append(packer.next_sequence())
    for sequence in rows:
        assert 0 < sum(r[2] for r in sequence) <= 64 and len(sequence) <= 5 and sum(r[5] for r in sequence) <= 20
    assert sum(r[2] for s in rows for r in s) == sum(doc % 37 + 1 for doc in range(200))
