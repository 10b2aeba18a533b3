"""Token ids and decoded texts equal those of the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from cinedex.llm.bpe import decode, encode, Merges

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts, some with control strings and odd characters.
TEXTS = [
    "Hello, World. It's 1999 and they'll RUN!!", None, "", " ", "\x01\x1c\x85 x", "ΑΣ ς́ İstanbul ﬁ é é",
    "a<|endoftext|>B<|startoftext|><|ENDOFTEXT|>́", "naıve 漢字かな 한국어 🎬🎬👩‍🚀", "x" * 5000 + "yz" * 3000, "one two\n\tthree  " * 2000, "x", "x",
    "first \t second\tthird", "Éa. B, c., µß. ÀÖ.\x85d.\xa0E, 's. it'S, a.b A.", "Long " + "ab" * 30 + ". " + "Œuvre. Don't, stop.",
    "q \x85 r\x0bs \u2003 t\u3000u",
]


def test_ids_and_texts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").select("id", encode("text", PATH).alias("ids"))
    found = {r.id: r for r in docs.select("*", decode("ids", PATH).alias("text")).collect()}
    for i, text in enumerate(TEXTS):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == expected
        assert found[i].text == tokenizer.decode(expected, skip_special_tokens=False)
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(decode("ids", PATH)).collect()
    assert [r[0] for r in nothing] == [None, ""]
    assert docs.limit(0).count() == 0


def test_merges_equal_a_search_of_all_pairs():
    chance = random.Random(7)
    for _ in range(300):
        pairs = list({(chance.randrange(12), chance.randrange(12)) for _ in range(30)})
        merged = [chance.randrange(12) for _ in pairs]
        ids = [chance.randrange(12) for _ in range(chance.randrange(90))]
        expected = list(ids)
        while possible := [(pairs.index(p), at) for at, p in enumerate(zip(expected, expected[1:])) if p in pairs]:
            rank, at = min(possible)
            expected[at : at + 2] = [merged[rank]]
        assert Merges(pairs, merged).apply(ids) == expected


def test_many_words_are_merged_together():
    chance = random.Random(8)
    for _ in range(100):
        pairs = list({(chance.randrange(12), chance.randrange(12)) for _ in range(30)})
        merges = Merges(pairs, [chance.randrange(12) for _ in pairs])
        words = [[chance.randrange(12) for _ in range(chance.randrange(1, 20))] for _ in range(chance.randrange(40))]
        ids, word = merges.apply_all(np.array(sum(words, []), int), np.repeat(np.arange(len(words)), [len(w) for w in words]))
        expected = [merges.apply(list(w)) for w in words]
        assert ids.tolist() == sum(expected, [])
        assert word.tolist() == [i for i, w in enumerate(expected) for _ in w]
