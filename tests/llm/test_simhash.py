"""SimHash fingerprints and links against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cinedex.llm.common import connected_components
from cinedex.llm.simhash import close_fingerprints, near_duplicates, simhash, without_near_duplicates


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One  two\tTHREE four Été two THREE four"
    words = "one two three four Été two three four".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text) % 2**64 == want
    assert simhash("Two words") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_links_connect_the_same_components_as_all_pairs(spark):
    draw = random.Random(5)
    prints = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.randrange(64)
    prints = [p - 2**64 if p >= 2**63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    for distance in (1, 3):
        pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
        want = components(prints, pairs)
        got = {r.node: r.component for r in connected_components(close_fingerprints(df, distance)).collect()}
        assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(500).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in range(1, 500)}


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    # Made-up rows: copies, a copy with one more word, texts without words, a row without an id.
    rows = [(5, base), (2, base), (9, base + " more"), (7, None), (4, ""), (3, "something else entirely"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {5: 2, 2: 2, 9: 2, 7: 4, 4: 4, 3: 3, None: 2}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "3", "4", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
