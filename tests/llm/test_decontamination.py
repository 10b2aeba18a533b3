"""Benchmark items planted in documents are found, and nothing else."""

import random

from cinedex.llm.decontamination import contaminated, item_indexes, without_contaminated, words

draw = random.Random(2)
VOCABULARY = [f"w{i}" for i in range(3000)] + ["the", "of", "and"] * 400


def prose(n):
    return " ".join(draw.choices(VOCABULARY, k=n))


def test_planted_items(spark):
    items = [(i, f"{prose(20)}? {prose(6)}.") for i in range(60)] + [(60, None), (61, " "), (62, "Only one short question")]
    # Made-up documents: every fifth holds an item, doc 1 only an item's question.
    docs = [(i, f"{prose(150)} {items[i][1] if i % 5 == 0 else ''} {prose(150)}") for i in range(60)]
    docs[1] = (1, prose(50) + " " + items[1][1].split("?")[0] + " " + prose(50))
    docs += [(100, None), (101, ""), (102, items[7][1].upper())]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, i) for i in range(0, 60, 5)} | {(102, 7)}
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == want
    assert {r.doc_id for r in without_contaminated(docs, items).collect()} == {*range(60), 100, 101, 102} - {d for d, _ in want}
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_skipping_blocks_loses_no_item(spark):
    texts = [prose(30) for _ in range(100)]
    (index,) = item_indexes(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    for text in texts[:20]:
        terms = sorted({index.terms[w] for w in words(text)})
        scores = [0.0] * len(texts)
        for term in terms:
            for item, share in zip(*index.postings[term]):
                scores[item] += share
        for threshold in (0.05, 0.3):
            assert {i for i, _ in index._above(terms, threshold)} == {i for i, s in enumerate(scores) if s >= threshold}
