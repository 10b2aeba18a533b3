"""Planted passages are found where they stand; other text is left alone."""

import random

import pytest

from cinedex.llm import passages as module
from cinedex.llm.common import connected_components
from cinedex.llm.passages import repeated_passages

draw = random.Random(4)


def prose(n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def test_planted_passages(spark):
    line, long = prose(60), prose(300).split()
    edited = line.split()
    edited[30] = "edited"
    # Made-up documents: 0-9 share a passage inside longer lines, 10-12 a line, one of them edited.
    passages = [prose(70) for _ in range(5)]
    docs = [(i, f"{prose(80)} {passages[i % 5]} {prose(90)}\n{prose(20)}") for i in range(10)]
    docs += [(10, f"{prose(30)}\n{line}"), (11, f"{line}\n{prose(30)}"), (12, " ".join(edited))]
    docs += [(20 + i, f"{prose(100)}\na short common line of eight words\n{prose(40)}") for i in range(10)]
    docs += [(40, f"{' '.join(long)}\n{' '.join(long)}"), (41, None), (42, ""), (43, "word " * 500), (None, line)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = repeated_passages(df).collect()
    assert {r.doc_id for r in rows} == {*range(13)}
    texts = {i: (t or "").split() for i, t in docs}
    for r in rows:
        if r.doc_id < 10:
            assert " ".join(texts[r.doc_id][r.start_word : r.end_word]) in passages[r.doc_id % 5]
        assert r.keep == (r.doc_id < 5 or r.doc_id == 10)
    assert len({tuple(r.clusters) for r in rows if r.doc_id in (10, 11)}) >= 1
    assert repeated_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 40])
def test_all_similar_lines_are_linked(spark, monkeypatch, block):
    monkeypatch.setattr(module, "CELL_LINES", block)
    words = prose(60).split()
    # Made-up copies of one paragraph, each with another word changed.
    copies = [" ".join(words)] + [" ".join([*words[: i % 60], f"edit{i}", *words[i % 60 + 1 :]]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    units = docs.mapInArrow(lambda b: module._units(b, 20), module.UNITS)
    met = module._colliding_lines(units)
    texts = module._texts(docs, met, module._shared(units.where("bands is null")), 20)
    groups = connected_components(module._similar_lines(met, texts, 0.8)).collect()
    assert len(groups) == len(copies) - 1 and len({r.component for r in groups}) == 1


def test_passages_are_found_to_their_ends(spark):
    # Made-up documents: each passage of 20 to 59 words stands in two of them, amid other words and over a line break.
    docs, expected = [], set()
    for i in range(200):
        n = 20 + i % 40
        passage = prose(n)
        for doc_id, before in ((2 * i, 30), (2 * i + 1, 45)):
            broken = passage.replace(" ", "\n", 1) if doc_id % 4 == 1 else passage
            docs.append((doc_id, f"{prose(before)} a{doc_id} {broken} z{doc_id} {prose(40)}"))
            expected.add((doc_id, before + 1, before + 1 + n, doc_id % 2 == 0))
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.keep) for r in rows} == expected
    clusters = {r.doc_id: set(r.clusters) for r in rows}
    assert all(clusters[2 * i] & clusters[2 * i + 1] for i in range(200))


def test_passages_equal_a_search_of_all_runs(spark):
    # Made-up documents of few different parts, so that runs of words return amid the same and amid other words.
    parts = [prose(draw.randint(3, 45)) for _ in range(40)]
    docs = [(i, " ".join(draw.choices(parts, k=draw.randint(1, 6)) + [prose(draw.randint(0, 30))])) for i in range(150)]
    docs += [(i + 200, text) for i, text in docs[:40]] + [(500, "again " * 60), (501, "again " * 60)] + docs[:3]
    places = {}
    for doc_id, text in set(docs):
        words = text.split()
        for at in range(len(words) - 19):
            places.setdefault(tuple(words[at : at + 20]), []).append((doc_id, at))
    found = {}
    for run in map(sorted, places.values()):
        if run[0][0] < run[-1][0]:
            found |= {place: place == run[0] for place in run}
    expected = []
    for (doc_id, at), first in sorted(found.items()):
        if expected and expected[-1][0] == doc_id and at <= expected[-1][2]:
            expected[-1][2:] = [at + 20, expected[-1][3] and first]
        else:
            expected.append([doc_id, at, at + 20, first])
    # Of a similarity above 1 there are no paragraphs.
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), similarity=1.1).collect()
    lines = {doc_id for doc_id, text in docs if sum(text == other for _, other in set(docs)) > 1}
    assert sorted([r.doc_id, r.start_word, r.end_word, r.keep] for r in rows if r.doc_id not in lines) == [e for e in expected if e[0] not in lines]
    assert {r.doc_id for r in rows} == {e[0] for e in expected} | {i for i in lines if len(dict(docs)[i].split()) >= 20}


def test_runs_amid_the_same_words_are_compared_once(spark):
    # Made-up copies of one text: nothing is left to compare run by run.
    text = prose(400)
    docs = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    units = docs.mapInArrow(lambda b: module._units(b, 20), module.UNITS)
    anchors = module._shared_anchors(units.where("bands is null"))
    assert anchors.count() > 30 and anchors.where("open").count() == 0
