"""Films ranked by shared people, one of whom is on every film, against a plain count."""

import random

import pytest

from cinedex.operators.similar import similar_films


@pytest.mark.parametrize("busy", [0, 8, 1000])
def test_equals_a_count_of_all_pairs(spark, busy):
    chance = random.Random(2)
    films = {f: {"everywhere"} | {f"p{chance.randrange(60)}" for _ in range(chance.randrange(4))} for f in range(80)}
    films |= {f: {"often", f"p{f}"} for f in range(80, 95)} | {200: {"nobody else"}}
    rows = [(f, p) for f, people in films.items() for p in people]
    found = similar_films(spark.createDataFrame(rows, "page_id long, person string"), k=4, busy=busy).collect()
    expected = set()
    for film, people in films.items():
        shared = sorted((-len(people & theirs), other) for other, theirs in films.items() if other != film and people & theirs)
        expected |= {(film, rank, other, -n) for rank, (n, other) in enumerate(shared[:4], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_many_films_of_few_people_in_several_blocks(spark):
    chance = random.Random(3)
    films = {f: set(chance.sample(range(25), chance.randrange(1, 12))) for f in range(400)}
    rows = [(f, str(p)) for f, people in films.items() for p in people]
    found = similar_films(spark.createDataFrame(rows, "page_id long, person string"), busy=50, block=150)
    expected = set()
    for film, people in films.items():
        shared = sorted((-len(people & theirs), other) for other, theirs in films.items() if other != film and people & theirs)
        expected |= {(film, rank, other, -n) for rank, (n, other) in enumerate(shared[:10], 1)}
    assert {tuple(r) for r in found.collect()} == expected
