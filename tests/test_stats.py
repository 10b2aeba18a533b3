"""Counts over credits, checked against counts made by hand in Python."""

from itertools import combinations

from cinedex.functions import patterns as P
from cinedex.operators import stats as ST

CREDITS = [
    # page_id, role, pos, person
    (1, "director", 0, "ada hale"),
    (1, "writer", 0, "ada hale"),
    (1, "writer", 1, "ada hale"),  # the same name twice in one role
    (1, "editing", 0, "ada hale"),
    (1, "producer", 0, "ben ito"),
    (2, "director", 0, "ada hale"),
    (2, "writer", 0, "ada hale"),
    (2, "director", 1, "ben ito"),
    (2, "music", 0, None),
    (2, "story", 0, None),
    (3, "music", 0, "Ada Hale"),  # another spelling is another name
    (3, "story", 0, "ada hale"),
    (3, "story", 0, "ada hale"),  # a repeated row
]


def brute_force(rows):
    roles_of = {}
    for page_id, role, _, person in rows:
        if person is not None:
            roles_of.setdefault((page_id, person), set()).add(role)
    counts = {}
    for (page_id, person), roles in roles_of.items():
        ordered = sorted(roles, key=P.ROLES.index)
        for a, b in combinations(ordered, 2):
            counts[(person, a, b)] = counts.get((person, a, b), 0) + 1
    return counts


def test_role_co_credits_match_brute_force(spark):
    credits = spark.createDataFrame(CREDITS, "page_id long, role string, pos int, person string")
    got = {(r.person, r.role_a, r.role_b): r.n_films for r in ST.role_co_credits(credits).collect()}
    assert got == brute_force(CREDITS)
    assert got[("ada hale", "director", "writer")] == 2
    assert ("ben ito", "producer", "director") not in got and ("ben ito", "director", "producer") not in got
