"""Laws the jobs promise, checked on the sample tables."""

import datetime as dt
import os
from cinedex.operators import graph as G
from cinedex.plans import jobs


def _rows(df):
    return sorted(
        (r.page_id, r.title, tuple(sorted((k, tuple(v)) for k, v in r.crew.items())), tuple(map(tuple, r.cast)))
        for r in df.collect()
    )


def test_incremental_merge_does_not_depend_on_cutoff(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    early = jobs.incremental_films_merge(spark, folder, dt.datetime(2005, 1, 1))
    late = jobs.incremental_films_merge(spark, folder, dt.datetime(2020, 1, 1))
    assert _rows(early) == _rows(late)


def test_extraction_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    from cinedex.operators import extract as X
    from cinedex.sources.revisions import latest_revisions

    revs = jobs.revisions(spark, folder)
    one = _rows(X.extract_films(latest_revisions(revs.coalesce(1))))
    many = _rows(X.extract_films(latest_revisions(revs.repartition(13, "rev_id"))))
    assert one == many


def test_components_match_a_brute_force_union_find(spark):
    edges = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "d"), (5, "f")],
        "page_id long, person string",
    )
    got = {r.person: r.component for r in G.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    degrees = {r.person: r.degree for r in G.separation_degrees(edges, "a").collect()}
    assert degrees == {"a": 0, "b": 1, "c": 2}
    assert G.separation_degrees(edges, "nobody").count() == 0


def test_components_of_a_long_chain_and_random_graphs(spark):
    import random

    def union_find(edges):
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        by_film = {}
        for page_id, person in edges:
            by_film.setdefault(page_id, []).append(person)
            find(person)
        for people in by_film.values():
            for other in people[1:]:
                a, b = find(people[0]), find(other)
                parent[max(a, b)] = min(a, b)
        return {p: min(q for q in parent if find(q) == find(p)) for p in parent}

    chain = [(i, f"p{j:03d}") for i in range(60) for j in (i, i + 1)][::-1]
    rng = random.Random(7)
    scattered = [(rng.randrange(40), f"q{rng.randrange(70):02d}") for _ in range(90)]
    for rows in (chain, scattered):
        edges = spark.createDataFrame(rows, "page_id long, person string")
        got = {r.person: r.component for r in G.connected_components(edges).collect()}
        assert got == union_find(rows)
