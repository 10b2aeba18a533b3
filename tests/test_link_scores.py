"""Link scores against a dense solution of their equation."""

import random

import numpy as np
from tests.conftest import pages_df

from cinedex.operators.link_scores import link_scores


def solved(links, ids):
    at, n = {p: i for i, p in enumerate(ids)}, len(ids)
    out = {p: [t for s, t in links if s == p] for p in ids}
    a = np.zeros((n, n))
    for page, targets in out.items():
        for target in targets or ids:
            a[at[target], at[page]] = 1 / len(targets or ids)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * a, np.full(n, 0.15 / n))))


def test_equal_the_solution_of_the_equation(spark):
    chance = random.Random(3)
    links = {(s, 1 if chance.random() < 0.3 else chance.randrange(1, 30)) for s in range(1, 25) for _ in range(4)}
    texts = {p: " ".join(f"[[ P{t} #Plot|x]] [[P{t}]]" for s, t in sorted(links) if s == p) for p in range(1, 30)}
    # Page 2 is reached over a redirect; links to no page, to a loop and to the page itself don't count.
    texts[3] += " [[Old two]] [[Nowhere]] [[Ring]] [[]]"
    links = {(s, t) for s, t in links | {(3, 2)} if s != t}
    rows = [(p, f"P{p}", t) for p, t in texts.items()]
    rows += [(90, "Old two", "#REDIRECT [[Older two]]"), (91, "Older two", "#redirect [[P2]]"), (92, "Ring", "#redirect [[Ring]]"), (93, "Deleted", None)]
    got = {r.page_id: r for r in link_scores(pages_df(spark, rows)).collect()}
    expected = solved(links, [*texts, 93])
    assert set(got) == set(expected)
    for page, score in expected.items():
        assert abs(got[page].score / score - 1) < 0.001
        assert got[page].n_linking == sum(t == page for _, t in links)


def test_pages_without_links_and_no_pages(spark):
    assert [r.score for r in link_scores(pages_df(spark, [(1, "A", "x"), (2, "B", None)])).collect()] == [0.5, 0.5]
    assert link_scores(pages_df(spark, [])).count() == 0


def test_a_circle_fed_from_outside_ends(spark):
    rows = [(1, "A", "[[B]]"), (2, "B", "[[A]]"), (3, "C", "[[A]]")]
    got = {r.page_id: r.score for r in link_scores(pages_df(spark, rows)).collect()}
    expected = solved({(1, 2), (2, 1), (3, 1)}, [1, 2, 3])
    assert all(abs(got[p] / expected[p] - 1) < 0.001 for p in expected)
