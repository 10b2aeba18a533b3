"""Redirects followed to their last page."""

from tests.conftest import pages_df

from cinedex.operators.redirects import resolve_redirects


def test_chains_loops_and_missing_titles(spark):
    film = "{{Infobox film\n| director = Ada Hale\n}}"
    chain = [(100 + i, f"Step {i}", f"#REDIRECT [[Step {i + 1}]]") for i in range(20)]
    rows = chain + [
        (120, "Step 20", film),
        (1, "Old", " #redirect [[ Twin #Plot|x]]"),
        (2, "Twin", film),
        (3, "Twin", "no film"),
        (4, "Lost", "#redirect [[Nowhere]]"),
        (5, "To lost", "#redirect [[Lost]]"),
        (6, "Self", "#redirect [[Self]]"),
        (7, "Ring a", "#redirect [[Ring b]]"),
        (8, "Ring b", "#redirect [[Ring a]]"),
        (9, "To ring", "#redirect [[Ring a]]"),
        (10, "Empty", None),
    ]
    got = {r[0]: tuple(r)[1:] for r in resolve_redirects(pages_df(spark, rows)).collect()}
    expected = {100 + i: ("resolved", 120, 20 - i, True) for i in range(20)}
    expected |= {1: ("resolved", 3, 1, False)}
    expected |= {i: ("missing", None, None, None) for i in (4, 5)}
    expected |= {i: ("loop", None, None, None) for i in (6, 7, 8, 9)}
    assert got == expected


def test_no_pages(spark):
    assert resolve_redirects(pages_df(spark, [])).count() == 0
