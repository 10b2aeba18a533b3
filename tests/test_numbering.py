"""Numbers of rows within groups, one of which holds most rows."""

import time
from collections import Counter

from cinedex.operators.numbering import numbered, with_neighbours


def test_numbers_follow_the_order_within_each_group(spark):
    groups = ["big"] * 700 + [None] * 40 + ["", "é", "small", "small"]
    rows = [(g, (i * 7919) % 1009, i) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "part string, place int, first long").repartition(9)
    found = numbered(df, "part", "place").collect()
    order = {g: sorted(p for h, p, _ in rows if h == g) for g in set(groups)}
    assert len(found) == len(rows) and Counter(groups) == Counter(r.part for r in found)
    for r in found:
        assert order[r.part][r.number] == r.place and r.n_rows == len(order[r.part])
    assert numbered(df.limit(0), "part", "place").count() == 0


def test_neighbours_of_many_rows_in_one_range(spark):
    known = {n for n in range(60_000) if n % 7 == 3}
    rows = spark.range(60_000).selectExpr("id", "if(id % 7 = 3, id, null) AS value")
    start = time.monotonic()
    found = with_neighbours(rows.coalesce(1), "value", "id").collect()
    # A search of all later rows for each row takes minutes.
    assert time.monotonic() - start < 60
    assert len(found) == 60_000
    for r in found:
        lower, upper = r.id - (r.id - 3) % 7, r.id + (3 - r.id) % 7
        assert (r.lower, r.upper) == (lower if lower in known else None, upper if upper in known else None)
