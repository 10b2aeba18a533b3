"""Suggestions for missed title lookups against plain comparisons with every title."""

import os
import random

from cinedex.operators.lookup import longest_prefix_suggestions, lookup_titles, miss_suggestions

LOOKUPS = "lookup_id long, title string"


def test_longest_prefix(spark):
    chance = random.Random(4)
    keys = sorted({"".join(chance.choice("abé ") for _ in range(chance.randrange(1, 7))) for _ in range(300)} | {"harbor lane", "harbor light", "hard rain"})
    asked = ["Harbor Lxxxxxx", None, "", "zebra", " harbor lane", "Hard", "harbor lane", "HARBOR LANE!"]
    asked += ["".join(chance.choice("abÉ ") for _ in range(9)) for _ in range(60)]
    lookups = spark.createDataFrame(list(enumerate(asked)), LOOKUPS)
    directory = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "title_key string, page_id long").repartition(7)
    suggested = lookups.where("lookup_id = 7").select("lookup_id")
    found = longest_prefix_suggestions(lookups, directory, suggested).collect()
    expected = set()
    for number, title in enumerate(asked):
        if title and title.lower() not in keys and number != 7:
            length = {k: len(os.path.commonprefix([k, title.lower()])) for k in keys}
            most = max(length.values())
            expected |= {(number, k, most) for k in keys if most and length[k] == most}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r.title_key for r in found if r.lookup_id == 0} == {"harbor lane", "harbor light"}


def test_lookups_and_close_titles(spark):
    lookups = spark.createDataFrame([(1, "Dawn"), (2, "dwan"), (3, None), (4, "Dusk"), (5, "DWAN"), (6, "night fall")], LOOKUPS)
    directory = spark.createDataFrame([("dawn", 10), ("dusk", 11), ("dew", 12), ("down", 13), ("dean", 14)], "title_key string, page_id long")
    films = spark.createDataFrame([(10, {"director": ["Ada", "Ben"], "music": ["Ada"]}), (11, {"director": []})], "page_id long, crew map<string,array<string>>")
    found = sorted(map(tuple, lookup_titles(lookups, directory, films).collect()), key=str)
    assert found == [
        (1, True, 10, "director", 0, "Ada"),
        (1, True, 10, "director", 1, "Ben"),
        (1, True, 10, "music", 0, "Ada"),
        *[(n, False, None, None, None, None) for n in (2, 3)],
        (4, True, 11, None, None, None),
        *[(n, False, None, None, None, None) for n in (5, 6)],
    ]
    close = sorted(map(tuple, miss_suggestions(lookups, directory).collect()))
    assert close == [(n, *best) for n in (2, 5) for best in ((1, "dean", 1), (2, "dawn", 2), (3, "down", 2))]
