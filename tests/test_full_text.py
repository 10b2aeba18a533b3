"""Full-text search against scores computed film by film."""

import math
import random
import re
from collections import Counter

from tests.conftest import pages_df

from cinedex.operators.full_text import load_word_index, save_word_index, search_words


def brute_force(films, request):
    words = {p: Counter(re.findall(r"[^\W_]+", f"{t}\n{x or ''}".lower())) for p, t, x in films}
    mean = sum(map(Counter.total, words.values())) / len(words)
    scores = {}
    for word in set(re.findall(r"[^\W_]+", (request or "").lower())):
        n = sum(word in found for found in words.values())
        for page, found in words.items():
            if f := found[word]:
                share = f / (f + 1.2 * (0.25 + 0.75 * found.total() / mean))
                scores[page] = scores.get(page, 0) + math.log(1 + (len(films) - n + 0.5) / (n + 0.5)) * share
    return sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:50]


def test_equal_brute_force(spark, tmp_path):
    chance = random.Random(5)
    # A few words are in nearly every text, most are rare; texts made up for the test.
    vocabulary = ["the", "of", "Film"] * 60 + ["Harbor", "Été", "1999", "storm"] * 8 + [f"w{i}" for i in range(60)]
    films = [(i, chance.choice(["The Storm", "Éa-Moor", "Of 1999"]), " ".join(chance.choices(vocabulary, k=chance.randint(3, 60)))) for i in range(300)]
    films += [(i + 300, t, x) for i, t, x in films[:60]]
    requests = ["the", "The storm of W7", "w7 OF storm the", "été; harbor", "the of film", "nowhere", "nowhere the w3", "", "!?", None, "1999 1999"]
    asked = spark.createDataFrame(list(enumerate(requests)), "lookup_id long, title string")
    save_word_index(pages_df(spark, films[:5]), str(tmp_path))
    save_word_index(pages_df(spark, films), str(tmp_path))
    got = {}
    for r in search_words(load_word_index(spark, str(tmp_path)), asked).orderBy("lookup_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.lookup_id, [])) + 1 and r.title == films[r.doc_id][1]
        got[r.lookup_id].append((r.doc_id, r.score))
    for number, request in enumerate(requests):
        expected = brute_force(films, request)
        found = got.get(number, [])
        assert [d for d, _ in found] == [d for d, _ in expected]
        assert all(math.isclose(a[1], b[1]) for a, b in zip(found, expected))


def test_no_films(spark, tmp_path):
    asked = spark.createDataFrame([(1, "word")], "lookup_id long, title string")
    assert search_words(save_word_index(pages_df(spark, []), str(tmp_path)), asked).count() == 0
