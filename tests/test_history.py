"""Credit changes between revisions, checked against a brute-force walk of each page's history."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cinedex.functions.wikitext import is_film
from cinedex.operators import history as H
from cinedex.operators.extract import film_credits, with_crew
from cinedex.operators.lookup import late_answers


def film(director=(), writer=()):
    lines = [f"| director = {d}" for d in director] + [f"| writer = {w}" for w in writer]
    return "{{Infobox film\n" + "\n".join(lines) + "\n}}\n'''Lead'''"


T = dt.datetime(2024, 1, 1, 9, 0)
REVISIONS = [
    # rev_id, page_id, rev_ts, text
    (10, 1, T, film(["Ada Hale"])),
    (11, 1, T + dt.timedelta(hours=1), film(["Ada Hale", "Ben Ito"], ["Cleo Jung"])),
    (11, 1, T + dt.timedelta(hours=1), film(["Ada Hale", "Ben Ito"], ["Cleo Jung"])),  # a repeated row
    (12, 1, T + dt.timedelta(days=2), "Not a film any more."),
    (13, 1, T + dt.timedelta(days=2, hours=1), film(["Ben Ito"])),
    (14, 1, T + dt.timedelta(days=5), film(["Ben Ito"], ["Ada Hale"])),
    (15, 1, T + dt.timedelta(days=5), film(["Ben Ito"])),  # same time as 14: ordered by rev_id
    (20, 2, T + dt.timedelta(days=1), film(["Dan Katz"])),
    (21, 2, T + dt.timedelta(days=9), film(["Dan Katz", "Dan Katz"])),  # a repeated name changes nothing
]
CREWS = {
    10: {"director": {"Ada Hale"}},
    11: {"director": {"Ada Hale", "Ben Ito"}, "writer": {"Cleo Jung"}},
    12: None,
    13: {"director": {"Ben Ito"}},
    14: {"director": {"Ben Ito"}, "writer": {"Ada Hale"}},
    15: {"director": {"Ben Ito"}},
    20: {"director": {"Dan Katz"}},
    21: {"director": {"Dan Katz"}},
}


def brute_force():
    by_page = {}
    for rev_id, page_id, ts, _ in sorted(set((r[0], r[1], r[2], r[3]) for r in REVISIONS), key=lambda r: (r[2], r[0])):
        by_page.setdefault(page_id, []).append(rev_id)
    out = set()
    for page_id, revs in by_page.items():
        for prev, rev in zip(revs, revs[1:]):
            old, new = CREWS[prev], CREWS[rev]
            if old is None or new is None:
                continue
            for role in set(old) | set(new):
                for person in new.get(role, set()) - old.get(role, set()):
                    out.add((page_id, rev, role, person, "added"))
                for person in old.get(role, set()) - new.get(role, set()):
                    out.add((page_id, rev, role, person, "removed"))
    return out


def test_credit_changes_match_brute_force(spark):
    revisions = spark.createDataFrame(REVISIONS, "rev_id long, page_id long, rev_ts timestamp, text string")
    got = [tuple(r) for r in H.credit_changes(revisions).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force()
    assert (1, 13, "director", "Ada Hale", "removed") not in set(got)  # its predecessor is not a film


def test_periods_equal_a_walk_through_time(spark):
    chance = random.Random(6)
    day = dt.datetime(2020, 1, 1)
    rows = []
    for rev in range(1, 140):
        # Page 1 has most revisions; some share a time, some have no text or are no film.
        page, at = (1 if rev % 4 else rev % 3 + 2), day + dt.timedelta(hours=chance.randrange(90))
        names = chance.sample(["Ada Hale", "Ben Ito", "Cleo Moor"], chance.randrange(4))
        film = "{{Infobox film\n| director = " + "<br>".join(f"[[{n}]]" for n in names) + "\n| music = [[Ada Hale]]\n}}\n"
        rows.append((page, rev, at, chance.choice([film, film, film, film, None, "no film"])))
    revs = spark.createDataFrame(rows + rows[:20], "page_id long, rev_id long, rev_ts timestamp, text string")
    periods = H.credit_periods(revs).collect()
    assert all(p.valid_to is None or p.valid_from < p.valid_to for p in periods)
    credits = {}
    for r in film_credits(with_crew(revs.where(is_film(F.col("text")))).select(F.col("rev_id").alias("page_id"), "crew")).collect():
        credits.setdefault(r.page_id, set()).add((r.role, r.person))
    for hour in range(-1, 92):
        now = day + dt.timedelta(hours=hour)
        expected = set()
        for page in {r[0] for r in rows}:
            past = [(at, rev) for p, rev, at, _ in rows if p == page and at <= now]
            expected |= {(page, *c) for c in credits.get(max(past)[1], ())} if past else set()
        stood = [(p.page_id, p.role, p.person) for p in periods if p.valid_from <= now and (p.valid_to is None or now < p.valid_to)]
        assert len(stood) == len(set(stood)) and set(stood) == expected
    # A period ends only where the credit does.
    assert not {(p.page_id, p.role, p.person, p.valid_to) for p in periods} & {(p.page_id, p.role, p.person, p.valid_from) for p in periods}
    now = day + dt.timedelta(hours=40)
    stood = {(p.page_id, p.role, p.person) for p in periods if p.valid_from <= now and (p.valid_to is None or now < p.valid_to)}
    assert {tuple(r) for r in H.credits_as_of(H.credit_periods(revs), now).collect()} == stood


def random_titles(seed):
    """Revisions of pages that change between film and other texts, and between titles, made up for the test."""
    chance = random.Random(seed)
    day, rows = dt.datetime(2020, 1, 1), []
    for rev in range(1, 120):
        page, at = (1 if rev % 3 == 0 else rev % 5 + 2), day + dt.timedelta(hours=chance.randrange(80))
        text = chance.choice(["{{Infobox film\n}}", "{{Infobox film\n}}", None, "", "no film"])
        rows.append((page, rev, at, chance.choice(["Moor", "MOOR", "Hale", "Éa"]), chance.choice([None, "Ito"]), text))
    return rows


SCHEMA = "page_id long, rev_id long, rev_ts timestamp, title string, contributor string, text string"


def test_vanished_films_equal_a_walk_over_each_page(spark):
    found = 0
    for seed in range(3):
        rows, expected = random_titles(seed), set()
        for page in {r[0] for r in rows}:
            past = sorted((r for r in rows if r[0] == page), key=lambda r: (r[2], r[1]))
            films = [i for i, r in enumerate(past) if "film\n" in (r[5] or "")]
            if films and films[-1] < len(past) - 1:
                film, lost = past[films[-1]], past[films[-1] + 1]
                expected.add((page, film[3], film[1], lost[1], lost[2], lost[4]))
        got = [tuple(r) for r in H.vanished_films(spark.createDataFrame(rows + rows[:30], SCHEMA)).collect()]
        assert len(got) == len(expected) and set(got) == expected
        found += len(got)
    assert found


def test_late_answers_equal_the_directory_at_every_time(spark):
    rows = random_titles(7)
    day = dt.datetime(2020, 1, 1)

    def directory(now):
        keys = {}
        for page in {r[0] for r in rows}:
            past = [r for r in rows if r[0] == page and r[2] <= now]
            last = max(past, key=lambda r: (r[2], r[1]), default=None)
            if last and "film\n" in (last[5] or ""):
                keys[last[3].lower()] = max(page, keys.get(last[3].lower(), 0))
        return keys

    known = {hour: directory(day + dt.timedelta(hours=hour)) for hour in range(-2, 90)}
    titles = ["moor", "Hale", "ÉA", "nowhere", None]
    lookups = [(i, day + dt.timedelta(hours=i % 91 - 2), titles[i // 91]) for i in range(91 * len(titles))]
    expected = set()
    for i, at, title in lookups:
        key, hour = (title or "nowhere").lower(), i % 91 - 2
        later = [h for h in range(hour + 1, 90) if key in known[h]]
        if key not in known[hour] and later:
            expected.add((i, day + dt.timedelta(hours=later[0]), known[later[0]][key]))
    asked = spark.createDataFrame(lookups, "lookup_id long, asked_at timestamp, title string")
    periods = H.title_periods(spark.createDataFrame(rows + rows[:30], SCHEMA))
    got = [tuple(r) for r in late_answers(asked, periods).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected
