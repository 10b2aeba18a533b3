"""Which differently written names are one person."""

import pytest
from tests.conftest import pages_df

from cinedex.operators import identity as ID


@pytest.fixture(scope="module")
def found(spark):
    # Made-up credits, one film per line.
    credits = [
        "Ada Hale<br>Ada B. Hale<br>ADA HÁLE",
        "Eve B. Moor<br>Eve C. Moor<br>Eve Moor",
        "[[John Smith (director)|John Smith]]<br>[[John Smith (composer)|John Smith]]",
        "[[Ben Ito|Ito]]<br>[[Cleo Ito|Ito]]",
        "[[Dora Quist (actor)|Dora Quist]]",
        "???<br>--",
        "F. Lund<br>Finn Lund",
    ]
    pages = pages_df(spark, [(i, f"Film {i}", "{{Infobox film\n| director = " + c + "\n}}\n'''Film'''") for i, c in enumerate(credits)])
    people = ID.credited_people(pages)
    names, links = ID.keyed_names(people), ID.credit_links(people)
    pairs = {(r.name_a, r.name_b): r.rule for r in ID.alias_pairs(names, links).collect()}
    canonical = {r.name: r.canonical for r in ID.resolve_people(names, links).collect()}
    return pairs, canonical


def test_pairs_and_their_rules(found):
    assert found[0] == {
        ("ADA HÁLE", "Ada Hale"): "spelling",
        ("ADA HÁLE", "Ada B. Hale"): "initial",
        ("Ada B. Hale", "Ada Hale"): "initial",
        ("Dora Quist", "Dora Quist (actor)"): "link",
        ("F. Lund", "Finn Lund"): "initial",
    }


def test_one_canonical_name_for_each_chain_of_pairs(found):
    pairs, canonical = found
    groups = {name: {name} for name in canonical}
    for a, b in pairs:
        whole = groups[a] | groups[b]
        for name in whole:
            groups[name] = whole
    for a in canonical:
        for b in canonical:
            assert (canonical[a] == canonical[b]) == (b in groups[a]), (a, b)
