"""Pattern and fuzzy matching give the same hits as a comparison with every term in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F
from cinedex.operators import index as I
from cinedex.operators import terms as T

TITLES = [
    "a", "ab", "abc", "abd", "ba", "a*b", "a?b", "aab", "night harbor", "nïght harbor",
    "night harbour", "knight harbor", "harbor", "harbor", "x" * 30, "xy" * 12, "night\nharbor", "x" * 46,
    "the night", "the nights", "be", "bé", "zz",
]
WILDCARDS = [
    "*", "**", "a*", "ab*", "*b", "*arb*", "a?b", "a*b", "night*", "n?ght*", "*harbor", "nïght*",
    "abc", "???", "x*x", "*a*b*", "the *", "th?", "b?", "*\n*", "zz*", "q*",
]
# Regexes whose meaning Java and Python share, with literal starts of every kind.
REGEXES = [
    "ab.*", "night h.*", "a[bc]d?", "ab?c", "abc+", "ab{2}", "a{2}b", "x{30}", "the night|be", "(?i)NIGHT.*",
    "a.b", "zz", "harbo[u]?r", "ab*", "the nights?", "kn.*", "x+", "th.*s", "nïght.*", "b[eé]",
]
FUZZY = [
    ("a", 1), ("b", 2), ("ab", 1), ("ba", 0), ("abd", 2), ("night harbour", 1), ("nigth harbor", 2),
    ("knight harbor", 1), ("x" * 29, 2), ("xy" * 11, 2), ("harbr", 1), ("haror", 2), ("be", 1),
    ("bë", 1), ("the nigh", 2), ("zzz", 1), ("qqqq", 2), ("", 0), ("x" * 45, 1), ("x" * 44, 2),
]


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, row[0] = row[0], i
        for j, cb in enumerate(b, 1):
            prev, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, prev + (ca != cb))
    return row[-1]


def wildcard_matches(pattern, term):
    regex = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
    return re.fullmatch(regex, term, re.S) is not None


def expected(requests):
    """Query id -> {doc_id: score}, computed term by term in Python."""
    out = {}
    for qid, kind, value, edits in requests:
        if not value:
            continue
        hits = {}
        for doc_id, title in enumerate(TITLES, 1):
            if kind == "wildcard" and wildcard_matches(value, title):
                hits[doc_id] = 1.0
            elif kind == "regex" and re.fullmatch(value, title) is not None:
                hits[doc_id] = 1.0
            elif kind == "fuzzy" and levenshtein(value, title) <= edits:
                hits[doc_id] = round(1.0 / (1 + levenshtein(value, title)), 6)
        if hits:
            out[qid] = hits
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    docs = spark.createDataFrame(
        [(i, t, None, None, None, None) for i, t in enumerate(TITLES, 1)],
        "doc_id long, title string, director array<string>, producer array<string>, "
        "screenplay array<string>, movie_cast array<string>",
    )
    plain = [(q, "wildcard", w, None) for q, w in enumerate(WILDCARDS, 1)]
    plain += [(100 + q, "fuzzy", v, e) for q, (v, e) in enumerate(FUZZY, 1)]
    plain += [(200 + q, "regex", r, None) for q, r in enumerate(REGEXES, 1)]
    rows = [(q, 0, "title", kind, v, None, None, None, e, "should", None) for q, kind, v, e in plain]
    requests = spark.createDataFrame(
        rows,
        "query_id long, clause_no int, field string, kind string, value string, upper string, "
        "include_lower boolean, include_upper boolean, max_edits int, occur string, boost double",
    )
    return I.build_index(docs), requests, expected(plain)


def test_only_terms_with_the_literal_text_are_tested(spark):
    patterns = {
        ("wildcard", "*harbor*"): ["har", "arb", "rbo", "bor"],
        ("wildcard", "a?"): [],
        ("wildcard", "*ab"): ["ab" + T.END],
        ("regex", ".*harbor"): ["har", "arb", "rbo", "bor", "or" + T.END],
        ("regex", "nigh?t{2}s+ea(x|y)"): [],
        ("regex", "night?s+ea(x)?"): [T.START + "ni", "nig", "igh"],
        ("regex", "tree+tops[ab]"): [T.START + "tr", "tre", "ree", "top", "ops"],
        ("regex", r"abc\\d.*"): [T.START + "ab", "abc"],
    }
    rows = spark.createDataFrame(list(patterns), "kind string, value string")
    found = rows.select("kind", "value", T.required_grams(F.col("kind"), F.col("value")).alias("grams")).collect()
    assert {(r.kind, r.value): r.grams for r in found} == patterns


def test_close_strings_match_brute_force(spark):
    chance = random.Random(3)
    words = sorted({"".join(chance.choice("ab") for _ in range(chance.randrange(9))) for _ in range(160)} | {"", "é🎬a", "e🎬"})
    wanted = [(w, e) for w in words[::2] for e in (0, 1, 2)]
    pairs = T.close_strings(spark.createDataFrame(wanted, "value string, max_edits int"), spark.createDataFrame([(w,) for w in words], "term string"))
    found = {(r.value, r.max_edits, r.term): r.edits for r in pairs.collect()}
    assert found == {(v, e, t): levenshtein(v, t) for v, e in wanted for t in words if levenshtein(v, t) <= e}
