"""Language, quality and language-model scores on small corpora made up for the test."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinedex.llm import jobs
from cinedex.llm.language import fit_languages
from cinedex.llm.lm_scoring import stupid_backoff
from cinedex.llm.quality import BITS, fit_quality, kneser_ney, trigram_counts, trusted_sample

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "der"]}


def prose(lang, n, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n)) + "."


def corpus(n, seed):
    draw = random.Random(seed)
    return [(i, prose(lang, draw.randint(3, 60), draw), lang) for i, lang in enumerate(["aa", "bb"] * n)]


def test_language(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame(corpus(60, 1) + [(0, None, "aa"), (0, "x", None)], schema))
    rows = corpus(60, 2) + [(900, None, None), (901, "12 !", None)]
    got = spark.createDataFrame(rows, schema).select("lang", model.predict("text").alias("p")).collect()
    assert all(r.p.lang == (r.lang or "und") and 0 <= r.p.score <= 1 for r in got)
    empty = fit_languages(spark.createDataFrame([], schema))
    assert spark.range(1).select(empty.predict(F.lit("word"))).first()[0].lang == "und"


def test_language_model_depends_on_texts_alone(spark):
    docs = spark.createDataFrame(corpus(60, 1), "doc_id long, text string, lang string")
    models = [fit_languages(d, per_language=20) for d in (docs.repartition(7), docs.union(docs).coalesce(1).orderBy("text"))]
    assert models[0].languages == models[1].languages
    assert all(np.array_equal(getattr(models[0], part), getattr(models[1], part)) for part in ("weights", "centres", "reach"))


def test_kneser_ney_sums_to_one(spark):
    docs = spark.createDataFrame([(t, "aa") for _, t, _ in corpus(20, 3)], "text string, lang string")
    rows = kneser_ney(trigram_counts(docs)).toPandas()
    mask = (1 << BITS) - 1
    one, two, three = ({r.gram: r for r in rows[rows["size"] == s].itertuples()} for s in (1, 2, 3))
    unseen = next(iter(one.values())).backoff
    assert math.isclose(sum(r.p for r in one.values()) + unseen, 1)
    for table, shorter in ((two, one), (three, two)):
        for context in {r.context for r in table.values()}:
            seen = [r for r in table.values() if r.context == context]
            ends = {r.gram & mask for r in seen}
            inner = context & mask if table is three else 0
            rest = sum(r.p for g, r in shorter.items() if table is two or g >> BITS == inner if g & mask not in ends)
            left = 1 - sum(r.p for r in seen)
            share = seen[0].backoff
            if table is two:
                assert math.isclose(left, share * (rest + unseen), abs_tol=1e-9)
            else:
                assert left >= share * rest - 1e-9


def test_quality(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_quality(spark.createDataFrame(corpus(100, 4), schema))
    good = corpus(50, 5)
    bad = [(1000 + i, t.upper().replace(" ", "$$$ !!") * 5, lang) for i, t, lang in good]
    odd = [(2000, None, "aa"), (2001, "", None), (2002, good[0][1], None)]
    rows = model.score(spark.createDataFrame(good + bad + odd, schema)).collect()
    accepted = {r.doc_id for r in rows if r.quality.accepted}
    assert len(accepted & set(range(100))) >= 97 and not accepted & set(range(1000, 1100)) and {2000, 2001, 2002} <= accepted
    assert fit_quality(spark.createDataFrame([], schema)).score(spark.createDataFrame(good, schema)).where("quality.accepted").count() == 100


def test_trusted_sample_is_bounded_and_whole(spark):
    rows = corpus(30, 6)
    odd = [(0, rows[0][1], "aa"), (None, "no id", "aa"), (500, None, "aa"), (501, "", "bb"), (502, "no language", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i, "clash") for i in [*range(40), 0, None, 500, 501, 502, 999]], "doc_id long, lang string")

    def drawn(most):
        return sorted((r.lang, r.place, r.text) for r in trusted_sample(docs, trusted, most, "doc_id", "text", "lang").collect())

    want = sorted([(lang, t) for _, t, lang in rows[:40]] + [("*", "no language")])
    assert sorted((lang, t) for lang, _, t in drawn(100)) == want
    assert [(lang, place) for lang, place, _ in drawn(3)] == [("*", 1), *[(x, i) for x in ("aa", "bb") for i in (1, 2, 3)]]
    assert set(drawn(3)) <= set(drawn(100))


def brute_force(rows, order):
    """Scores by the definition, with a dictionary of n-grams per document."""
    texts = [(t or "").split() for _, t in rows]
    own = [Counter(tuple(w[i : i + k]) for k in range(1, order + 1) for i in range(len(w) - k + 1)) for w in texts]
    total, size, out = sum(own, Counter()), sum(map(len, texts)), []
    for (doc, _), w, mine in zip(rows, texts, own):
        score, left = 0.0, lambda g: total[g] - mine[g]
        for j in range(len(w)):
            k = min(order, j + 1)
            while k > 1 and not left(tuple(w[j - k + 1 : j + 1])):
                k, score = k - 1, score + math.log(0.4)
            gram = tuple(w[j - k + 1 : j + 1])
            score += math.log(left(gram) / max(left(gram), left(gram[:-1]))) if k > 1 else math.log(max(left(gram), 1) / (size - len(w)))
        out.append((doc, len(w), round(score, 6)))
    return sorted(out)


def test_stupid_backoff(spark):
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.choice(list("abcdefgh"), n))) for i, n in enumerate(draw.integers(0, 10, 40).tolist())]
    rows += [(40, None), (41, "zz a b"), (41, "zz a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    for order in (2, 3):
        got = stupid_backoff(docs, order=order, blocks=5).collect()
        assert sorted((r.doc_id, r.n_words, round(r.log_score, 6)) for r in got) == brute_force(rows, order)
    assert stupid_backoff(docs.limit(0)).count() == 0


def test_registered_scores_use_two_words_of_context(spark, tmp_path):
    # Made-up texts: "c" follows "b" everywhere, but never "x b".
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x b d"), (4, "x b c"), (5, "x b d")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.log_score for r in jobs.language_model_scores(spark, str(tmp_path)).collect()}
    pairs = {r.doc_id: r.log_score for r in stupid_backoff(docs, order=2).collect()}
    assert got[4] < pairs[4] and got[1] > pairs[1]
