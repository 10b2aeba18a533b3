"""Extraction: film test, infobox credits, cast mentions and cast sections."""

import pytest
from pyspark.sql import functions as F

from cinedex.functions import wikitext as W
from cinedex.operators import extract as X
from tests.conftest import pages_df

CREDIT_CASES = [
    ("link", "director", "| director = [[Ada Hale]]", ["Ada Hale"]),
    ("non-ASCII", "music", "| music = Zoë Ľudová ", ["Zoë Ľudová"]),
    ("key prefix", "writer", "| Writers = Ben Ito", ["Ben Ito"]),
    ("missing role", "story", "| director = Ada Hale", []),
    ("after empty line", "editing", "| name = X\n\n| editing = Ben Ito", ["Ben Ito"]),
    ("after lead", "editing", "'''X'''\n| editing = Ben Ito", []),
    ("unclosed link", "music", "| director = [[Ada\n| music = Ben Ito", ["Ben Ito"]),
    ("role after a pipe", "writer", "| based_on = {{based on|Book|writer = Eve Lund}}", []),
    ("piped link", "director", "| director = [[Ada Hale (director)|Ada Hale]]", ["Ada Hale"]),
    ("two links", "writer", "| writer = [[Ada Hale]], [[Ben Ito]]", ["Ada Hale", "Ben Ito"]),
    ("break", "producer", "| producer = Ben Ito<br />Cleo Jung", ["Ben Ito", "Cleo Jung"]),
    ("ref", "editing", '| editing = Dan Katz<ref name="a"/>', ["Dan Katz"]),
    ("blank", "story", "| story = <!-- none -->", []),
    ("no spaces", "music", "|music=Eve Lund", ["Eve Lund"]),
    ("bullets", "producer", "| producer = {{Plainlist|\n* [[Ben Ito]]\n* Cleo Jung\n}}", ["Ben Ito", "Cleo Jung"]),
    ("closing line", "producer", "| producer = {{plain list|\n* Ben Ito\n* Cleo Jung}}", ["Ben Ito", "Cleo Jung"]),
    ("crlf", "director", "| director = Ada Hale\r\n| producer = Ben Ito", ["Ada Hale"]),
]


@pytest.fixture(scope="module")
def credit_films(spark):
    rows = [(i, "T", "{{Infobox film\n" + body + "\n}}\n'''Lead'''") for i, (_, _, body, _) in enumerate(CREDIT_CASES)]
    return {r.page_id: r for r in X.extract_films(pages_df(spark, rows)).collect()}


@pytest.mark.parametrize("i", range(len(CREDIT_CASES)), ids=[c[0] for c in CREDIT_CASES])
def test_credit_case(credit_films, i):
    _, role, _, want = CREDIT_CASES[i]
    assert credit_films[i].crew[role] == want


def test_every_role_present_even_empty(credit_films):
    from cinedex.functions.patterns import ROLES

    assert set(credit_films[0].crew.keys()) == set(ROLES)


def test_film_test(spark):
    texts = [
        "{{Infobox film\n}}",
        "{{infoboxfilm}}",
        "{{Infobox film festival}}",
        "{{Infobox  Film}}",
        "{{Infobox person}}",
        "{{ Infobox film}}",
        "",
        None,
    ]
    rows = [(i, "T", t) for i, t in enumerate(texts)]
    flags = {r.page_id: r.is_film for r in X.film_pages(pages_df(spark, rows)).collect()}
    assert flags == {0: True, 1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


CAST_TEXT = "{{Infobox film\n}}\n'''L'''\n== Cast ==\n" + "\n".join(
    [
        "* [[Ada Hale]] as Mara Quinn, a pilot",
        "* Ben Ito as Rook",
        "* Cleo Ann Jung as Old Tom Reed",
        "* Dan Katz as himself",
        "* Eve Lund as One Two Three Four Five Six",
    ]
) + "\n\n* Finn Ito as After Blank"


def test_cast_section(spark):
    rows = X.cast_section(pages_df(spark, [(1, "T", CAST_TEXT)])).orderBy("pos").collect()
    assert [(r.actor, r.character) for r in rows] == [
        ("Ada Hale", "Mara Quinn"),
        ("Ben Ito", "Rook"),
        ("Cleo Ann Jung", "Old"),
        ("Eve Lund", "One"),
    ]


def test_cast_section_long_character_cut_to_two_words(spark):
    text = "{{Infobox film\n}}\n==cast==\n* Eve Lund as One Two Three Four Five Six, x\n"
    rows = X.cast_section(pages_df(spark, [(1, "T", text)])).collect()
    assert [(r.actor, r.character) for r in rows] == [("Eve Lund", "One Two")]


def test_cast_section_keeps_lines_with_other_separators(spark):
    text = "{{Infobox film\n}}\n==cast==\n* Eve\u2028Lund as Rook\n* Ben Ito as Tom\x85Reed, x\n"
    rows = X.cast_section(pages_df(spark, [(1, "T", text)])).orderBy("pos").collect()
    assert [(r.actor, r.character) for r in rows] == [("Eve\u2028Lund", "Rook"), ("Ben Ito", "Tom\x85Reed")]


def test_cast_mentions_whole_page(spark):
    films = X.extract_films(pages_df(spark, [(1, "T", CAST_TEXT)]))
    rows = X.cast_rows(films).orderBy("pos").collect()
    assert (rows[0].actor, rows[0].character) == ("Ada Hale", "Mara Quinn")
    # Accented letters split names; one-word characters are missed.
    assert all(" " in r.character for r in rows)


def test_cast_preview_keeps_first_eleven(spark):
    text = "{{Infobox film\n}}\n" + " ".join(f"Ada Hale{chr(65 + i)} as Tom Reed{chr(65 + i)}," for i in range(14))
    films = X.extract_films(pages_df(spark, [(1, "T", text)]))
    assert X.cast_preview(films).count() == 11
    assert X.cast_rows(films).count() == 14


def test_infobox_block_and_audit(spark):
    closed = "{{Infobox film\n| director = A B\n\n| music = C D\n}}\n'''X''' is."
    open_ = "{{Infobox film\n| director = A B\n}}"
    pages = pages_df(spark, [(1, "T", closed), (2, "T", open_)])
    blocks = {r.page_id: r.block for r in X.infobox_blocks(pages).collect()}
    assert blocks[1] == "\n| director = A B\n\n| music = C D\n}}"
    audit = {r.page_id: r for r in X.extraction_audit(pages).collect()}
    assert audit[1].block_closed and not audit[2].block_closed
    assert audit[1].n_credits == 2 and audit[1].exact_opener


def test_wikilinks_labels_in_order(spark):
    text = "[[A]] x [[B (film)|B]] [[Category:C]] [[unclosed"
    rows = X.wikilinks(pages_df(spark, [(1, "T", text)])).orderBy("pos").collect()
    assert [r.name for r in rows] == ["A", "B", "Category:C"]


def test_digest(spark):
    text = "{{Infobox film\n| name = Salt\n| director = [[Ada Hale]]\n\n| music = x"
    row = X.infobox_digests(pages_df(spark, [(1, "T", text)])).first()
    assert row.digest == "production info | name = salt |director = ada hale "


def test_pack_and_unpack(spark):
    rows = [(1, "Salt, \"Stone\" (1999 film)", "{{Infobox film\n| director = Ada Hale\n| producer = Ben Ito<br>Cleo Jung\n}}\n'''S'''\nAda Hale as Mara Quinn and Dan Katz as Tom Reed")]
    packed = X.pack_record(X.extract_films(pages_df(spark, rows))).first()
    assert packed.text == (
        "[director=Ada Hale|producer=Ben Ito, Cleo Jung, |screenplay=|writer=|story=|music="
        "|cinematography=|editing=|, |movie cast|Ada Hale as Mara QuinnDan Katz as Tom Reed]"
    )
    parsed = spark.createDataFrame(
        [("1", "T", packed.text), ("id", "title", "text"), ("2", "U", "[, |movie cast|]"), ("3", "V", "[null, |movie cast|]"),
         ("4", "W", "[director=Ada Hale (director)|Ada Hale|producer=Ben Ito|screenplay=|writer=|, |movie cast|]")],
        "id string, title string, text string",
    )
    got = {r.doc_id: r for r in X.unpack_record(parsed).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].director == "Ada Hale" and got[1].producer == "Ben Ito, Cleo Jung,"
    assert got[1].screenplay is None
    assert got[1].movie_cast == "Ada Hale as Mara QuinnDan Katz as Tom Reed"
    assert all(getattr(got[i], c) is None for i in (2, 3) for c in ("director", "producer", "screenplay", "movie_cast"))
    assert got[4].director == "Ada Hale (director)|Ada Hale" and got[4].producer == "Ben Ito"


def test_extraction_plan_has_no_python_and_no_shuffle(spark):
    films = X.extract_films(pages_df(spark, [(1, "T", "{{Infobox film\n}}")]))
    plan = films._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cast_section_of_many_lines(spark):
    text = "{{Infobox film\n}}\n==cast==\n" + "* Ada Hale as Mara Quinn\n" * 100_000
    assert X.cast_section(pages_df(spark, [(1, "T", text)])).count() == 100_000


def test_clean_text_keeps_plain_words_only(spark):
    texts = [("Ámos [[Hale]]", " mos hale "), ("A\r\n\tb  (C)=*|9", "a b (c)=*|9"), ("?!", " "), ("", ""), (None, None)]
    df = spark.createDataFrame(texts, "raw string, clean string")
    cleaned = df.select(W.clean_text(F.col("raw")), "clean", W.clean_text(F.col("clean")))
    assert all(r[0] == r[1] == r[2] for r in cleaned.collect())
