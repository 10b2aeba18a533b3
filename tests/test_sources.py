"""Round trips of the file formats: XML dump, parsed CSV, credit report, title directory."""

import os

from pyspark.sql import functions as F

from cinedex.operators import extract as X
from cinedex.sources import credit_report as CR
from cinedex.sources import xml_dump as XD
from tests.conftest import pages_df

DUMP = """<mediawiki>
  <siteinfo><sitename>Example</sitename></siteinfo>
  <page>
    <title>Salt &amp; Stone (1999 film)</title>
    <id>1</id>
    <revision><id>901</id><text xml:space="preserve">{{Infobox film
| director = [[Ada Hale]]
}}
'''Salt &amp;amp; Stone''' is a film.</text></revision>
  </page>
  <page><title>Harbor</title><id>2</id><revision><text>  A place.  </text></revision></page>
  <page><title>Empty</title><id>3</id><revision><text bytes="0"/></revision></page>
  <page><title>No revision</title><id>4</id></page>
  <page><title>Raw & title</title><id>5</id></page>
  <page><title>Cut off</title><id>6</id><revision><text>abc
</mediawiki>
"""


def test_xml_dump_file(spark, tmp_path):
    path = tmp_path / "dump.xml"
    path.write_text(DUMP, encoding="utf-8")
    records = XD.read_dump_records(spark, str(path))
    parsed = XD.parse_page_records(records, ("dump_name", "offset_key"))
    pages = {r.page_id: r for r in XD.dump_pages(parsed, ("dump_name", "offset_key")).collect()}
    assert set(pages) == {1, 2, 3, 4}
    assert pages[1].title == "Salt & Stone (1999 film)"
    assert pages[1].text.endswith("'''Salt &amp; Stone''' is a film.")
    assert pages[2].text == "  A place.  "
    assert pages[3].text == ""
    assert pages[4].text is None
    bad = parsed.where(~F.col("ok")).count()
    assert bad == 2
    films = X.extract_films(XD.latest_page_per_id(XD.dump_pages(parsed, ("dump_name", "offset_key")), ("dump_name", "offset_key")))
    assert [r.page_id for r in films.collect()] == [1]


def test_fragments_and_quarantine(spark):
    fragments = spark.createDataFrame(
        [
            ("d", 1, "<mediawiki>\n  <siteinfo><sitename>Example</sitename></siteinfo>"),
            ("d", 2, "  <page><title>A</title><id>7</id><revision><id>1</id><timestamp>2020-01-02T03:04:05Z</timestamp>"
             "<contributor><ip>1.2.3.4</ip></contributor><minor/><text>x</text></revision>"
             "<revision><id>2</id><parentid>1</parentid><timestamp>2021-01-02T03:04:05Z</timestamp>"
             "<contributor><username>U</username><id>9</id></contributor><text>y</text></revision></page>"),
            ("d", 3, "  <page><title>B</title><id>x8</id></page>"),
            ("d", 4, "  <page><title>C</title><id>9</id><revision><text>cut"),
            ("d", 5, "</mediawiki>"),
        ],
        "dump_name string, seq long, xml string",
    )
    assert sorted(r.seq for r in XD.dump_quarantine(fragments).collect()) == [3, 4]
    revs = XD.dump_revisions(XD.parse_page_records(fragments)).orderBy("rev_id").collect()
    assert [(r.rev_id, r.parent_rev_id, r.contributor, r.contributor_id, r.minor, r.text) for r in revs] == [
        (1, None, "1.2.3.4", None, True, "x"),
        (2, 1, "U", 9, False, "y"),
    ]
    pages = XD.dump_pages(XD.parse_page_records(fragments)).collect()
    assert [(p.seq, p.page_id, p.text) for p in pages] == [(2, 7, "y")]


def test_credit_report_round_trip(spark, tmp_path):
    text = "{{Infobox film\n| director = Ada Hale\n| producer = Ben Ito<br>Cleo Jung\n}}\n'''S'''"
    films = X.extract_films(pages_df(spark, [(1, "Salt & Stone (1999 film)", text), (2, "Uncredited", "{{Infobox film\n}}")]))
    blocks = CR.report_blocks(films)
    got = {r.page_id: r.block for r in blocks.collect()}
    assert got[1] == "MOVIE NAME: Salt & Stone (1999 film)\ndirector = Ada Hale\nproducer = Ben Ito\nproducer = Cleo Jung\n\n"
    assert got[2] == "MOVIE NAME: Uncredited\n\n"
    path = str(tmp_path / "report")
    CR.write_credit_report(blocks, path)
    rows = sorted(tuple(r) for r in CR.read_credit_report(spark, path).collect() if r.role is not None)
    assert rows == [
        ("Salt & Stone (1999 film)", "director", 0, "Ada Hale"),
        ("Salt & Stone (1999 film)", "producer", 0, "Ben Ito"),
        ("Salt & Stone (1999 film)", "producer", 1, "Cleo Jung"),
    ]
    empty = [r for r in CR.read_credit_report(spark, path).collect() if r.role is None]
    assert [(r.title, r.pos, r.person) for r in empty] == [("Uncredited", None, None)]
    text_files = [f for f in os.listdir(path) if f.startswith("part-")]
    written = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(text_files))
    assert written == got[1] + got[2]


def test_title_directory(spark, tmp_path):
    films = spark.createDataFrame(
        [(1, "Harbor"), (2, "HARBOR"), (3, "Harbor (1999 film)")], "page_id long, title string"
    )
    path = str(tmp_path / "dir")
    CR.save_title_directory(CR.title_directory(films), path)
    directory = {r.title_key: r.page_id for r in CR.load_title_directory(spark, path).collect()}
    assert directory == {"harbor": 2, "harbor (1999 film)": 3}


def test_page_after_a_cut_off_page_and_white_space_text(spark, tmp_path):
    # A deliberately broken dump: page 1 stops mid-way.
    path = tmp_path / "broken.xml"
    path.write_text(
        "<mediawiki>\n<page><title>Cut</title><id>1</id><revision><text>abc\n"
        "<page><title>Good</title><id>2</id><revision><text> \n </text></revision></page>\n</mediawiki>\n"
    )
    keys = ("dump_name", "offset_key")
    parsed = XD.parse_page_records(XD.read_dump_records(spark, str(path)), keys)
    assert [(r.page_id, r.text) for r in XD.dump_pages(parsed, keys).collect()] == [(2, " \n ")]
    assert parsed.where(~F.col("ok")).count() == 1


def test_later_dump_name_wins(spark, tmp_path):
    page = "<mediawiki>\n<page><title>{0}</title><id>5</id><revision><id>1</id><text>{0}</text></revision></page>\n</mediawiki>"
    for name in ("wiki-1", "wiki-1-b"):
        (tmp_path / f"{name}.xml").write_text(page.format(name))
    records = XD.read_dump_records(spark, str(tmp_path))
    assert sorted(r.dump_name for r in records.collect()) == ["wiki-1", "wiki-1-b"]
    keys = ("dump_name", "offset_key")
    latest = XD.latest_page_per_id(XD.dump_pages(XD.parse_page_records(records, keys), keys), keys)
    assert [r.title for r in latest.collect()] == ["wiki-1-b"]
