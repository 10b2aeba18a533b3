"""Infobox parameters with nested templates, links and unclosed infoboxes."""

from tests.conftest import pages_df

from cinedex.operators.infobox import infobox_parameters

PAGES = [
    (1, "Nested", "Intro {{x|y=1}}\r\n{{Infobox  film | Name = A<ref>|b=1</ref>\r\n| Released = {{Film date|1999|3|df={{yes|no}}}}\n"
        "| starring=[[Ada Hale|Ada]], [[B|c=d]]<!-- | gone = 1 -->\n|lonely|=no name\n| = none\n| budget =\n| name = B = C }} | after = 1 }}"),
    (2, "Open", "{{infobox film\n| a = {{x | b = 1\n| c = 2 }}\n| D = 3\n'''Lead''' | e = 4"),
    (3, "Open to a line of one space", "{{infobox film\n| a = 1\n \n| b = 2"),
    (4, "Open to the end", "{{infobox film\n| a = [[x\n| b = 2"),
    (5, "Empty", "{{Infobox film}}"),
    (6, "No film", "{{Infobox person | name = X}}"),
    (7, "Deleted", None),
]


def test_parameters(spark):
    got = {}
    for r in infobox_parameters(pages_df(spark, PAGES)).orderBy("page_id", "pos").collect():
        assert r.pos == len(got.setdefault(r.page_id, []))
        got[r.page_id].append((r.name, r.value))
    assert got == {
        1: [
            ("name", "A"), ("released", "{{Film date|1999|3|df={{yes|no}}}}"), ("starring", "[[Ada Hale|Ada]], [[B|c=d]]"),
            ("budget", ""), ("name", "B = C"),
        ],
        2: [("a", "{{x | b = 1\n| c = 2 }}"), ("d", "3")],
        3: [("a", "1")],
        4: [("a", "[[x"), ("b", "2")],
    }
