"""Main text of small pages made up for the test."""

import time

import pytest

from cinedex.llm import html_text
from cinedex.llm.html_text import main_text, page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>, x. y";</script></head>
<body><header>My site</header><nav><ul><li><a href="/">Home, all.</a></li></ul></nav><!-- ad -->
<div class="ad">Buy this now, it is a very good thing. Really.</div>
<article><h1>A &amp; B</h1><p><b>First  line,<br>second
 line.<p>More text, &quot;quoted&quot;, with some words.</p><aside>See also</aside><ul><li>one</li><li>two</li></ul>
<div class="comments"><p>Great text, thanks. I agree, fully.</p></div></article>
<form>Your mail <button>Go</button></form><footer>&copy; me</footer></body></html>"""
TEXT = 'A & B First line, second line. More text, "quoted", with some words. one two'


def test_article_without_page_furniture():
    assert main_text(PAGE) == TEXT
    assert main_text(PAGE[: PAGE.index("<aside>")]) == TEXT.removesuffix(" one two")


def test_page_without_article_element():
    long = "A sentence with several words, and a comma. " * 6
    page = f"<body><div><a>Home</a> <a>News</a></div><div class=text><h2>Title</h2><p>{long}<p>{long}</div><div>Imprint</div>"
    assert main_text(page) == f"Title {long}{long}".strip()


def test_odd_pages(spark):
    deep = "<div>" * 30_000 + "text."
    rows = [(None,), ("",), ("<p>",), ("no markup < here.",), ("<a href='x>y'>link</a>",), (deep,)]
    df = spark.createDataFrame(rows, "html string")
    assert [r[0] for r in df.select(page_text("html")).collect()] == ["", "", "", "no markup < here.", "link", "text."]


LONG = "A sentence with several words, and a comma. " * 6
STORY = f"<h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>Short.</p>"
STORY_TEXT = f"Title {LONG}{LONG}Short."


@pytest.mark.parametrize("page", [
    f'<body><nav><a>Home</a></nav><div class="content has-sidebar">{STORY}</div></body>',
    f'<div class="post comments-open">{STORY}</div><div class="comments-list"><p>Well said, thanks.</p></div>',
    f'<div id="share-prices-today">{STORY}</div><footer>Imprint, terms.</footer>',
    f"<form>{STORY}<button>Send</button></form>",
    f"<div><ul><li><a>One story</a></li><li><a>Two stories</a></li><li><a>Three</a></li></ul>{STORY}</div>",
    "<article>" + STORY + '<div class="talk">' + "<div><b>Al</b><p>Nice one</p></div>" * 3 + "</div></article>",
])
def test_names_alone_decide_nothing(page):
    assert main_text(page) == STORY_TEXT


def test_ratios_decide(monkeypatch):
    page = "<article>" + STORY + '<div class="talk">' + "<div><b>Al</b><p>Nice one</p></div>" * 3 + "</div></article>"
    monkeypatch.setattr(html_text, "SMOOTHING", html_text.SMOOTHING * 0)
    assert main_text(page) != STORY_TEXT


def test_deeply_nested_page_takes_linear_time():
    start = time.process_time()
    assert main_text("<div></span>" * 80_000 + "text.") == "text."
    assert time.process_time() - start < 10
