"""Main text of web pages, found by the text and punctuation on each tag path."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements whose text is never part of an article.
CONTROLS = frozenset("head button select menu dialog iframe object".split())
# Elements that mostly hold page furniture.
OTHER_TAGS = frozenset("nav footer aside form".split())
# Words that mark page furniture where a class, an id or a role consists of them and of NEUTRAL words.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices menu nav "
    "navbar navigation breadcrumb breadcrumbs sidebar footer comment comments reply replies related share sharing social "
    "newsletter subscribe login popup modal copyright complementary contentinfo".split()
)
NEUTRAL = frozenset("area bar block bottom box buttons container form inner item items left links list main page post posts right section site top widget wrap wrapper".split())
HEADERS = frozenset("header masthead".split())
ARTICLES = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Blocks of text, which are never the element that holds a whole article.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

SMOOTHING = np.array([1, 4, 6, 4, 1]) / 16
ARTICLE_WEIGHT = 3.0
# What the text of page furniture and of link lists counts, compared with other text.
OTHER_WEIGHT = 0.002


def _marked(attributes: str, names: frozenset[str]) -> bool:
    """Whether a class, an id or a role says ``names``, maybe with neutral words."""
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & names and words <= names | NEUTRAL:
                return True
    return False


@dataclass
class _Page:
    """Text nodes (element, block, text) in page order, and what is known of each element."""

    nodes: list[tuple[int, int, str]]
    parent: list[int]
    path: list[int]
    tag: list[str]
    article: list[bool]
    other: list[bool]


def _parse(text: str) -> _Page:
    page = _Page([], [0], [0], [""], [False], [False])
    paths: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    opened: Counter[str] = Counter()
    block = at = 0

    def close_from(depth: int) -> None:
        opened.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:]

    def close(names: set[str]) -> None:
        if any(opened[name] for name in names):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in names:
                    return close_from(depth)
                if stack[depth][0] not in INLINE and stack[depth][0] != "p":
                    return None
        return None

    for match in TOKEN.finditer(text):
        if match.start() > at and not stack[-1][2]:
            page.nodes.append((stack[-1][1], block, text[at : match.start()]))
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag not in INLINE:
            block += 1
        if match[2]:
            if opened[tag]:
                close_from(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        if tag in VOID:
            if tag == "br" and not stack[-1][2]:
                page.nodes.append((stack[-1][1], block, " "))
            continue
        if tag not in INLINE:
            close(ENDS.get(tag, {"p"}))
        if match[4].rstrip().endswith("/"):
            continue
        _, above, hidden = stack[-1]
        inside = page.article[above] or tag in ARTICLES
        other = tag in OTHER_TAGS or not inside and tag in HEADERS
        if tag not in ARTICLES and tag != "body":
            other = other or _marked(match[4], OTHER_NAMES if inside else OTHER_NAMES | HEADERS)
        stack.append((tag, len(page.parent), hidden or tag in CONTROLS))
        opened[tag] += 1
        page.parent.append(above)
        names = " ".join(sorted({m[1] or m[2] or m[3] or "" for m in NAMES.finditer(match[4])}))
        page.path.append(paths.setdefault((page.path[above], f"{tag} {names}"), len(paths) + 1))
        page.tag.append(tag)
        page.article.append(inside)
        page.other.append(other)
    if at < len(text) and not stack[-1][2]:
        page.nodes.append((stack[-1][1], block, text[at:]))
    return page


def _summed(values: np.ndarray, parent: list[int]) -> np.ndarray:
    """Values of each element with all elements in it."""
    values = values.tolist()
    for element in range(len(parent) - 1, 0, -1):
        values[parent[element]] += values[element]
    return np.array(values)


def _inherited(own: np.ndarray, parent: list[int]) -> np.ndarray:
    """Whether each element or one around it is marked."""
    own = own.tolist()
    for element in range(1, len(parent)):
        own[element] = own[element] or own[parent[element]]
    return np.array(own)


def main_text(page: str | None) -> str:
    """The main text of an HTML page: its blocks in page order, joined by one space.

    Text is summed per root-to-leaf tag path: characters per text node, fused
    with punctuation per node.  Text of an article element counts more; that of
    menus, forms, comments and other page furniture, known by tag, class, id or
    role, and of lists of links counts less.  The ratios are smoothed in page
    order, and nodes on paths of at least a third of the length-weighted mean
    are content.  The smallest element that holds nine tenths of the content is
    the article.  All text in it counts, short headings too, except for
    furniture and link lists that hold less than half of it, and for sections
    of several nodes without any content.
    """
    found = _parse(page or "")
    parent, tags, size = found.parent, np.array(found.tag), len(found.parent)
    nodes = [(element, block, html.unescape(text)) for element, block, text in found.nodes]
    filled = [(element, text) for element, _, text in nodes if text.strip()]
    if not filled:
        return ""
    elements = np.array([e for e, _ in filled])
    chars = np.array([len(" ".join(t.split())) for _, t in filled], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for _, t in filled], float)

    linked = _inherited(tags == "a", parent)[elements]
    text_in, links_in, nodes_in = (_summed(np.bincount(elements, w, size), parent) for w in (chars, chars * linked, linked * 1.0))
    link_list = (nodes_in >= 3) & (links_in > 0.6 * text_in) & ~np.isin(tags, [*INLINE, "", "html", "body"])
    other = np.array(found.other) | link_list

    _, on = np.unique(np.array(found.path)[elements], return_inverse=True)
    count = np.bincount(on)
    fused = np.bincount(on, chars) / count * (1 + np.bincount(on, marks) / count)
    weight = np.where(np.array(found.article), ARTICLE_WEIGHT, 1.0) * np.where(_inherited(other, parent), OTHER_WEIGHT, 1.0)
    score = fused[on] * weight[elements]
    smooth = np.convolve(np.pad(score, 2, "edge"), SMOOTHING, "valid")
    ratio = np.bincount(on, smooth) / count
    content = ratio[on] >= np.average(smooth, weights=chars) / 3
    held = _summed(np.bincount(elements[content], chars[content] * score[content], size), parent)

    holds = ~np.isin(tags, [*INLINE, *PARAGRAPHS])
    body, least = 0, 0.9 * held[0]
    for element in range(1, size):
        if parent[element] == body and held[element] >= least and holds[element] and not found.article[body]:
            body = element
    bare = np.isin(tags, ["div", "section"]) & (held == 0) & (_summed(np.bincount(elements, minlength=size), parent) >= 3)
    dropped = (other & (held < 0.5 * held[body])) | bare
    inside = [False] * size
    for element in range(size):
        inside[element] = element == body or element > 0 and inside[parent[element]] and not dropped[element]
    blocks: dict[int, list[str]] = {}
    for element, block, text in nodes:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    return " ".join(t for t in (" ".join("".join(b).split()) for b in blocks.values()) if t)


def page_text(page: Column | str) -> Column:
    """``main_text`` of a column of HTML pages; a NULL page gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
