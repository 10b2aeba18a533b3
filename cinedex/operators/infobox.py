"""All parameters of film infoboxes, read with their nested templates."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W
from cinedex.operators.extract import filter_film_pages

LINK = re.compile(r"\[\[[^\[\]]*\]\]")
MARK = re.compile(r"\{\{|\}\}|\|")
LEAD = re.compile(r"\n(?='| (?:\n|\Z))")
BLANK = " \t\r\n"


def parameters(text: str) -> list[tuple[str, str]]:
    """(name, value) of each named parameter of the template that a text starts with.

    The pipes of links and of templates inside the infobox belong to values.
    An infobox that is never closed ends before the bold lead sentence or a
    line of one space, else with the text.
    """
    # Links keep their length, so places found here hold for the text.
    plain = LINK.sub(lambda link: link[0].replace("|", " "), text)
    depth, cuts, end = 0, [], None
    for mark in MARK.finditer(plain):
        if mark[0] == "|":
            if depth == 1:
                cuts.append(mark.start())
            continue
        depth += 1 if mark[0] == "{{" else -1
        if not depth:
            end = mark.start()
            break
    if end is None:
        lead = LEAD.search(text)
        end = lead.start() if lead else len(text)
        cuts = [cut for cut in cuts if cut < end]
    pieces = (text[a + 1 : b].partition("=") for a, b in zip(cuts, [*cuts[1:], end]))
    named = ((name.strip(BLANK), value.strip(BLANK)) for name, equals, value in pieces if equals)
    return [(name, value) for name, value in named if name]


def infobox_parameters(pages: DataFrame) -> DataFrame:
    """One row per named parameter of each film's infobox: ``page_id, pos, name, value``.

    Names are lower-cased, values keep their markup, and a repeated name keeps
    all its rows.  Comments and references are removed first.
    """

    @F.pandas_udf("array<struct<name:string,value:string>>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"name": n, "value": v} for n, v in parameters(t)] for t in texts], dtype=object)

    infobox = F.regexp_extract(W.normalize_newlines(F.col("text")), P.FROM_INFOBOX, 1)
    found = filter_film_pages(pages).select("page_id", read(W.strip_noise(infobox)).alias("found"))
    rows = found.select("page_id", F.posexplode("found").alias("pos", "parameter"))
    return rows.select("page_id", "pos", F.lower("parameter.name").alias("name"), "parameter.value")
