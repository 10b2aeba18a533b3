"""Column expressions that read wikitext.

Each function takes and returns a :class:`pyspark.sql.Column`, built only from
Spark's built-in functions, so the whole extraction runs inside the JVM as a
narrow projection: no Python worker, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinedex.functions import patterns as P


def normalize_newlines(text: Column) -> Column:
    """Read CRLF line ends as LF."""
    return F.regexp_replace(text, "\r\n", "\n")


def is_film(text: Column) -> Column:
    """True iff the text holds a film-infobox opener; NULL text gives NULL."""
    return text.rlike(P.OPENER)


def infobox_block(text: Column) -> Column:
    """The lines of the first film infobox after its opener line."""
    return F.regexp_extract(text, P.BLOCK, 1)


def infobox_closed(text: Column) -> Column:
    """True iff the first infobox ends at a lead line or a one-space line."""
    return F.regexp_extract(text, P.BLOCK, 2) != F.lit("")


def strip_noise(block: Column) -> Column:
    """Remove comments and references from a block."""
    return F.regexp_replace(block, P.NOISE, "")


def link_labels(text: Column) -> Column:
    """Displayed names of every complete wiki link, left to right."""
    return F.regexp_extract_all(text, F.lit(P.LINK), 1)


def _piece_names(piece: Column) -> Column:
    """Names in one piece of a credit: its link labels, else its bare text."""
    labels = F.regexp_extract_all(piece, F.lit(P.LINK), 1)
    bare = F.array(F.regexp_replace(piece, r"^\s*\*", ""))
    return F.when(F.size(labels) > 0, labels).otherwise(bare)


def _pieces(values: Column, breaks: str) -> Column:
    return F.flatten(F.transform(values, lambda v: F.split(v, breaks)))


def names_from_values(values: Column, breaks: str) -> Column:
    """Split credit values at ``breaks``, read names, trim and drop blanks."""
    names = F.flatten(F.transform(_pieces(values, breaks), _piece_names))
    return F.filter(F.transform(names, lambda n: F.trim(n)), lambda n: n != F.lit(""))


def inline_values(clean_block: Column) -> Column:
    """Array of (role, value) for every "| role = value" line of a block.

    Lines whose value opens a plain list are left to :func:`plainlist_names`.
    """
    keys = F.regexp_extract_all(clean_block, F.lit(P.INLINE), 1)
    values = F.regexp_extract_all(clean_block, F.lit(P.INLINE), 2)
    pairs = F.arrays_zip(F.transform(keys, lambda k: F.lower(k)).alias("role"), values.alias("value"))
    return F.filter(pairs, lambda p: ~p["value"].rlike(P.PLAINLIST_MARK))


def inline_names(clean_block: Column, role: str) -> Column:
    """Names written on a role's own infobox lines, in page order."""
    pairs = F.filter(inline_values(clean_block), lambda p: p["role"] == F.lit(role))
    return names_from_values(F.transform(pairs, lambda p: p["value"]), P.BREAK_TAG)


def _plainlist_bodies(clean_block: Column, role: str) -> Column:
    return F.regexp_extract_all(clean_block, F.lit(P.PLAINLIST_TEMPLATE.format(role=role)), 1)


def plainlist_names(clean_block: Column, role: str) -> Column:
    """Names given as a multi-line plain list for a role, in page order."""
    return names_from_values(_plainlist_bodies(clean_block, role), P.BREAK)


def credit_links(clean_block: Column) -> Column:
    """Array of (target, label) for the links with a label that credits were read from."""
    inline = _pieces(F.transform(inline_values(clean_block), lambda p: p["value"]), P.BREAK_TAG)
    listed = F.concat(*[_plainlist_bodies(clean_block, role) for role in P.ROLES])

    def links(piece: Column) -> Column:
        targets = F.regexp_extract_all(piece, F.lit(P.PIPED_LINK), 1)
        labels = F.regexp_extract_all(piece, F.lit(P.PIPED_LINK), 2)
        return F.zip_with(targets, labels, lambda t, l: F.struct(F.trim(t).alias("target"), F.trim(l).alias("label")))

    found = F.flatten(F.transform(F.concat(inline, _pieces(listed, P.BREAK)), links))
    return F.filter(found, lambda l: l["label"] != F.lit(""))


def cast_mentions(text: Column) -> Column:
    """Array of (actor, character) for every "First Last as First Last".

    The page is scanned once for whole mentions; each is then split at its
    first " as ", which is always the separator because a name word starts
    with a capital letter.
    """
    flat = F.regexp_replace(text, P.NON_ALNUM, " ")
    mentions = F.regexp_extract_all(flat, F.lit(P.MENTION), 0)
    return F.transform(
        mentions,
        lambda m: F.struct(
            F.substring_index(m, " as ", 1).alias("actor"),
            F.substring(m, F.length(F.substring_index(m, " as ", 1)) + 5, 1 << 30).alias("character"),
        ),
    )


def _section_character(rest: Column) -> Column:
    """Character part of a cast line, from the text after its first ' as '."""
    before_comma = F.substring_index(rest, ",", 1)
    word = F.regexp_extract(rest, r"^\s*(\S+)", 1)
    raw = (
        F.when(F.instr(rest, ",") > 0, before_comma)
        .when(word.rlike(r"^\p{Lu}"), word)
        .otherwise(F.lit(""))
    )
    words = F.split(F.trim(raw), r"\s+")
    return F.when(F.size(words) > 5, F.concat_ws(" ", F.slice(words, 1, 2))).otherwise(raw)


def cast_section(text: Column) -> Column:
    """Array of (actor, character) read from the bullets of the cast section."""
    body = F.regexp_extract(normalize_newlines(text), P.CAST_SECTION, 1)
    lines = F.filter(F.split(F.substring(body, 2, 1 << 30), "\n"), lambda l: l.startswith("*"))
    parsed = F.transform(
        lines,
        lambda l: F.struct(
            F.trim(
                F.regexp_replace(F.regexp_extract(l, r"(?s)^\*(.*?) as ", 1), r"\[\[|\]\]", "")
            ).alias("actor"),
            F.when(F.instr(l, " as ") > 0, _section_character(F.regexp_extract(l, r"(?s)^.*? as (.*)\z", 1)))
            .otherwise(F.lit(""))
            .alias("character"),
            (F.instr(l, " as ") > 0).alias("has_as"),
        ),
    )
    kept = F.filter(
        parsed, lambda c: c["has_as"] & (c["actor"] != F.lit("")) & (c["character"] != F.lit(""))
    )
    return F.transform(kept, lambda c: F.struct(c["actor"].alias("actor"), c["character"].alias("character")))


def digest_block(text: Column) -> Column:
    """The digest variant's block: opener line through the line before the
    first empty line, one-space line or lead line, joined with spaces."""
    lines = F.split(normalize_newlines(text), "\n")
    start = F.array_position(F.transform(lines, lambda l: l.rlike(P.OPENER)), True)
    tail = F.slice(lines, F.greatest(start, F.lit(1)).cast("int"), 1 << 30)
    stops = F.transform(
        tail,
        lambda l, i: (i > 0) & ((l == F.lit("")) | (l == F.lit(" ")) | l.startswith("'")),
    )
    stop = F.array_position(stops, True)
    kept = F.when(stop > 0, F.slice(tail, 1, (stop - 1).cast("int"))).otherwise(tail)
    return F.when(start > 0, F.array_join(kept, " "))


def clean_text(text: Column) -> Column:
    """Lower-cased text with all but ``a-z0-9|()*=`` reduced to single spaces."""
    return F.regexp_replace(F.lower(text), P.CLEAN, " ")


def digest(text: Column, roles=P.ROLES) -> Column:
    """One cleaned 'production info' string from the infobox fragments."""
    block = digest_block(text)
    parts = [F.array_join(F.regexp_extract_all(block, F.lit(P.DIGEST_NAME), 0), "")]
    for role in roles:
        pattern = P.DIGEST_ROLE_TEMPLATE.format(role=role)
        parts.append(F.array_join(F.regexp_extract_all(block, F.lit(pattern), 0), ""))
    return clean_text(F.concat(F.lit("production info | "), *parts))


def clean_title(title: Column) -> Column:
    """Search title: cut at the first '(', trimmed, lower-cased; '' gives NULL."""
    cut = F.lower(F.trim(F.substring_index(title, "(", 1)))
    return F.when(cut != F.lit(""), cut)
