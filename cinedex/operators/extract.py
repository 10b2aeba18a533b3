"""Film extraction: pages in, typed films, credits and cast tables out.

Input pages have ``page_id``, ``title`` and ``text``.  Every function is a
narrow transformation over built-in expressions, so extraction runs inside
the scan stage with no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W

FILM_COLUMNS = ("page_id", "title", "crew", "cast")


def film_pages(pages: DataFrame) -> DataFrame:
    """Flag each page with non-NULL text as a film or not."""
    return pages.where(F.col("text").isNotNull()).select(
        "page_id", W.is_film(F.col("text")).alias("is_film")
    )


def filter_film_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages whose text holds a film-infobox opener."""
    return pages.where(W.is_film(F.col("text")))


def with_crew(df: DataFrame, text: str = "text", name: str = "crew", roles=P.ROLES) -> DataFrame:
    """Add the crew map read from column ``text``.

    The work is staged in projections so that each costly piece runs once
    per page: the cleaned infobox block, then its "| role = value" lines and
    plain lists, then the per-role names.  Catalyst keeps a projection apart
    when its result is used many times, instead of repeating it per role.
    """
    keep = df.columns
    staged = df.select(*keep, W.strip_noise(W.infobox_block(W.normalize_newlines(F.col(text)))).alias("_block"))
    block = F.col("_block")
    staged = staged.select(
        *keep,
        W.inline_values(block).alias("_inline"),
        *[W.plainlist_names(block, role).alias(f"_plain_{role}") for role in roles],
    )
    def inline_of(role: str):
        wanted = F.lit(role)
        return F.transform(F.filter("_inline", lambda p: p["role"] == wanted), lambda p: p["value"])

    entries = []
    for role in roles:
        names = W.names_from_values(inline_of(role), P.BREAK_TAG)
        entries += [F.lit(role), F.concat(names, F.col(f"_plain_{role}"))]
    return staged.select(*keep, F.create_map(*entries).alias(name))


def extract_films(pages: DataFrame, roles=P.ROLES) -> DataFrame:
    """One row per film page: ``page_id, title, crew, cast``.

    ``crew`` maps every role to its ordered names (empty when missing);
    ``cast`` lists the "First Last as First Last" mentions of the whole page.
    """
    films = filter_film_pages(pages).select("page_id", "title", "text")
    return with_crew(films, roles=roles).select(
        "page_id", "title", "crew", W.cast_mentions(F.col("text")).alias("cast")
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows without a NULL in any column."""
    return rows.na.drop()


# Rows are generated with the *_outer generators and empty results dropped
# after: for the plain generators Spark infers a "size(array) > 0" filter and
# pushes it below the projection that computes the array, evaluating the
# whole extraction a second time.


def film_credits(films: DataFrame, roles=P.ROLES) -> DataFrame:
    """Long-form crew: one row per (page_id, role, pos, person)."""
    by_role = films.select("page_id", F.explode_outer("crew").alias("role", "names"))
    rows = by_role.select("page_id", "role", F.posexplode_outer("names").alias("pos", "person"))
    return rows.where(F.col("person").isNotNull() & F.col("role").isin(list(roles)))


def cast_rows(films: DataFrame) -> DataFrame:
    """Long-form cast: one row per (page_id, pos, actor, character)."""
    rows = films.select("page_id", F.posexplode_outer("cast").alias("pos", "m")).where(F.col("m").isNotNull())
    return rows.select("page_id", "pos", F.col("m.actor").alias("actor"), F.col("m.character").alias("character"))


def cast_preview(films: DataFrame, n: int = 11) -> DataFrame:
    """The first ``n`` cast mentions of each film."""
    return cast_rows(films.select("page_id", F.slice("cast", 1, n).alias("cast")))


def infobox_blocks(films_with_text: DataFrame) -> DataFrame:
    """The first film infobox block of each film page (CRLF read as LF)."""
    text = W.normalize_newlines(F.col("text"))
    return filter_film_pages(films_with_text).select("page_id", W.infobox_block(text).alias("block"))


def _role_names(pages: DataFrame, reader) -> DataFrame:
    clean = W.strip_noise(W.infobox_block(W.normalize_newlines(F.col("text"))))
    films = filter_film_pages(pages).select("page_id", clean.alias("b"))
    per_role = films.select(
        "page_id",
        F.explode_outer(F.create_map(*[x for r in P.ROLES for x in (F.lit(r), reader(F.col("b"), r))])).alias(
            "role", "names"
        ),
    )
    rows = per_role.select("page_id", "role", F.posexplode_outer("names").alias("pos", "person"))
    return rows.where(F.col("person").isNotNull())


def inline_credits(pages: DataFrame) -> DataFrame:
    """Names from "| role = value" lines, one row per name."""
    return _role_names(pages, W.inline_names)


def plainlist_credits(pages: DataFrame) -> DataFrame:
    """Names from multi-line plain lists, one row per name."""
    return _role_names(pages, W.plainlist_names)


def wikilinks(pages: DataFrame) -> DataFrame:
    """Every complete wiki link of every page by displayed name, in page order."""
    rows = pages.where(F.col("text").isNotNull()).select(
        "page_id", F.posexplode_outer(W.link_labels(F.col("text"))).alias("pos", "name")
    )
    return rows.where(F.col("name").isNotNull())


def cast_section(pages: DataFrame) -> DataFrame:
    """Actor and character from the bullets under each film's cast heading."""
    rows = filter_film_pages(pages).select(
        "page_id", F.posexplode_outer(W.cast_section(F.col("text"))).alias("pos", "m")
    ).where(F.col("m").isNotNull())
    return rows.select("page_id", "pos", F.col("m.actor").alias("actor"), F.col("m.character").alias("character"))


def infobox_digests(pages: DataFrame) -> DataFrame:
    """The digest variant: one cleaned 'production info' string per film."""
    return filter_film_pages(pages).select("page_id", W.digest(F.col("text")).alias("digest"))


def extraction_audit(pages: DataFrame) -> DataFrame:
    """Per-film health: names found, mentions found, infobox closure, opener form."""
    text = F.col("text")
    films = with_crew(filter_film_pages(pages).select("page_id", "text")).select(
        "page_id",
        "crew",
        F.size(W.cast_mentions(text)).cast("long").alias("n_cast"),
        W.infobox_closed(W.normalize_newlines(text)).alias("block_closed"),
        text.contains("{{Infobox film").alias("exact_opener"),
    )
    n_credits = F.aggregate(F.map_values("crew"), F.lit(0).cast("long"), lambda acc, a: acc + F.size(a))
    return films.select("page_id", n_credits.alias("n_credits"), "n_cast", "block_closed", "exact_opener")


def pack_record(films: DataFrame, roles=P.ROLES) -> DataFrame:
    """Serialise crew and cast into the packed text of the parsed CSV.

    Each role is ``role=``, its names, then ``|``; with two or more names each
    is followed by ``, ``.  The cast is ``|movie cast|`` and every mention as
    ``actor as character`` with no separator.  The record is ``[crew, cast]``.
    """
    crew_parts = []
    for role in roles:
        names = F.col("crew")[role]
        joined = F.when(
            F.size(names) > 1, F.concat(F.array_join(names, ", "), F.lit(", "))
        ).otherwise(F.coalesce(F.get(names, 0), F.lit("")))
        crew_parts.append(F.concat(F.lit(role + "="), joined, F.lit("|")))
    mentions = F.array_join(
        F.transform("cast", lambda m: F.concat(m["actor"], F.lit(" as "), m["character"])), ""
    )
    text = F.concat(F.lit("["), *crew_parts, F.lit(", |movie cast|"), mentions, F.lit("]"))
    return films.select(
        F.col("page_id").cast("string").alias("id"), "title", text.alias("text")
    ).na.drop()


def _between(text, start: str, end: str | None):
    """Text after the first ``start`` up to the next ``end``, or up to the
    record's last ']' when ``end`` is None; trimmed, NULL if absent or empty."""
    found = F.instr(text, start) > 0
    rest = F.substring(text, F.instr(text, start) + len(start), 1 << 30)
    if end is None:
        value = F.when(found & (F.instr(rest, "]") > 0), F.regexp_extract(rest, r"(?s)^(.*)\]", 1))
    else:
        value = F.when(found & (F.instr(rest, end) > 0), F.substring_index(rest, end, 1))
    trimmed = F.trim(value)
    return F.when(trimmed != F.lit(""), trimmed)


def unpack_record(parsed: DataFrame, keep=()) -> DataFrame:
    """Recover title, director, producer, screenplay and cast strings by key.

    Rows whose ``id`` is not a decimal integer, such as repeated header lines,
    are dropped.  A missing key or an empty value gives NULL.
    """
    text = F.col("text")
    doc_id = F.col("id").try_cast("long")
    return parsed.where(F.col("id").rlike(r"^[0-9]+$") & doc_id.isNotNull()).select(
        doc_id.alias("doc_id"),
        "title",
        _between(text, "[director=", "|producer=").alias("director"),
        _between(text, "|producer=", "|screenplay=").alias("producer"),
        _between(text, "|screenplay=", "|writer=").alias("screenplay"),
        _between(text, "|movie cast|", None).alias("movie_cast"),
        *keep,
    )
