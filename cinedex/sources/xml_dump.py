"""MediaWiki XML dumps: page records, a declared schema, and quarantine.

A dump is one large XML file.  Reading it as text split at ``</page>`` gives
one record per page element and lets Spark split the file across tasks;
``from_xml`` then parses each record with a declared schema.  Records that
do not parse, or lack an integer page id, are quarantined instead of lost.
The same parser reads a dump delivered as ordered fragments, one page element
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_END = "</page>"

# Declared schema of one page element; nothing is inferred.
PAGE_SCHEMA = (
    "title string, id string, "
    "revision array<struct<"
    "id:string, parentid:string, timestamp:string, "
    "contributor:struct<username:string, ip:string, id:string>, "
    "minor:string, text:string>>, "
    "_corrupt_record string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def read_dump_records(spark: SparkSession, path: str) -> DataFrame:
    """Page records of XML dump files: ``dump_name``, ``offset_key``, ``xml``.

    The dump name is the value of a ``dump_name=`` folder if the files lie in
    such folders, else the file's name without ``.xml``.

    Each record is one ``<page>`` element with its closing tag restored.  The
    file header before the first page and the closing ``</mediawiki>`` are
    dropped; a page cut off by a broken download keeps no closing tag, so the
    parser quarantines it.  ``offset_key`` increases with the record's place
    in its file.
    """
    raw = spark.read.option("lineSep", PAGE_END).text(path)
    file_name = F.url_decode(F.replace(F.substring_index(F.input_file_name(), "/", -1), F.lit("+"), F.lit("%2B")))
    dump_name = F.col("dump_name").cast("string") if "dump_name" in raw.columns else F.regexp_replace(file_name, r"\.xml$", "")
    records = raw.select(
        dump_name.alias("dump_name"),
        F.monotonically_increasing_id().alias("offset_key"),
        F.col("value").alias("chunk"),
    )
    # Only the last page of a chunk ended at the separator; those before it were cut off.
    parts = F.split("chunk", "(?=<page>)")
    pages = records.select("dump_name", "offset_key", F.size(parts).alias("n"), F.posexplode(parts).alias("pos", "part"))
    whole = (F.col("pos") == F.col("n") - 1) & ~F.col("part").contains("</mediawiki>")
    xml = F.when(whole, F.concat("part", F.lit(PAGE_END))).otherwise(F.regexp_replace("part", r"\s*</mediawiki>\s*$", ""))
    return pages.where(F.col("part").startswith("<page>")).select("dump_name", "offset_key", xml.alias("xml"))


def _parse(xml: Column) -> Column:
    return F.from_xml(xml, PAGE_SCHEMA, {**XML_OPTIONS, "rowTag": "page"})


def _is_page(xml: Column) -> Column:
    return F.ltrim(xml).startswith("<page")


def parse_page_records(records: DataFrame, keys=("dump_name", "seq")) -> DataFrame:
    """Parse page records into ``*keys, page_id, title, revision, ok``.

    ``ok`` is true for a complete, well-formed page element with an integer
    id.  File headers and closing tags give no row.
    """
    pages = records.where(_is_page(F.col("xml"))).select(*keys, "xml", _parse(F.col("xml")).alias("p"))
    page_id = F.col("p.id").try_cast("long")
    ok = F.col("p._corrupt_record").isNull() & page_id.isNotNull() & F.trim(F.col("xml")).endswith(PAGE_END)
    return pages.select(
        *keys,
        page_id.alias("page_id"),
        F.col("p.title").alias("title"),
        F.col("p.revision").alias("revision"),
        ok.alias("ok"),
        F.length("xml").cast("long").alias("n_chars"),
    )


def _revision_text(rev: Column) -> Column:
    """Decoded text of a revision; a self-closing or empty element gives ''."""
    return rev["text"]


def dump_pages(parsed: DataFrame, keys=("dump_name", "seq")) -> DataFrame:
    """One row per good page element: keys, ``page_id``, ``title``, last revision's ``text``."""
    last = F.element_at(F.col("revision"), -1)
    text = F.when(F.size("revision") > 0, _revision_text(last))
    return parsed.where("ok").select(*keys, "page_id", "title", text.alias("text"))


def dump_quarantine(fragments: DataFrame) -> DataFrame:
    """Fragments that are neither header, closing tag nor a good page element."""
    xml = F.ltrim(F.col("xml"))
    is_header = xml.startswith("<mediawiki") & ~xml.contains("<page")
    is_close = F.trim(F.col("xml")) == F.lit("</mediawiki>")
    others = fragments.where(~is_header & ~is_close & ~_is_page(F.col("xml"))).select(
        "dump_name", "seq", F.length("xml").cast("long").alias("n_chars")
    )
    bad_pages = parse_page_records(fragments).where(~F.col("ok")).select("dump_name", "seq", "n_chars")
    return others.unionByName(bad_pages)


def dump_revisions(parsed: DataFrame) -> DataFrame:
    """Every revision of every good page element, typed."""
    revs = parsed.where("ok").select("page_id", "title", F.explode("revision").alias("r"))
    contributor = F.col("r.contributor")
    return revs.select(
        "page_id",
        "title",
        F.col("r.id").try_cast("long").alias("rev_id"),
        F.col("r.parentid").try_cast("long").alias("parent_rev_id"),
        F.try_to_timestamp(F.col("r.timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("rev_ts"),
        F.coalesce(contributor["username"], contributor["ip"]).alias("contributor"),
        contributor["id"].try_cast("long").alias("contributor_id"),
        F.col("r.minor").isNotNull().alias("minor"),
        _revision_text(F.col("r")).alias("text"),
    )


def latest_page_per_id(pages: DataFrame, order_cols=("dump_name", "seq")) -> DataFrame:
    """One row per ``page_id``: the element with the greatest ``order_cols`` wins.

    A max over a struct led by the order columns, computed partially before
    the shuffle.
    """
    best = F.max(F.struct(*order_cols, "title", "text")).alias("b")
    return pages.groupBy("page_id").agg(best).select("page_id", "b.title", "b.text")
