"""End-to-end jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input Parquet tables
(``wiki_revisions``, ``search_requests``, ``title_lookups``, ``page_log``,
``packed_films``, ``dump_xml``) and returns a DataFrame.  Jobs that persist
tables write them under a new folder of the session's work folder
(:func:`cinedex.session.fresh_dir`) and return what they read back.

Parameters left as None are taken from the data, so a job always has work
that grows with its input: the default person is the most credited one.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import patterns as P
from cinedex.functions import wikitext as W
from cinedex.operators import batch as B
from cinedex.operators import extract as X
from cinedex.operators import full_text as FT
from cinedex.operators import graph as G
from cinedex.operators import history as H
from cinedex.operators import identity as ID
from cinedex.operators import incremental as INC
from cinedex.operators import index as I
from cinedex.operators import infobox as IP
from cinedex.operators import link_scores as LS
from cinedex.operators import lookup as L
from cinedex.operators import redirects as RD
from cinedex.operators import search as S
from cinedex.operators import similar as SF
from cinedex.operators import stats as ST
from cinedex.session import fresh_dir, stored
from cinedex.sources import credit_report as CR
from cinedex.sources import parsed_csv as CSV
from cinedex.sources import revisions as R
from cinedex.sources import xml_dump as XD

# ------------------------------------------------------------------ inputs


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_table(spark, tables_dir, "wiki_revisions")


def current_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of every page."""
    return R.latest_revisions(revisions(spark, tables_dir))


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films extracted from the latest revision of every page."""
    return X.extract_films(current_pages(spark, tables_dir))


def stored_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films written once to the work folder and read back.

    Jobs that derive several tables from the films read this copy, so the
    extraction runs once and the lineage of each derived table starts at
    the written files.
    """
    path = fresh_dir(spark, "films")
    films(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.film_credits(films(spark, tables_dir))


def cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.cast_rows(films(spark, tables_dir))


def search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.build_search_docs(films(spark, tables_dir))


def film_index(spark: SparkSession, tables_dir: str) -> I.KeywordIndex:
    """The keyword index of the films, built, saved and reopened."""
    return I.build_and_save_index(spark, search_docs(spark, tables_dir), fresh_dir(spark, "film-index"))


def most_credited(spark: SparkSession, tables_dir: str, role: str | None = None) -> str | None:
    """The person with the most credit rows (in ``role`` if given); ties by name."""
    rows = credits(spark, tables_dir)
    if role:
        rows = rows.where(F.col("role") == role)
    best = rows.groupBy("person").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "person").first()
    return best["person"] if best else None


# ---------------------------------------------------------- revision tables


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_pages(spark, tables_dir)


def revision_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revision_duplicates(revisions(spark, tables_dir))


def page_edit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.page_edit_stats(revisions(spark, tables_dir))


# --------------------------------------------------------------- extraction


def revisions_to_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract films, write the films and long-form credits tables, return films."""
    out = fresh_dir(spark, "films")
    extracted = films(spark, tables_dir)
    extracted.write.mode("overwrite").parquet(os.path.join(out, "films"))
    stored = spark.read.parquet(os.path.join(out, "films"))
    X.film_credits(stored).write.mode("overwrite").parquet(os.path.join(out, "credits"))
    return stored


def film_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.film_pages(current_pages(spark, tables_dir))


def film_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.count_films(films(spark, tables_dir))


def infobox_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.infobox_blocks(current_pages(spark, tables_dir))


def wikilinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.wikilinks(current_pages(spark, tables_dir))


def inline_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.inline_credits(current_pages(spark, tables_dir))


def plainlist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.plainlist_credits(current_pages(spark, tables_dir))


def film_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits(spark, tables_dir)


def infobox_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.infobox_digests(current_pages(spark, tables_dir))


def infobox_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named parameter of each film's infobox, in page order."""
    return IP.infobox_parameters(current_pages(spark, tables_dir))


def cast_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast(spark, tables_dir)


def cast_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.cast_section(current_pages(spark, tables_dir))


def cast_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.cast_preview(films(spark, tables_dir))


def film_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extraction_audit(current_pages(spark, tables_dir))


# --------------------------------------------------------------- analytics


def person_credit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.person_credit_counts(credits(spark, tables_dir))


def top_people_per_role(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ST.top_people_per_role(ST.person_credit_counts(credits(spark, tables_dir)), k)


def director_cast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = stored_films(spark, tables_dir)
    return ST.director_cast_pairs(X.film_credits(extracted), X.cast_rows(extracted))


def role_co_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People credited in two crew roles on one film (director and writer, say), per role pair."""
    return ST.role_co_credits(credits(spark, tables_dir))


def role_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.role_fill_rates(films(spark, tables_dir))


def remake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.remake_groups(search_docs(spark, tables_dir))


def duplicate_title_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.duplicate_title_keys(films(spark, tables_dir))


def approx_distinct_people_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.approx_distinct_people_per_role(credits(spark, tables_dir))


def approx_top_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.approx_top_people(credits(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.approx_text_length_quantiles(current_pages(spark, tables_dir))


def person_filmography(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Every crew credit and cast mention of one person, exact name."""
    extracted = stored_films(spark, tables_dir)
    who = (name.strip(" ") if name is not None else None) or most_credited(spark, tables_dir)
    titles = extracted.select("page_id", "title")
    crew = X.film_credits(extracted).where(F.col("person") == F.lit(who)).select(
        "page_id", "role", "pos", F.lit(None).cast("string").alias("character")
    )
    acted = X.cast_rows(extracted).where(F.col("actor") == F.lit(who)).select(
        "page_id", F.lit("cast").alias("role"), "pos", "character"
    )
    return crew.unionByName(acted).join(titles, "page_id").select("page_id", "title", "role", F.col("pos").cast("int"), "character")


def collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = stored_films(spark, tables_dir)
    return G.connected_components(G.film_person_edges(X.film_credits(extracted), X.cast_rows(extracted)))


def separation_degrees(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    extracted = stored_films(spark, tables_dir)
    who = start if start is not None else most_credited(spark, tables_dir)
    return G.separation_degrees(G.film_person_edges(X.film_credits(extracted), X.cast_rows(extracted)), who)


def people_names(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Keyed names of all credits and the links they were read from, extracted once."""
    path = fresh_dir(spark, "credited-people")
    ID.credited_people(current_pages(spark, tables_dir)).write.parquet(path)
    people = spark.read.parquet(path)
    names = fresh_dir(spark, "people-names")
    ID.keyed_names(people).write.parquet(names)
    return spark.read.parquet(names), ID.credit_links(people)


def person_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name of every credited name and link target."""
    return ID.resolve_people(*people_names(spark, tables_dir))


def person_alias_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two names judged the same person, with the rule that linked them."""
    return ID.alias_pairs(*people_names(spark, tables_dir))


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page that every redirect page finally leads to."""
    return RD.resolve_redirects(current_pages(spark, tables_dir))


def clean_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and text of every current page as lower-case plain words."""
    pages = current_pages(spark, tables_dir)
    return pages.select("page_id", *[W.clean_text(F.col(c)).alias(c) for c in ("title", "text")])


def credit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.credit_changes(revisions(spark, tables_dir))


def credit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of periods in which each crew credit stood, and read it back."""
    return stored(H.credit_periods(revisions(spark, tables_dir)), "credit-history")


def credits_as_of(spark: SparkSession, tables_dir: str, when: datetime | None = None) -> DataFrame:
    """Crew credits as they stood at a time, by default midway through the revisions."""
    when = when or default_cutoff(revisions(spark, tables_dir))
    history = credit_history(spark, tables_dir)
    return H.credits_as_of(history, when) if when else history.select("page_id", "role", "person")


def vanished_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that were films and are none now, with the revision to restore."""
    return H.vanished_films(revisions(spark, tables_dir))


def page_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every page by the links that lead to it."""
    return LS.link_scores(current_pages(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film the ten others that share the most people with it, crew and cast alike."""
    extracted = stored_films(spark, tables_dir)
    return SF.similar_films(G.film_person_edges(X.film_credits(extracted), X.cast_rows(extracted)))


# ------------------------------------------------------------------- index


def search_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_docs(spark, tables_dir)


def films_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, save and reopen the index; return its postings."""
    return film_index(spark, tables_dir).postings.select("field", "term", "doc_id")


def term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_index(spark, tables_dir).term_stats.select("field", "term", "df", "n_docs")


def term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.term_scores(film_index(spark, tables_dir).term_stats)


def top_term(index: I.KeywordIndex, field: str = "director") -> str:
    """The term of ``field`` held by the most documents; ties by term."""
    best = (
        index.term_stats.where(F.col("field") == F.lit(field)).orderBy(F.desc("df"), "term").select("term").first()
    )
    return best["term"] if best else ""


def term_search(spark: SparkSession, tables_dir: str, field: str = "director", value: str | None = None) -> DataFrame:
    index = film_index(spark, tables_dir)
    value = value if value is not None else top_term(index, field)
    return S.top_k(S.match_term(index, field, value))


def wildcard_search(spark: SparkSession, tables_dir: str, field: str = "title", pattern: str = "the *") -> DataFrame:
    return S.top_k(S.match_wildcard(film_index(spark, tables_dir), field, pattern))


def regex_search(spark: SparkSession, tables_dir: str, field: str = "title", pattern: str = "the .*r") -> DataFrame:
    return S.top_k(S.match_regex(film_index(spark, tables_dir), field, pattern))


def fuzzy_search(
    spark: SparkSession, tables_dir: str, field: str = "director", value: str | None = None, max_edits: int = 2
) -> DataFrame:
    index = film_index(spark, tables_dir)
    if value is None:
        top = top_term(index, field)
        value = top[:-1] + ("x" if not top.endswith("x") else "y")
    return S.top_k(S.match_fuzzy(index, field, value, max_edits))


def range_search(
    spark: SparkSession,
    tables_dir: str,
    field: str = "title",
    lower: str | None = "a",
    upper: str | None = "m",
    include_lower: bool = True,
    include_upper: bool = False,
) -> DataFrame:
    index = film_index(spark, tables_dir)
    return S.top_k(S.match_range(index, field, lower, upper, include_lower, include_upper))


def boolean_search(spark: SparkSession, tables_dir: str, query: S.BooleanQuery | None = None) -> DataFrame:
    """Default query: must direct the top director, should a 'the *' title, not a 1-edit miss."""
    index = film_index(spark, tables_dir)
    if query is None:
        top = top_term(index, "director")
        query = S.BooleanQuery(
            must=[S.Clause("term", "director", top)],
            should=[S.Clause("wildcard", "title", "the *", boost=2.0), S.Clause("all", boost=0.5)],
            must_not=[S.Clause("range", "title", "a", "c")],
        )
    return S.top_k(S.match_boolean(index, query.must, query.should, query.must_not))


def director_filmography(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The films a person directed, best 50, with stored fields."""
    index = film_index(spark, tables_dir)
    who = name if name is not None else top_term(index, "director")
    return S.search(index, S.Clause("term", "director", who))


def title_substring_scan(spark: SparkSession, tables_dir: str, s: str = "the") -> DataFrame:
    return ST.title_substring_scan(search_docs(spark, tables_dir), s)


def title_prefix_suggestions(spark: SparkSession, tables_dir: str, prefix: str = "the", k: int = 10) -> DataFrame:
    return L.prefix_suggestions(film_index(spark, tables_dir).term_stats, prefix, k)


# ------------------------------------------------------------ batch search


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_table(spark, tables_dir, "search_requests")


def search_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_requests(search_requests(spark, tables_dir))


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All search requests against the saved film index, opened once."""
    return B.search_batch(film_index(spark, tables_dir), search_requests(spark, tables_dir))


def search_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that searches ask for, with the number of documents that hold each."""
    return B.search_demand(search_requests(spark, tables_dir), film_index(spark, tables_dir).term_stats)


def hits_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = search_requests(spark, tables_dir)
    return B.hits_per_query(requests, B.search_batch(film_index(spark, tables_dir), requests))


# ------------------------------------------------------------ title lookups


def title_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the title directory, save it as JSON lines and reload it."""
    path = fresh_dir(spark, "title-directory")
    CR.save_title_directory(CR.title_directory(films(spark, tables_dir)), path)
    return CR.load_title_directory(spark, path)


def full_text_film_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films by any words of their article: the requested titles, read as free text."""
    index = FT.save_word_index(X.filter_film_pages(current_pages(spark, tables_dir)), fresh_dir(spark, "word-index"))
    return FT.search_words(index, R.read_table(spark, tables_dir, "title_lookups"))


def title_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = stored_films(spark, tables_dir)
    lookups = R.read_table(spark, tables_dir, "title_lookups")
    return L.lookup_titles(lookups, CR.title_directory(extracted), extracted)


def late_lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title lookups that missed when asked, with the film that has appeared since."""
    lookups = R.read_table(spark, tables_dir, "title_lookups")
    return L.late_answers(lookups, H.title_periods(revisions(spark, tables_dir)))


def lookup_miss_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookups = R.read_table(spark, tables_dir, "title_lookups")
    return L.miss_suggestions(lookups, CR.title_directory(films(spark, tables_dir)))


def title_lookup_suggestions_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that share the longest start with a missed lookup that no title comes close to."""
    lookups = R.read_table(spark, tables_dir, "title_lookups")
    directory = CR.title_directory(stored_films(spark, tables_dir))
    return L.longest_prefix_suggestions(lookups, directory, L.miss_suggestions(lookups, directory).select("lookup_id"))


# ------------------------------------------------------------ credit report


def credit_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the credit report and title directory; return the report blocks."""
    return export_credit_report(spark, stored_films(spark, tables_dir))[0]


def export_credit_report(spark: SparkSession, extracted: DataFrame):
    """Write report and directory under a new folder; return (blocks, folder)."""
    out = fresh_dir(spark, "credit-report")
    blocks = CR.report_blocks(extracted)
    CR.write_credit_report(blocks, os.path.join(out, "report"))
    CR.save_title_directory(CR.title_directory(extracted), os.path.join(out, "directory"))
    return blocks, out


def credit_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report, then read it back as typed rows."""
    _, out = export_credit_report(spark, stored_films(spark, tables_dir))
    return CR.read_credit_report(spark, os.path.join(out, "report"))


# ---------------------------------------------------------- packed records


def unpack_parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.unpack_record(R.read_table(spark, tables_dir, "packed_films"))


def packed_records_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the packed records as ten headered CSV files and read them back."""
    path = fresh_dir(spark, "parsed-csv")
    CSV.write_parsed_csv(R.read_table(spark, tables_dir, "packed_films"), path)
    return CSV.read_parsed_csv(spark, path)


def clean_parsed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the usable packed records as CSV, the others beside it, and read the CSV back."""
    records, rest = CSV.split_records(R.read_table(spark, tables_dir, "packed_films"))
    path = fresh_dir(spark, "clean-csv")
    CSV.write_parsed_csv(records, os.path.join(path, "records"))
    rest.write.parquet(os.path.join(path, "quarantine"))
    return CSV.read_parsed_csv(spark, os.path.join(path, "records"))


def csv_documents(parsed: DataFrame) -> DataFrame:
    """Search documents of parsed CSV records, one per integer id.

    Field values are those unpacked by key: the title cut at '(', trimmed and
    lower-cased; director, producer and screenplay each one lower-cased
    string; the cast string as written.  Rows sharing an id are one document
    whose stored fields come from the row with the smallest (title, text).
    """
    unpacked = X.unpack_record(parsed, keep=("text",))
    rows = unpacked.select(
        "doc_id",
        F.struct(F.col("title").alias("t"), F.col("text").alias("x")).alias("order"),
        I.clean_search_title(F.col("title")).alias("title"),
        *[I.clean_keyword(F.col(c)).alias(c) for c in ("director", "producer", "screenplay")],
        I.clean_cast(F.col("movie_cast")).alias("movie_cast"),
    )
    return rows


def csv_index(spark: SparkSession, parsed: DataFrame) -> I.KeywordIndex:
    """Build, save and reopen the keyword index of parsed CSV records."""
    rows = csv_documents(parsed)
    fields = list(P.SEARCH_FIELDS)
    postings = I.build_postings(rows.select("doc_id", *fields), fields, unique_docs=False)
    docs = rows.groupBy("doc_id").agg(F.min_by(F.struct(*fields), F.col("order")).alias("d")).select(
        "doc_id", *[F.col("d")[f].alias(f) for f in fields]
    )
    path = fresh_dir(spark, "csv-index")
    I.save_index(I.KeywordIndex(docs, postings, I.build_term_stats(postings)), path)
    return I.load_index(spark, path)


def parsed_csv_to_index(spark: SparkSession, csv_path: str) -> DataFrame:
    """The index of a parsed-record CSV folder; returns its postings."""
    return csv_index(spark, CSV.read_parsed_csv(spark, csv_path)).postings.select("field", "term", "doc_id")


def csv_index_batch_search(spark: SparkSession, csv_path: str, requests: DataFrame) -> DataFrame:
    """Search requests against the index of a parsed-record CSV folder."""
    return B.search_batch(csv_index(spark, CSV.read_parsed_csv(spark, csv_path)), requests)


# --------------------------------------------------------------- XML dumps


def dump_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dump delivered as ordered fragments: ``dump_name, seq, xml``."""
    return R.read_table(spark, tables_dir, "dump_xml")


def dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return XD.dump_pages(XD.parse_page_records(dump_fragments(spark, tables_dir)))


def dump_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return XD.dump_quarantine(dump_fragments(spark, tables_dir))


def dump_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the dump's good page elements, written as a table."""
    out = fresh_dir(spark, "dump-revisions")
    XD.dump_revisions(XD.parse_page_records(dump_fragments(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_FILE_KEYS = ("dump_name", "offset_key")


def dump_file_pages(spark: SparkSession, dump_path: str) -> DataFrame:
    """One page per id from XML dump files; the later element of a file wins."""
    parsed = XD.parse_page_records(XD.read_dump_records(spark, dump_path), _FILE_KEYS)
    return XD.latest_page_per_id(XD.dump_pages(parsed, _FILE_KEYS), _FILE_KEYS)


def dump_to_films(spark: SparkSession, dump_path: str) -> DataFrame:
    """XML dump files to the films and credits tables; returns films."""
    out = fresh_dir(spark, "dump-films")
    X.extract_films(dump_file_pages(spark, dump_path)).write.mode("overwrite").parquet(os.path.join(out, "films"))
    stored = spark.read.parquet(os.path.join(out, "films"))
    X.film_credits(stored).write.mode("overwrite").parquet(os.path.join(out, "credits"))
    return stored


def dump_to_parsed_csv(spark: SparkSession, dump_path: str) -> DataFrame:
    """XML dump files to packed records in ten CSV files; returns them read back."""
    out = fresh_dir(spark, "dump-csv")
    CSV.write_parsed_csv(X.pack_record(X.extract_films(dump_file_pages(spark, dump_path))), out)
    return CSV.read_parsed_csv(spark, out)


def dump_to_credit_report(spark: SparkSession, dump_path: str) -> DataFrame:
    """XML dump files to the credit report and title directory; returns the blocks."""
    return export_credit_report(spark, X.extract_films(dump_file_pages(spark, dump_path)))[0]


# ------------------------------------------------------------- incremental


def default_cutoff(revs: DataFrame):
    """Midpoint of the revision time range."""
    row = revs.agg(F.min("rev_ts").alias("lo"), F.max("rev_ts").alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def _merged_films(spark: SparkSession, tables_dir: str, cutoff, with_index: bool = False):
    """Films up to ``cutoff``, with newer revisions and the page log merged in.

    Returns the path of the films table and, if asked for, the index that was
    saved before the merge and refreshed after it.
    """
    revs = revisions(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else default_cutoff(revs)
    root = fresh_dir(spark, "incremental")
    films_path, index_path = os.path.join(root, "films"), os.path.join(root, "index")
    INC.merge(spark, films_path, revs.where(F.col("rev_ts") < F.lit(cutoff)))
    if with_index:
        I.build_and_save_index(spark, I.build_search_docs(INC.merged_films(spark, films_path)), index_path)
    page_log = R.read_table(spark, tables_dir, "page_log")
    pages = INC.merge(spark, films_path, revs.where(F.col("rev_ts") >= F.lit(cutoff)), page_log)
    return films_path, INC.refresh_index(spark, index_path, films_path, pages) if with_index else None


def incremental_films_merge(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Films up to ``cutoff``, brought up to date with newer revisions and the page log."""
    return INC.merged_films(spark, _merged_films(spark, tables_dir, cutoff)[0])


def incremental_index_refresh(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Term statistics of the saved index, refreshed after the merge."""
    return _merged_films(spark, tables_dir, cutoff, with_index=True)[1].term_stats


def refreshed_index_search(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """All search requests against the saved index, refreshed after the merge."""
    _, index = _merged_films(spark, tables_dir, cutoff, with_index=True)
    return B.search_batch(index, search_requests(spark, tables_dir))
