"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from cinedex.plans import jobs
from cinedex.plans import reference_sql as SQL

CASES = {
    "latest_revisions": (jobs.latest_revisions, SQL.LATEST_REVISIONS_SQL),
    "revision_duplicates": (jobs.revision_duplicates, SQL.REVISION_DUPLICATES_SQL),
    "page_edit_stats": (jobs.page_edit_stats, SQL.PAGE_EDIT_STATS_SQL),
    "film_pages": (jobs.film_pages, SQL.FILM_PAGES_SQL),
    "film_count": (jobs.film_count, SQL.FILM_COUNT_SQL),
    "wikilinks": (jobs.wikilinks, SQL.WIKILINKS_SQL),
    "cast_mentions": (jobs.cast_mentions, SQL.CAST_MENTIONS_SQL),
    "cast_preview": (jobs.cast_preview, SQL.CAST_PREVIEW_SQL),
    "title_directory": (jobs.title_directory, SQL.TITLE_DIRECTORY_SQL),
    "duplicate_title_keys": (jobs.duplicate_title_keys, SQL.DUPLICATE_TITLE_KEYS_SQL),
    "remake_groups": (jobs.remake_groups, SQL.REMAKE_GROUPS_SQL),
    "unpack_parsed_records": (jobs.unpack_parsed_records, SQL.UNPACK_PARSED_RECORDS_SQL),
    "film_credits": (jobs.film_credits, SQL.FILM_CREDITS_SQL),
    "inline_credits": (jobs.inline_credits, SQL.INLINE_CREDITS_SQL),
    "plainlist_credits": (jobs.plainlist_credits, SQL.PLAINLIST_CREDITS_SQL),
    "person_credit_counts": (jobs.person_credit_counts, SQL.PERSON_CREDIT_COUNTS_SQL),
    "top_people_per_role": (jobs.top_people_per_role, SQL.TOP_PEOPLE_PER_ROLE_SQL),
    "role_fill_rates": (jobs.role_fill_rates, SQL.ROLE_FILL_RATES_SQL),
    "director_cast_pairs": (jobs.director_cast_pairs, SQL.DIRECTOR_CAST_PAIRS_SQL),
    "role_co_credits": (jobs.role_co_credits, SQL.ROLE_CO_CREDITS_SQL),
    "film_extraction_audit": (jobs.film_extraction_audit, SQL.FILM_EXTRACTION_AUDIT_SQL),
    "infobox_blocks": (jobs.infobox_blocks, SQL.INFOBOX_BLOCKS_SQL),
    "search_docs": (jobs.search_docs_job, SQL.SEARCH_DOCS_SQL),
    "films_to_index": (jobs.films_to_index, SQL.FILMS_TO_INDEX_SQL),
    "term_stats": (jobs.term_stats, SQL.TERM_STATS_SQL),
    "term_scores": (jobs.term_scores, SQL.TERM_SCORES_SQL),
    "credit_report_export": (jobs.credit_report_export, SQL.CREDIT_REPORT_EXPORT_SQL),
    "title_lookup_job": (jobs.title_lookup_job, SQL.TITLE_LOOKUP_JOB_SQL),
}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(frame, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for _, r in frame.iterrows()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = con.execute(sql).fetchdf()
    cols = list(got.columns)
    assert _rows(got, cols) == _rows(want, cols)
