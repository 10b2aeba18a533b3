"""Reference SQL for jobs whose result plain SQL can state exactly.

Each constant is DuckDB SQL over the input tables registered as views under
their table names.  The test suite runs it next to the Spark job and compares
the rows; it is a second, independent statement of what the job returns.
"""

# The latest revision of every page, as a CTE body.
_LATEST = """
latest AS (
  SELECT page_id, rev_id, rev_ts, ns, title, text FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn
    FROM wiki_revisions) WHERE rn = 1)
"""

# Films: latest revisions whose text holds the film-infobox opener.
_FILMS = (
    _LATEST
    + """,
films AS (
  SELECT page_id, title, text FROM latest
  WHERE text IS NOT NULL AND regexp_matches(text, '(?i)\\{\\{Infobox *film'))
"""
)

LATEST_REVISIONS_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

REVISION_DUPLICATES_SQL = """
SELECT rev_id, count(*) AS copies FROM wiki_revisions GROUP BY rev_id HAVING count(*) > 1
"""

PAGE_EDIT_STATS_SQL = """
SELECT page_id,
  count(DISTINCT rev_id) AS n_revisions,
  min(rev_ts) AS first_ts,
  max(rev_ts) AS last_ts,
  count(DISTINCT contributor) AS n_contributors,
  count(DISTINCT CASE WHEN contributor_id IS NULL THEN rev_id END) AS n_anonymous,
  count(DISTINCT CASE WHEN text IS NULL THEN rev_id END) AS n_null_text
FROM wiki_revisions GROUP BY page_id
"""

FILM_PAGES_SQL = (
    "WITH "
    + _LATEST
    + """
SELECT page_id, regexp_matches(text, '(?i)\\{\\{Infobox *film') AS is_film
FROM latest WHERE text IS NOT NULL
"""
)

FILM_COUNT_SQL = "WITH " + _FILMS + " SELECT count(*) AS n_films FROM films"

WIKILINKS_SQL = (
    "WITH "
    + _LATEST
    + """,
links AS (
  SELECT page_id, regexp_extract_all(text, '\\[\\[(?:[^\\[\\]|]*\\|)?([^\\[\\]]*)\\]\\]', 1) AS names
  FROM latest WHERE text IS NOT NULL)
SELECT page_id, CAST(unnest(generate_series(0, len(names) - 1)) AS INTEGER) AS pos, unnest(names) AS name
FROM links
"""
)

_MENTIONS = (
    _FILMS
    + """,
flat AS (SELECT page_id, regexp_replace(text, '[^A-Za-z0-9]+', ' ', 'g') AS t FROM films),
pairs AS (
  SELECT page_id,
    regexp_extract_all(t, '([A-Z][A-Za-z]* [A-Z][A-Za-z]*) as ([A-Z][A-Za-z]* [A-Z][A-Za-z]*)', 1) AS actors,
    regexp_extract_all(t, '([A-Z][A-Za-z]* [A-Z][A-Za-z]*) as ([A-Z][A-Za-z]* [A-Z][A-Za-z]*)', 2) AS characters
  FROM flat),
mentions AS (
  SELECT page_id, CAST(unnest(generate_series(0, len(actors) - 1)) AS INTEGER) AS pos,
    unnest(actors) AS actor, unnest(characters) AS character
  FROM pairs)
"""
)

CAST_MENTIONS_SQL = "WITH " + _MENTIONS + " SELECT page_id, pos, actor, character FROM mentions"

CAST_PREVIEW_SQL = "WITH " + _MENTIONS + " SELECT page_id, pos, actor, character FROM mentions WHERE pos < 11"

TITLE_DIRECTORY_SQL = "WITH " + _FILMS + " SELECT lower(title) AS title_key, max(page_id) AS page_id FROM films GROUP BY 1"

DUPLICATE_TITLE_KEYS_SQL = (
    "WITH "
    + _FILMS
    + """
SELECT lower(title) AS title_key, count(*) AS n_films, list(page_id ORDER BY page_id) AS page_ids,
  max(page_id) AS kept_page_id
FROM films GROUP BY 1 HAVING count(*) >= 2
"""
)

REMAKE_GROUPS_SQL = (
    "WITH "
    + _FILMS
    + """,
docs AS (SELECT page_id AS doc_id, nullif(lower(trim(split_part(title, '(', 1))), '') AS title FROM films)
SELECT title, count(*) AS n_films, list(doc_id ORDER BY doc_id) AS page_ids
FROM docs WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""
)

UNPACK_PARSED_RECORDS_SQL = """
WITH r AS (
  SELECT id, title, text,
    substr(text, position('[director=' IN text) + 10) AS d_rest,
    substr(text, position('|producer=' IN text) + 10) AS p_rest,
    substr(text, position('|screenplay=' IN text) + 12) AS s_rest,
    substr(text, position('|movie cast|' IN text) + 12) AS c_rest
  FROM packed_films
  WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL)
SELECT CAST(id AS BIGINT) AS doc_id, title,
  nullif(trim(CASE WHEN position('[director=' IN text) > 0 AND position('|producer=' IN d_rest) > 0
    THEN substr(d_rest, 1, position('|producer=' IN d_rest) - 1) END), '') AS director,
  nullif(trim(CASE WHEN position('|producer=' IN text) > 0 AND position('|screenplay=' IN p_rest) > 0
    THEN substr(p_rest, 1, position('|screenplay=' IN p_rest) - 1) END), '') AS producer,
  nullif(trim(CASE WHEN position('|screenplay=' IN text) > 0 AND position('|writer=' IN s_rest) > 0
    THEN substr(s_rest, 1, position('|writer=' IN s_rest) - 1) END), '') AS screenplay,
  nullif(trim(CASE WHEN position('|movie cast|' IN text) > 0 AND position(']' IN c_rest) > 0
    THEN regexp_extract(c_rest, '(?s)^(.*)\\]', 1) END), '') AS movie_cast
FROM r
"""


# ----------------------------------------------------------------- credits
#
# The crew rules restated relationally: infobox block, then its
# "| role = value" lines, then pieces split at breaks, then names (link
# labels or bare text), each level numbered, and positions given by the
# order (inline before plain lists, line, piece, name).  The patterns are
# the ones the rules state, in the dialect DuckDB reads.

_ROLE_LIST = ("director", "producer", "screenplay", "writer", "story", "music", "cinematography", "editing")
_ROLE_ROWS = ", ".join(f"('{r}', {i})" for i, r in enumerate(_ROLE_LIST))
_BLOCK = r"(?is)\{\{Infobox *film[^\n]*(.*?)(\n''|\n \n|\z)"
_NOISE = r"(?is)<!--.*?-->|<ref[^>]*/>|<ref[^>]*>.*?</ref>"
_INLINE = r"(?im)^ *\| *(" + "|".join(_ROLE_LIST) + r")[^=\n]*=([^\n]*)"
_LINK = r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]"
_NAMES_OF_PIECE = (
    "CASE WHEN len(regexp_extract_all(p, '" + _LINK + "', 1)) > 0 "
    "THEN regexp_extract_all(p, '" + _LINK + "', 1) "
    "ELSE [regexp_replace(p, '^\\s*\\*', '')] END"
)

_CREDITS = (
    _MENTIONS
    + f""",
roles AS (SELECT * FROM (VALUES {_ROLE_ROWS}) t(role, role_no)),
blocks AS (
  SELECT f.page_id, f.title, replace(f.text, chr(13) || chr(10), chr(10)) AS t,
    regexp_replace(regexp_extract(replace(f.text, chr(13) || chr(10), chr(10)), '{_BLOCK}', 1), '{_NOISE}', '', 'g') AS b
  FROM films f),
inline_lines AS (
  SELECT page_id, lower(k) AS role, i, v FROM (
    SELECT page_id,
      unnest(regexp_extract_all(b, '{_INLINE}', 1)) AS k,
      unnest(regexp_extract_all(b, '{_INLINE}', 2)) AS v,
      generate_subscripts(regexp_extract_all(b, '{_INLINE}', 1), 1) AS i
    FROM blocks)
  WHERE NOT regexp_matches(v, '(?i)plain *list')),
plain_bodies AS (
  SELECT page_id, role, unnest(bodies) AS v, generate_subscripts(bodies, 1) AS i FROM (
    SELECT page_id, role,
      regexp_extract_all(b, '(?is)\\n *\\| *' || role || '[^=\\n]*=[^\\n]*plain *list[^\\n|]*\\|?(.*?)\\}}\\}}', 1) AS bodies
    FROM blocks, roles)),
pieces AS (
  SELECT page_id, role, 0 AS src, i, unnest(regexp_split_to_array(v, '(?i)<br */?>')) AS p,
    generate_subscripts(regexp_split_to_array(v, '(?i)<br */?>'), 1) AS j FROM inline_lines
  UNION ALL
  SELECT page_id, role, 1 AS src, i, unnest(regexp_split_to_array(v, '(?i)<br */?>|\\n')) AS p,
    generate_subscripts(regexp_split_to_array(v, '(?i)<br */?>|\\n'), 1) AS j FROM plain_bodies),
names AS (
  SELECT page_id, role, src, i, j, trim(unnest(ns)) AS person, generate_subscripts(ns, 1) AS m
  FROM (SELECT *, {_NAMES_OF_PIECE} AS ns FROM pieces)),
credits AS (
  SELECT page_id, role, src, person,
    CAST(row_number() OVER (PARTITION BY page_id, role ORDER BY src, i, j, m) - 1 AS INTEGER) AS pos,
    CAST(row_number() OVER (PARTITION BY page_id, role, src ORDER BY i, j, m) - 1 AS INTEGER) AS src_pos
  FROM names WHERE person <> '')
"""
)

FILM_CREDITS_SQL = "WITH " + _CREDITS + " SELECT page_id, role, pos, person FROM credits"

INLINE_CREDITS_SQL = "WITH " + _CREDITS + " SELECT page_id, role, src_pos AS pos, person FROM credits WHERE src = 0"

PLAINLIST_CREDITS_SQL = "WITH " + _CREDITS + " SELECT page_id, role, src_pos AS pos, person FROM credits WHERE src = 1"

PERSON_CREDIT_COUNTS_SQL = (
    "WITH " + _CREDITS + " SELECT person, role, count(DISTINCT page_id) AS n_films FROM credits GROUP BY person, role"
)

TOP_PEOPLE_PER_ROLE_SQL = (
    "WITH "
    + _CREDITS
    + """,
counts AS (SELECT person, role, count(DISTINCT page_id) AS n_films FROM credits GROUP BY person, role),
ranked AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY n_films DESC, person) AS rank FROM counts)
SELECT role, CAST(rank AS INTEGER) AS rank, person, n_films FROM ranked WHERE rank <= 10
"""
)

ROLE_FILL_RATES_SQL = (
    "WITH "
    + _CREDITS
    + """,
filled AS (SELECT role, count(DISTINCT page_id) AS n FROM credits GROUP BY role),
total AS (SELECT count(*) AS n FROM films)
SELECT r.role, coalesce(f.n, 0) AS n_films,
  CASE WHEN t.n > 0 THEN coalesce(f.n, 0) / t.n ELSE 0.0 END AS share
FROM roles r LEFT JOIN filled f ON f.role = r.role, total t
"""
)

DIRECTOR_CAST_PAIRS_SQL = (
    "WITH "
    + _CREDITS
    + """,
d AS (SELECT DISTINCT page_id, person AS director FROM credits WHERE role = 'director'),
a AS (SELECT DISTINCT page_id, actor FROM mentions)
SELECT director, actor, count(*) AS n_films FROM d JOIN a USING (page_id)
GROUP BY director, actor HAVING count(*) >= 2
"""
)

ROLE_CO_CREDITS_SQL = (
    "WITH "
    + _CREDITS
    + """,
d AS (SELECT DISTINCT c.page_id, c.person, c.role, r.role_no FROM credits c JOIN roles r USING (role))
SELECT a.person, a.role AS role_a, b.role AS role_b, count(*) AS n_films
FROM d a JOIN d b ON a.page_id = b.page_id AND a.person = b.person AND a.role_no < b.role_no
GROUP BY a.person, a.role, b.role
"""
)

FILM_EXTRACTION_AUDIT_SQL = (
    "WITH "
    + _CREDITS
    + f""",
nc AS (SELECT page_id, count(*) AS n FROM credits GROUP BY page_id),
nm AS (SELECT page_id, count(*) AS n FROM mentions GROUP BY page_id)
SELECT b.page_id, coalesce(nc.n, 0) AS n_credits, coalesce(nm.n, 0) AS n_cast,
  regexp_extract(b.t, '{_BLOCK}', 2) <> '' AS block_closed,
  contains(f.text, '{{{{Infobox film') AS exact_opener
FROM blocks b JOIN films f USING (page_id) LEFT JOIN nc USING (page_id) LEFT JOIN nm USING (page_id)
"""
)

INFOBOX_BLOCKS_SQL = "WITH " + _CREDITS + f" SELECT page_id, regexp_extract(t, '{_BLOCK}', 1) AS block FROM blocks"

_SEARCH_DOCS = (
    _CREDITS
    + """,
crew3 AS (
  SELECT page_id,
    list(lower(trim(person)) ORDER BY pos) FILTER (WHERE role = 'director') AS director,
    list(lower(trim(person)) ORDER BY pos) FILTER (WHERE role = 'producer') AS producer,
    list(lower(trim(person)) ORDER BY pos) FILTER (WHERE role = 'screenplay') AS screenplay
  FROM credits GROUP BY page_id),
cast_list AS (SELECT page_id, list(actor || ' as ' || character ORDER BY pos) AS movie_cast FROM mentions GROUP BY page_id),
docs AS (
  SELECT f.page_id AS doc_id, nullif(lower(trim(split_part(f.title, '(', 1))), '') AS title,
    nullif(c.director, []) AS director, nullif(c.producer, []) AS producer, nullif(c.screenplay, []) AS screenplay,
    m.movie_cast
  FROM films f LEFT JOIN crew3 c USING (page_id) LEFT JOIN cast_list m USING (page_id)),
postings AS (
  SELECT DISTINCT field, term, doc_id FROM (
    SELECT 'title' AS field, title AS term, doc_id FROM docs
    UNION ALL SELECT 'director', unnest(director), doc_id FROM docs
    UNION ALL SELECT 'producer', unnest(producer), doc_id FROM docs
    UNION ALL SELECT 'screenplay', unnest(screenplay), doc_id FROM docs
    UNION ALL SELECT 'movie_cast', unnest(movie_cast), doc_id FROM docs)
  WHERE term IS NOT NULL AND term <> ''),
stats AS (
  SELECT p.field, p.term, count(*) AS df, n.n_docs
  FROM postings p JOIN (SELECT field, count(DISTINCT doc_id) AS n_docs FROM postings GROUP BY field) n USING (field)
  GROUP BY p.field, p.term, n.n_docs)
"""
)

SEARCH_DOCS_SQL = "WITH " + _SEARCH_DOCS + " SELECT * FROM docs"

FILMS_TO_INDEX_SQL = "WITH " + _SEARCH_DOCS + " SELECT field, term, doc_id FROM postings"

TERM_STATS_SQL = "WITH " + _SEARCH_DOCS + " SELECT field, term, df, n_docs FROM stats"

TERM_SCORES_SQL = (
    "WITH " + _SEARCH_DOCS + " SELECT field, term, ln(1 + (n_docs - df + 0.5) / (df + 0.5)) / 2.2 AS score FROM stats"
)

CREDIT_REPORT_EXPORT_SQL = (
    "WITH "
    + _CREDITS
    + """,
lines AS (
  SELECT c.page_id, string_agg(c.role || ' = ' || c.person || chr(10), '' ORDER BY r.role_no, c.pos) AS body
  FROM credits c JOIN roles r USING (role) GROUP BY c.page_id)
SELECT f.page_id, 'MOVIE NAME: ' || f.title || chr(10) || coalesce(l.body, '') || chr(10) AS block
FROM films f LEFT JOIN lines l USING (page_id)
"""
)

TITLE_LOOKUP_JOB_SQL = (
    "WITH "
    + _CREDITS
    + """,
directory AS (SELECT lower(title) AS title_key, max(page_id) AS page_id FROM films GROUP BY 1)
SELECT q.lookup_id, d.page_id IS NOT NULL AS found, d.page_id, c.role, c.pos, c.person
FROM title_lookups q LEFT JOIN directory d ON d.title_key = lower(q.title)
LEFT JOIN credits c ON c.page_id = d.page_id
"""
)
