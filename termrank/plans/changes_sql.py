"""Reference SQL (DuckDB dialect) for the change-feed jobs, used by the tests."""

from termrank.plans.files_sql import INDEX_CTES, LIST_RANKING_CTES

_LATEST = r"""
ch AS (
    SELECT change_id, any_value(name) AS name, any_value(action) AS action, any_value(body) AS body,
           any_value(changed_at) AS changed_at
    FROM corpus_changes GROUP BY change_id
), win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
    ) WHERE rn = 1
)"""

APPLY_CORPUS_CHANGES = "WITH " + _LATEST + r"""
SELECT name AS doc_id, coalesce(body, '') AS text, change_id, changed_at FROM win WHERE action = 'upsert'
"""

# The file corpus with every changed name replaced by its final state.
CHANGED_CORPUS_CTES = r"""
WITH docs AS (
    SELECT path, name AS doc_id FROM file_listing
    WHERE path = '/data/corpus/' || name AND strpos(name, '/') = 0
      AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
), lines AS (
    SELECT path, "offset", any_value(line) AS line FROM text_lines GROUP BY path, "offset"
), seg AS (
    SELECT d.doc_id, l."offset", l.line FROM lines l JOIN docs d USING (path)
), """ + _LATEST + r""", cdocs AS (
    SELECT doc_id FROM docs WHERE doc_id NOT IN (SELECT name FROM win)
    UNION ALL SELECT name FROM win WHERE action = 'upsert'
), cseg AS (
    SELECT doc_id, line FROM seg WHERE doc_id NOT IN (SELECT name FROM win)
    UNION ALL SELECT name, coalesce(body, '') FROM win WHERE action = 'upsert'
)
"""

INDEX_CHANGED_CORPUS = CHANGED_CORPUS_CTES + INDEX_CTES + "SELECT doc_id, term, tf, df, tfidf, weight FROM idx"

CHANGED_CORPUS_SEARCH = CHANGED_CORPUS_CTES + INDEX_CTES + r"""
, lidx AS (SELECT '' AS lst, doc_id, term, weight FROM idx),
qw AS (
    SELECT l.query_id, '' AS lst, greatest(coalesce(any_value(r.k), 5), 0) AS k, l.term,
           CASE WHEN coalesce(any_value(r.weighted), false) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qlines l JOIN reqs r USING (query_id) GROUP BY l.query_id, l.term
)""" + LIST_RANKING_CTES + "SELECT query_id, rank, doc_id, score FROM ranked WHERE rank <= k"
