"""Reference SQL (DuckDB dialect) for the request analytics, used by the tests."""

from termrank.plans.documents_sql import DOCUMENT_INDEX_CTES
from termrank.plans.files_sql import (
    FILE_INDEX_CTES, LIST_INDEX_CTES, LIST_RANKING_CTES, OWN_LIST_REQUEST_CTES, TOP_K,
)

QUERY_TERM_DIAGNOSTICS = FILE_INDEX_CTES + r"""
, vocab AS (SELECT DISTINCT term FROM tf),
ql AS (
    SELECT query_id, line_no, term AS line,
           regexp_extract_all(replace(lower(term), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?') AS toks
    FROM qlines
), st AS (
    SELECT query_id, line_no, toks,
           CASE WHEN line = '' THEN 'empty'
                WHEN line IN (SELECT term FROM stop) THEN 'stop_word'
                WHEN line IN (SELECT term FROM vocab) THEN 'match'
                WHEN len(toks) = 1 AND toks[1] IN (SELECT term FROM vocab) THEN 'near_miss'
                ELSE 'unknown' END AS status
    FROM ql
)
SELECT query_id, line_no, status, CASE WHEN status = 'near_miss' THEN toks[1] END AS fixed_term FROM st
"""

EMPTY_RESULT_QUERIES = r"""
WITH topk AS (""" + TOP_K + r"""),
reqs AS (SELECT query_id, any_value(k) AS k FROM queries GROUP BY query_id),
nl AS (SELECT query_id, count(DISTINCT line_no) AS n FROM query_lines GROUP BY query_id)
SELECT r.query_id,
       CASE WHEN coalesce(nl.n, 0) = 0 THEN 'no_lines'
            WHEN greatest(coalesce(r.k, 5), 0) <= 0 THEN 'k_not_positive'
            ELSE 'no_match' END AS reason,
       coalesce(nl.n, 0)::BIGINT AS n_lines
FROM reqs r LEFT JOIN nl USING (query_id)
WHERE r.query_id NOT IN (SELECT query_id FROM topk)
"""

CLIENT_QUERY_STATS = r"""
WITH empty AS (""" + EMPTY_RESULT_QUERIES + r"""),
reqs AS (SELECT query_id, any_value(client) AS client, any_value(submitted_at) AS submitted_at FROM queries GROUP BY query_id),
nl AS (SELECT query_id, count(DISTINCT line_no) AS n FROM query_lines GROUP BY query_id)
SELECT r.client, count(*)::BIGINT AS n_requests, avg(coalesce(nl.n, 0))::DOUBLE AS mean_lines,
       count(e.query_id)::BIGINT AS n_no_result, min(r.submitted_at) AS first_at, max(r.submitted_at) AS last_at
FROM reqs r LEFT JOIN nl USING (query_id) LEFT JOIN empty e USING (query_id)
GROUP BY r.client
"""

IDENTICAL_QUERY_GROUPS = r"""
WITH flags AS (
    SELECT query_id, any_value(stop_list) AS sl, coalesce(any_value(k), 5) AS kv, coalesce(any_value(weighted), false) AS w
    FROM queries GROUP BY query_id
), qlines AS (
    SELECT query_id, line_no, any_value(line) AS term FROM query_lines GROUP BY query_id, line_no
), qw AS (
    SELECT l.query_id, l.term, CASE WHEN any_value(f.w) THEN count(*) ELSE 1 END AS qw
    FROM qlines l JOIN flags f USING (query_id) GROUP BY l.query_id, l.term
), sets AS (
    SELECT f.query_id, f.sl, f.kv,
           coalesce((SELECT list_sort(list(q.term || chr(1) || q.qw::VARCHAR)) FROM qw q WHERE q.query_id = f.query_id), []) AS s
    FROM flags f
), grouped AS (
    SELECT query_id, min(query_id) OVER (PARTITION BY sl, kv, s) AS group_id,
           count(*) OVER (PARTITION BY sl, kv, s)::BIGINT AS group_size
    FROM sets
)
SELECT query_id, group_id, group_size FROM grouped WHERE group_size >= 2
"""

STOPLIST_RANKING_OVERLAP = FILE_INDEX_CTES + r"""
, req AS (
    SELECT r.query_id, v.lst, greatest(coalesce(r.k, 5), 0) AS k, coalesce(r.weighted, false) AS weighted
    FROM reqs r CROSS JOIN (VALUES ('sw_main'), ('sw_short')) v(lst)
)""" + LIST_INDEX_CTES + r"""
, qw AS (
    SELECT l.query_id, r.lst, r.k, l.term,
           CASE WHEN any_value(r.weighted) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qlines l JOIN req r USING (query_id) GROUP BY l.query_id, r.lst, r.k, l.term
)""" + LIST_RANKING_CTES + r"""
, top AS (SELECT query_id, doc_id, bool_or(lst = 'sw_main') AS a, bool_or(lst = 'sw_short') AS b
          FROM ranked WHERE rank <= k GROUP BY query_id, doc_id)
SELECT query_id, count(*) FILTER (WHERE a)::BIGINT AS n_a, count(*) FILTER (WHERE b)::BIGINT AS n_b,
       count(*) FILTER (WHERE a AND b)::BIGINT AS n_both,
       count(*) FILTER (WHERE a AND b) / count(*) AS overlap
FROM top GROUP BY query_id
"""

FREE_TEXT_QUERY_SEARCH = FILE_INDEX_CTES + OWN_LIST_REQUEST_CTES + LIST_INDEX_CTES + r"""
, qtok AS (
    SELECT l.query_id, r.lst, r.k, r.weighted,
           unnest(regexp_extract_all(replace(lower(l.term), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?')) AS term
    FROM qlines l JOIN req r USING (query_id)
), qw AS (
    SELECT query_id, lst, k, term, CASE WHEN any_value(weighted) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qtok GROUP BY query_id, lst, k, term
)""" + LIST_RANKING_CTES + "SELECT query_id, rank, doc_id, score FROM ranked WHERE rank <= k"

SEARCH_DOCUMENTS_BATCH = DOCUMENT_INDEX_CTES + r"""
, req AS (
    SELECT DISTINCT query_id, greatest(coalesce(k, 5), 0) AS k, coalesce(weighted, false) AS weighted FROM queries
), qw AS (
    SELECT l.query_id, r.k, l.line AS term, CASE WHEN r.weighted THEN count(*) ELSE 1 END AS query_weight
    FROM (SELECT DISTINCT query_id, line_no, line FROM query_lines) l JOIN req r USING (query_id)
    GROUP BY l.query_id, r.k, r.weighted, l.line
), scores AS (
    SELECT query_id, k, doc_id, sum(weight * query_weight) AS score FROM idx JOIN qw USING (term)
    GROUP BY query_id, k, doc_id HAVING sum(weight * query_weight) <> 0
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank FROM scores
)
SELECT query_id, rank, doc_id, score FROM ranked WHERE rank <= k
"""
