"""Reference SQL (DuckDB dialect) for the jobs over stored stage lines (view ``index_lines``)."""

STAGE_LINE_CTES = r"""
WITH src AS (
    SELECT DISTINCT stage, stage_file, line FROM index_lines
), p AS (
    SELECT stage, stage_file, line,
        CASE WHEN stage IN (1, 2, 3) THEN regexp_extract(line, '^([^\t]*)@([^@\t]*)\t([^\t]*)$', 2)
             ELSE regexp_extract(line, '^([^\t]*)\t([^\t]*)$', 1) END AS doc_id,
        CASE WHEN stage IN (1, 2, 3) THEN regexp_extract(line, '^([^\t]*)@([^@\t]*)\t([^\t]*)$', 1) END AS term,
        CASE WHEN stage IN (1, 2, 3) THEN regexp_extract(line, '^([^\t]*)@([^@\t]*)\t([^\t]*)$', 3)
             ELSE regexp_extract(line, '^([^\t]*)\t([^\t]*)$', 2) END AS vtext
    FROM src
), w AS (
    SELECT *,
        coalesce((CASE WHEN stage IN (1, 2, 3) THEN regexp_matches(line, '^([^\t]*)@([^@\t]*)\t([^\t]*)$')
                                                 AND length(term) > 0 AND length(doc_id) > 0
                       WHEN stage = 4 THEN regexp_matches(line, '^([^\t]*)\t([^\t]*)$') AND length(doc_id) > 0
                       ELSE false END)
             AND (CASE WHEN stage = 1 THEN regexp_matches(vtext, '^-?[0-9]+$') AND try_cast(vtext AS BIGINT) IS NOT NULL
                       ELSE regexp_matches(vtext, '^(-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?|NaN)$') END), false) AS ok
    FROM p
), v AS (
    SELECT stage, stage_file, line, doc_id, term,
           CASE WHEN vtext = 'NaN' THEN NULL ELSE CAST(vtext AS DOUBLE) END AS value
    FROM w WHERE ok
), amb AS (
    SELECT stage, doc_id, term FROM v GROUP BY stage, doc_id, term
    HAVING count(DISTINCT value) > 1 OR (count(value) > 0 AND count(*) > count(value))
), good AS (
    SELECT v.* FROM v ANTI JOIN amb a
    ON a.stage = v.stage AND a.doc_id = v.doc_id AND a.term IS NOT DISTINCT FROM v.term
), parsed AS (
    SELECT stage, doc_id, term, any_value(value) AS value FROM good GROUP BY stage, doc_id, term
)
"""

READ_STAGE_LINES = STAGE_LINE_CTES + "SELECT stage, doc_id, term, value FROM parsed"

QUARANTINE_STAGE_LINES = STAGE_LINE_CTES + r"""
SELECT DISTINCT stage, stage_file, line FROM src
EXCEPT
SELECT DISTINCT stage, stage_file, line FROM good
"""

VALIDATE_STORED_INDEX = STAGE_LINE_CTES + r"""
SELECT doc_id, term, bool_or(stage = 1) AS in_stage1, bool_or(stage = 2) AS in_stage2, bool_or(stage = 3) AS in_stage3
FROM parsed WHERE stage IN (1, 2, 3) GROUP BY doc_id, term
HAVING NOT (bool_or(stage = 1) AND bool_or(stage = 2) AND bool_or(stage = 3))
"""

RESUME_FROM_COUNTS = STAGE_LINE_CTES + r"""
, tf AS (SELECT doc_id, term, value::BIGINT AS tf FROM parsed WHERE stage = 1),
n AS (SELECT count(DISTINCT doc_id)::BIGINT AS n FROM tf),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
vals AS (SELECT doc_id, term, tf, df, (1 + ln(tf)) * ln((SELECT n FROM n)::DOUBLE / df) AS tfidf FROM tf JOIN dfs USING (term)),
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM vals GROUP BY doc_id)
SELECT doc_id, term, tf, df, tfidf, tfidf / nullif(norm, 0) AS weight FROM vals JOIN norms USING (doc_id)
"""

RESUME_FROM_TFIDF = STAGE_LINE_CTES + r"""
, vals AS (SELECT doc_id, term, coalesce(value, 0) AS tfidf FROM parsed WHERE stage = 2),
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM vals GROUP BY doc_id)
SELECT doc_id, term, tfidf / nullif(norm, 0) AS weight FROM vals JOIN norms USING (doc_id)
"""

QUERY_STORED_INDEX = STAGE_LINE_CTES + r"""
, idx AS (SELECT doc_id, term, value AS weight FROM parsed WHERE stage = 3),
reqs AS (SELECT query_id, any_value(k) AS k, any_value(weighted) AS weighted FROM queries GROUP BY query_id),
qlines AS (SELECT query_id, line_no, any_value(line) AS term FROM query_lines GROUP BY query_id, line_no),
qw AS (
    SELECT l.query_id, l.term, CASE WHEN any_value(r.weighted) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qlines l JOIN reqs r USING (query_id) GROUP BY l.query_id, l.term
), scores AS (
    SELECT q.query_id, i.doc_id, sum(i.weight * q.query_weight) AS score FROM qw q JOIN idx i USING (term)
    GROUP BY q.query_id, i.doc_id HAVING sum(i.weight * q.query_weight) IS NOT NULL AND sum(i.weight * q.query_weight) <> 0
), ranked AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank,
           doc_id, score FROM scores
)
SELECT r.query_id, r.rank, r.doc_id, r.score FROM ranked r JOIN reqs q USING (query_id)
WHERE r.rank <= greatest(coalesce(q.k, 5), 0)
"""

RESUME_RANKING_FROM_SCORES = STAGE_LINE_CTES + r"""
, scores AS (SELECT doc_id, value AS score FROM parsed WHERE stage = 4 AND value IS NOT NULL AND value <> 0)
SELECT (row_number() OVER (ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank, doc_id, score FROM scores
"""
