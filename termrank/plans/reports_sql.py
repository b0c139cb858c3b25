"""Reference SQL (DuckDB dialect) for the corpus audits and profiles, used by the tests."""

from termrank.plans.files_sql import FILE_INDEX_CTES

_TEXTS = r"""
, texts AS (
    SELECT d.doc_id, coalesce(string_agg(s.line, chr(10) ORDER BY s."offset"), '') AS text
    FROM docs d LEFT JOIN seg s USING (doc_id) GROUP BY d.doc_id
)
"""

CORPUS_VOCABULARY_SUMMARY = FILE_INDEX_CTES + r"""
SELECT (SELECT n FROM n) AS n_docs,
       (SELECT count(*) FROM tokens)::BIGINT AS n_tokens,
       (SELECT count(*) FROM kept)::BIGINT AS n_kept,
       (SELECT count(DISTINCT term) FROM kept)::BIGINT AS n_terms,
       ((SELECT n FROM n) - (SELECT count(DISTINCT doc_id) FROM kept))::BIGINT AS n_empty_docs
"""

TOP_TERMS_BY_DF = FILE_INDEX_CTES + r"""
SELECT (row_number() OVER (ORDER BY df DESC, term))::INTEGER AS rank, term, df,
       ln((SELECT n FROM n)::DOUBLE / df) AS idf
FROM dfs ORDER BY rank LIMIT 100
"""

DOCUMENT_KEYWORDS = FILE_INDEX_CTES + r"""
SELECT doc_id, rank, term, weight FROM (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 12) DESC, term))::INTEGER AS rank,
           term, weight
    FROM idx WHERE weight IS NOT NULL AND weight > 0
) WHERE rank <= 10
"""

STOPWORD_HIT_RATE = FILE_INDEX_CTES + r"""
, cf AS (SELECT term, count(*) AS cf FROM tokens GROUP BY term),
ent AS (SELECT DISTINCT list_name, line AS term FROM stop_lines),
tot AS (SELECT count(*)::BIGINT AS n FROM tokens)
SELECT e.list_name, (SELECT n FROM tot) AS n_tokens, coalesce(sum(cf.cf), 0)::BIGINT AS n_removed,
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE coalesce(sum(cf.cf), 0) / (SELECT n FROM tot) END AS removed_share,
       count(*)::BIGINT AS n_entries, count(cf.cf)::BIGINT AS n_live
FROM ent e LEFT JOIN cf USING (term) GROUP BY e.list_name
"""

EMPTY_DOCUMENTS = FILE_INDEX_CTES + _TEXTS + r"""
SELECT t.doc_id,
       CASE WHEN t.text = '' THEN 'no_text'
            WHEN t.doc_id NOT IN (SELECT doc_id FROM tokens) THEN 'no_tokens'
            ELSE 'only_stop_words' END AS reason,
       length(t.text)::BIGINT AS n_chars
FROM texts t WHERE t.doc_id NOT IN (SELECT doc_id FROM tf)
"""

ZERO_NORM_DOCUMENTS = FILE_INDEX_CTES + r"""
SELECT doc_id, count(*)::BIGINT AS n_terms FROM tfidf GROUP BY doc_id HAVING sqrt(sum(tfidf * tfidf)) = 0
"""

DUPLICATE_TEXT_GROUPS = FILE_INDEX_CTES + _TEXTS + r"""
SELECT doc_id, group_id, group_size FROM (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS group_id, count(*) OVER (PARTITION BY text)::BIGINT AS group_size
    FROM texts
) WHERE group_size >= 2
"""

LISTING_RECONCILIATION = r"""
WITH lst AS (SELECT path, name FROM file_listing),
lp AS (
    SELECT path, count(DISTINCT "offset") AS n_lines, count(*) - count(DISTINCT "offset") AS n_repeated
    FROM text_lines GROUP BY path
), allp AS (SELECT path FROM lst UNION SELECT path FROM lp)
SELECT a.path,
       CASE WHEN l.path IS NULL THEN 'unlisted'
            WHEN starts_with(l.name, '_') OR starts_with(l.name, '.') THEN 'hidden'
            WHEN starts_with(a.path, '/data/corpus/') AND strpos(substr(a.path, 14), '/') > 0 THEN 'nested'
            WHEN lp.path IS NULL THEN 'empty'
            ELSE 'document' END AS status,
       coalesce(lp.n_lines, 0)::BIGINT AS n_lines, coalesce(lp.n_repeated, 0)::BIGINT AS n_repeated
FROM allp a LEFT JOIN lst l USING (path) LEFT JOIN lp USING (path)
"""

BASE_NAME_COLLISIONS = r"""
SELECT name, count(*)::BIGINT AS n_paths,
       bool_or(path = '/data/corpus/' || name AND strpos(name, '/') = 0
               AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')) AS in_corpus
FROM file_listing GROUP BY name HAVING count(*) >= 2
"""

AT_SIGN_TERMS = FILE_INDEX_CTES + r"""
SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS total_tf FROM tf WHERE contains(term, '@') GROUP BY term
"""

DOCUMENT_PROFILES = FILE_INDEX_CTES + _TEXTS + r"""
, nt AS (SELECT doc_id, count(*) AS c FROM tokens GROUP BY doc_id),
nk AS (SELECT doc_id, count(*) AS c FROM kept GROUP BY doc_id),
nf AS (SELECT doc_id, count(*) AS c FROM tf GROUP BY doc_id)
SELECT t.doc_id, length(t.text)::BIGINT AS n_chars, coalesce(nt.c, 0)::BIGINT AS n_tokens,
       coalesce(nk.c, 0)::BIGINT AS n_kept, coalesce(nf.c, 0)::BIGINT AS n_terms, norms.norm
FROM texts t LEFT JOIN nt USING (doc_id) LEFT JOIN nk USING (doc_id) LEFT JOIN nf USING (doc_id)
LEFT JOIN norms USING (doc_id)
"""

INDEX_SIZE_BY_STOP_LIST = FILE_INDEX_CTES + r"""
, lists AS (SELECT NULL::VARCHAR AS list_name UNION ALL SELECT DISTINCT list_name FROM stop_lines),
entries AS (SELECT DISTINCT list_name, line AS term FROM stop_lines),
utf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM tokens GROUP BY doc_id, term),
udf AS (SELECT term, count(*)::BIGINT AS df FROM utf GROUP BY term),
uval AS (SELECT doc_id, term, (1 + ln(tf)) * ln((SELECT n FROM n)::DOUBLE / df) AS tfidf FROM utf JOIN udf USING (term)),
kept_rows AS (
    SELECT l.list_name, v.doc_id, v.term, v.tfidf FROM uval v CROSS JOIN lists l
    WHERE l.list_name IS NULL OR NOT EXISTS (SELECT 1 FROM entries e WHERE e.list_name = l.list_name AND e.term = v.term)
), per_doc AS (
    SELECT list_name, doc_id, count(*) AS r, sum(tfidf * tfidf) AS sq FROM kept_rows GROUP BY list_name, doc_id
)
SELECT p.list_name, (SELECT n FROM n) AS n_docs, sum(p.r)::BIGINT AS n_rows,
       (SELECT count(DISTINCT k.term) FROM kept_rows k WHERE k.list_name IS NOT DISTINCT FROM p.list_name)::BIGINT AS n_terms,
       count(*)::BIGINT AS n_docs_with_terms, count(*) FILTER (WHERE p.sq = 0)::BIGINT AS n_zero_norm
FROM per_doc p GROUP BY p.list_name
"""
