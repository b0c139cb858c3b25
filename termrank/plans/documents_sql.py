"""Reference SQL (DuckDB dialect) for the jobs over the ``documents`` table, used by the tests."""

DOCUMENT_INDEX_CTES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(replace(lower(text), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?')) AS term
    FROM documents
), stop AS (
    SELECT unnest(['the', 'and', 'of', 'to', 'a', 'in', 'is', 'that', 'it', 'was',
                   'for', 'on', 'with', 'this', 'as', 'be', 'are', 'by', 'from', 'at']) AS term
), kept AS (
    SELECT t.doc_id, t.term FROM tokens t ANTI JOIN stop s ON t.term = s.term
), tf AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM kept GROUP BY doc_id, term
), n AS (
    SELECT count(*)::BIGINT AS n FROM documents
), dfs AS (
    SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term
), tfidf AS (
    SELECT doc_id, term, tf, df, (1 + ln(tf)) * ln((SELECT n FROM n)::DOUBLE / df) AS tfidf
    FROM tf JOIN dfs USING (term)
), norms AS (
    SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM tfidf GROUP BY doc_id
), idx AS (
    SELECT doc_id, term, tf, df, tfidf, tfidf / nullif(norm, 0) AS weight FROM tfidf JOIN norms USING (doc_id)
)
"""

TOKENIZE_DOCUMENTS = DOCUMENT_INDEX_CTES + "SELECT doc_id, term FROM tokens"

TERM_FREQUENCY_DOCUMENTS = DOCUMENT_INDEX_CTES + "SELECT doc_id, term, tf FROM tf"

BUILD_INDEX_DOCUMENTS = DOCUMENT_INDEX_CTES + "SELECT doc_id, term, tf, df, tfidf, weight FROM idx"

SEARCH_DOCUMENTS = DOCUMENT_INDEX_CTES + r"""
, scores AS (
    SELECT doc_id, sum(weight) AS score FROM idx WHERE term IN ('thanea', 'eriner', 'estion')
    GROUP BY doc_id HAVING sum(weight) IS NOT NULL AND sum(weight) <> 0
)
SELECT (row_number() OVER (ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores ORDER BY rank LIMIT 5
"""
