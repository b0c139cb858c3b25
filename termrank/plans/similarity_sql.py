"""Reference SQL (DuckDB dialect) for the exact similarity jobs, stated as plain all-pairs joins."""

from termrank.plans.files_sql import FILE_INDEX_CTES

_VECTORS = r"""
, v AS (SELECT doc_id, term, weight FROM idx WHERE weight IS NOT NULL)
"""

MORE_LIKE_THIS = FILE_INDEX_CTES + _VECTORS + r"""
, target AS (SELECT min(doc_id) AS d FROM docs),
sims AS (
    SELECT b.doc_id, sum(a.weight * b.weight) AS similarity
    FROM v a JOIN v b ON a.term = b.term
    WHERE a.doc_id = (SELECT d FROM target) AND b.doc_id <> a.doc_id
    GROUP BY b.doc_id HAVING sum(a.weight * b.weight) > 0
)
SELECT (row_number() OVER (ORDER BY round(similarity, 12) DESC, doc_id))::INTEGER AS rank, doc_id, similarity
FROM sims ORDER BY rank LIMIT 10
"""

SIMILAR_DOCUMENT_PAIRS = FILE_INDEX_CTES + _VECTORS + r"""
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS similarity
FROM v a JOIN v b ON a.term = b.term AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id HAVING round(sum(a.weight * b.weight), 12) >= 0.9
"""

NEAR_DUPLICATE_DOCUMENTS = FILE_INDEX_CTES + r"""
, sz AS (SELECT doc_id, count(*) AS s FROM tf GROUP BY doc_id),
sh AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS c
    FROM tf a JOIN tf b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY a.doc_id, b.doc_id
)
SELECT doc_a, doc_b, c / (sa.s + sb.s - c) AS jaccard
FROM sh JOIN sz sa ON sa.doc_id = doc_a JOIN sz sb ON sb.doc_id = doc_b
WHERE c / (sa.s + sb.s - c) >= 0.9
"""
