"""Reference SQL (DuckDB dialect) for the jobs of ``answers``, used by the tests."""

from termrank.plans.files_sql import BATCH_SEARCH_FILES, FILE_INDEX_CTES, SCORING_CTES
from termrank.plans.similarity_sql import SIMILAR_DOCUMENT_PAIRS

_TERMS = r"regexp_extract_all(replace(lower({}), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?')"

# Answers from weighted query terms in qw(query_id, term, query_weight) and the index idx.
_ANSWERS = r"""
, scores AS (
    SELECT query_id, doc_id, sum(weight * query_weight) AS score FROM qw JOIN idx USING (term) GROUP BY query_id, doc_id HAVING sum(weight * query_weight) <> 0
), ranked AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank, doc_id, score FROM scores
)
"""

CORRECTED_QUERY_SEARCH = FILE_INDEX_CTES + r"""
, words AS (
    SELECT query_id, unnest(""" + _TERMS.format("l.term") + r""") AS word FROM qlines l JOIN reqs USING (query_id)
), unknown AS (
    SELECT DISTINCT word FROM words WHERE word NOT IN (SELECT term FROM dfs) AND word NOT IN (SELECT term FROM stop)
), fixed AS (
    SELECT word, term FROM unknown, dfs
    WHERE levenshtein(word, term) <= 2 AND 2 * levenshtein(word, term) < length(word)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY levenshtein(word, term), df DESC, term) = 1
), put_right AS (
    SELECT query_id, word, f.word IS NOT NULL AS changed, coalesce(f.term, w.word) AS term FROM words w LEFT JOIN fixed f USING (word)
), qw AS (
    SELECT query_id, term, CASE WHEN coalesce(any_value(weighted), false) THEN count(*) ELSE 1 END AS query_weight
    FROM put_right JOIN reqs USING (query_id) GROUP BY query_id, term
), n AS (
    SELECT query_id, count(DISTINCT word) FILTER (WHERE changed) AS n_corrected FROM put_right GROUP BY query_id
)""".replace("), n AS (", "), nc AS (") + _ANSWERS + r"""
SELECT query_id, rank, doc_id, score, n_corrected FROM ranked JOIN reqs USING (query_id) JOIN nc USING (query_id) WHERE rank <= greatest(coalesce(k, 5), 0)
"""

MONTHLY_SEARCH_REPLAY = FILE_INDEX_CTES + r"""
, asked AS (
    SELECT query_id, date_trunc('month', any_value(submitted_at))::DATE AS month, any_value(k) AS k, any_value(weighted) AS weighted FROM queries GROUP BY query_id
), months AS (SELECT DISTINCT month FROM asked),
state AS (
    SELECT month, name, arg_max(action, (changed_at, change_id)) AS action, arg_max(coalesce(body, ''), (changed_at, change_id)) AS body
    FROM months JOIN corpus_changes ON changed_at < month::TIMESTAMP GROUP BY month, name
), mdocs AS (
    SELECT month, doc_id FROM months, cdocs WHERE (month, doc_id) NOT IN (SELECT (month, name) FROM state)
    UNION ALL SELECT month, name FROM state WHERE action = 'upsert'
), mseg AS (
    SELECT month, doc_id, line FROM months, cseg WHERE (month, doc_id) NOT IN (SELECT (month, name) FROM state)
    UNION ALL SELECT month, name, body FROM state WHERE action = 'upsert'
), mtf AS (
    SELECT month, doc_id, term, count(*) AS tf FROM (SELECT month, doc_id, unnest(""" + _TERMS.format("line") + r""") AS term FROM mseg)
    WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL
), mn AS (SELECT month, count(*) AS n FROM mdocs GROUP BY month),
mdf AS (SELECT month, term, count(*) AS df FROM mtf GROUP BY ALL),
mvalue AS (SELECT month, doc_id, term, (1 + ln(tf)) * ln(n::DOUBLE / df) AS v FROM mtf JOIN mdf USING (month, term) JOIN mn USING (month)),
mnorm AS (SELECT month, doc_id, sqrt(sum(v * v)) AS norm FROM mvalue GROUP BY ALL),
mw AS (SELECT l.query_id, l.term, a.month, CASE WHEN coalesce(any_value(a.weighted), false) THEN count(*) ELSE 1 END AS qw
       FROM qlines l JOIN asked a USING (query_id) GROUP BY ALL),
mscore AS (SELECT query_id, month, doc_id, sum(v * qw) / nullif(any_value(norm), 0) AS score
           FROM mw JOIN mvalue USING (month, term) JOIN mnorm USING (month, doc_id) GROUP BY ALL),
mrank AS (SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank, month, doc_id, score
          FROM mscore WHERE score <> 0)
SELECT query_id, rank, month, doc_id, score FROM mrank JOIN asked USING (query_id, month) WHERE rank <= greatest(coalesce(k, 5), 0)
"""

COPY_FREE_SEARCH = FILE_INDEX_CTES.replace("WITH", "WITH RECURSIVE", 1) + SCORING_CTES + r"""
, pairs AS (""" + SIMILAR_DOCUMENT_PAIRS + r"""),
ways AS (SELECT doc_a AS a, doc_b AS b FROM pairs UNION SELECT doc_b, doc_a FROM pairs UNION SELECT doc_id, doc_id FROM cdocs),
reach(a, b) AS (SELECT a, b FROM ways UNION SELECT r.a, w.b FROM reach r JOIN ways w ON r.b = w.a),
family AS (SELECT a AS doc_id, min(b) AS family, count(*) AS family_size FROM reach GROUP BY a),
firsts AS (
    SELECT query_id, doc_id, score, family_size FROM scores JOIN family USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY query_id, family ORDER BY round(score, 12) DESC, doc_id) = 1
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank FROM firsts
)
SELECT query_id, rank, doc_id, score, family_size FROM placed JOIN reqs USING (query_id) WHERE rank <= greatest(coalesce(k, 5), 0)
"""

SEARCH_WITH_SNIPPETS = FILE_INDEX_CTES + r"""
, answers AS MATERIALIZED (""" + BATCH_SEARCH_FILES + r"""),
asked AS MATERIALIZED (
    SELECT DISTINCT query_id, l.term FROM qlines l JOIN reqs r USING (query_id)
    WHERE NOT EXISTS (FROM stop_lines s WHERE s.list_name = r.stop_list AND s.line = l.term)
), held AS MATERIALIZED (
    SELECT DISTINCT doc_id, "offset", line, unnest(""" + _TERMS.format("line") + r""") AS term FROM seg
), fits AS (
    SELECT query_id, rank, doc_id, score, "offset", line, count(*) AS n_terms
    FROM answers JOIN asked USING (query_id) JOIN held USING (doc_id, term) GROUP BY ALL
)
FROM fits QUALIFY row_number() OVER (PARTITION BY query_id, doc_id ORDER BY n_terms DESC, "offset") = 1
"""

PHRASE_SEARCH = FILE_INDEX_CTES + r"""
, phrases AS (
    SELECT query_id, flatten(list(""" + _TERMS.format("term") + r""" ORDER BY line_no)) AS words FROM qlines JOIN reqs USING (query_id) GROUP BY query_id
), texts AS (
    SELECT doc_id, flatten(list(""" + _TERMS.format("line") + r""" ORDER BY "offset")) AS words FROM seg GROUP BY doc_id
), wanted AS MATERIALIZED (SELECT query_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM phrases),
held AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
found AS (
    SELECT query_id, doc_id, position - at_word + 1 AS first_word FROM wanted JOIN held USING (word)
    GROUP BY query_id, doc_id, position - at_word, n HAVING count(*) = n
)
SELECT query_id, doc_id, count(*) AS n_matches, min(first_word) AS first_match FROM found GROUP BY query_id, doc_id
"""

EXPANDED_QUERY_SEARCH = FILE_INDEX_CTES + SCORING_CTES + r"""
, own AS (FROM qw SEMI JOIN reqs USING (query_id)),
feedback AS (SELECT query_id, doc_id, count(*) OVER (PARTITION BY query_id) AS n FROM ranked WHERE rank <= 5),
strengths AS (SELECT query_id, term, sum(weight) / any_value(n) AS strength FROM feedback JOIN idx USING (doc_id) GROUP BY ALL HAVING sum(weight) > 0),
added AS (
    SELECT query_id, term, strength FROM strengths ANTI JOIN own USING (query_id, term)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(strength, 12) DESC, term) <= 10
), extended AS (SELECT query_id, term, query_weight::DOUBLE AS qw FROM own UNION ALL FROM added),
again AS (SELECT query_id, doc_id, sum(weight * qw) AS score FROM extended JOIN idx USING (term) GROUP BY ALL HAVING sum(weight * qw) <> 0),
placed AS (SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank FROM again)
SELECT query_id, rank, doc_id, score FROM placed JOIN reqs USING (query_id) WHERE rank <= greatest(coalesce(k, 5), 0)
"""
