"""Reference SQL (DuckDB dialect) for the corpus-folder jobs, used by the tests as an independent check.

Each constant is one complete query over views named like the tables
(``file_listing``, ``text_lines``, ``stop_lines``, ``queries``, ``query_lines``).
They state the same definitions as the Spark jobs in plain SQL, in one pass and
without any of the jobs' physical choices. DuckDB's ``log`` is base 10, so
``ln`` is used; ``nullif`` turns a zero norm into a NULL weight.
"""

# The file corpus as documents (cdocs) and text segments (cseg).
FILE_CORPUS_CTES = r"""
WITH docs AS (
    SELECT path, name AS doc_id FROM file_listing
    WHERE path = '/data/corpus/' || name AND strpos(name, '/') = 0
      AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
), lines AS (
    SELECT path, "offset", any_value(line) AS line FROM text_lines GROUP BY path, "offset"
), seg AS (
    SELECT d.doc_id, l."offset", l.line FROM lines l JOIN docs d USING (path)
), cdocs AS (
    SELECT doc_id FROM docs
), cseg AS (
    SELECT doc_id, line FROM seg
)
"""

# Tokens, the sw_main stop list and the index of the corpus in cdocs/cseg; requests and query lines.
INDEX_CTES = r"""
, tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(replace(lower(line), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?')) AS term
    FROM cseg
), stop AS (
    SELECT DISTINCT line AS term FROM stop_lines WHERE list_name = 'sw_main'
), kept AS (
    SELECT t.doc_id, t.term FROM tokens t ANTI JOIN stop s ON t.term = s.term
), tf AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM kept GROUP BY doc_id, term
), n AS (
    SELECT count(*)::BIGINT AS n FROM cdocs
), dfs AS (
    SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term
), tfidf AS (
    SELECT doc_id, term, tf, df, (1 + ln(tf)) * ln((SELECT n FROM n)::DOUBLE / df) AS tfidf
    FROM tf JOIN dfs USING (term)
), norms AS (
    SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM tfidf GROUP BY doc_id
), idx AS (
    SELECT doc_id, term, tf, df, tfidf, tfidf / nullif(norm, 0) AS weight FROM tfidf JOIN norms USING (doc_id)
), reqs AS (
    SELECT query_id, any_value(stop_list) AS stop_list, any_value(k) AS k, any_value(weighted) AS weighted
    FROM queries GROUP BY query_id
), qlines AS (
    SELECT query_id, line_no, any_value(line) AS term FROM query_lines GROUP BY query_id, line_no
)
"""

FILE_INDEX_CTES = FILE_CORPUS_CTES + INDEX_CTES

READ_CORPUS_FILES = FILE_INDEX_CTES + r"""
SELECT d.doc_id, coalesce(string_agg(s.line, chr(10) ORDER BY s."offset"), '') AS text
FROM docs d LEFT JOIN seg s USING (doc_id) GROUP BY d.doc_id
"""

TOKENIZE_LINES = FILE_INDEX_CTES + "SELECT doc_id, term FROM tokens"

READ_STOP_LISTS = "SELECT DISTINCT list_name, line AS term FROM stop_lines"

REMOVE_STOPWORDS = FILE_INDEX_CTES + "SELECT doc_id, term FROM kept"

TERM_FREQUENCY_FILES = FILE_INDEX_CTES + "SELECT doc_id, term, tf FROM tf"

CORPUS_SIZE_FILES = FILE_INDEX_CTES + "SELECT n AS n_docs FROM n"

DOCUMENT_FREQUENCY_FILES = FILE_INDEX_CTES + "SELECT term, df FROM dfs"

TFIDF_FILES = FILE_INDEX_CTES + "SELECT doc_id, term, tfidf FROM tfidf"

DOCUMENT_NORMS_FILES = FILE_INDEX_CTES + "SELECT doc_id, norm FROM norms"

L2_NORMALIZE_FILES = FILE_INDEX_CTES + "SELECT doc_id, term, weight FROM idx"

BUILD_INDEX_FILES = FILE_INDEX_CTES + "SELECT doc_id, term, tf, df, tfidf, weight FROM idx"

# Query weights per query file: 1, or the line count when its request is weighted.
SCORING_CTES = r"""
, qw AS (
    SELECT l.query_id, l.term,
           CASE WHEN coalesce(any_value(r.weighted), false) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qlines l LEFT JOIN reqs r USING (query_id) GROUP BY l.query_id, l.term
), matched AS (
    SELECT q.query_id, i.doc_id, i.term, i.weight, q.query_weight FROM qw q JOIN idx i USING (term)
), scores AS (
    SELECT query_id, doc_id, sum(weight * query_weight) AS score FROM matched GROUP BY query_id, doc_id
    HAVING sum(weight * query_weight) IS NOT NULL AND sum(weight * query_weight) <> 0
), ranked AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank,
           doc_id, score FROM scores
)
"""

QUERY_WEIGHTS = FILE_INDEX_CTES + SCORING_CTES + "SELECT query_id, term, query_weight FROM qw"

MATCH_QUERY = FILE_INDEX_CTES + SCORING_CTES + "SELECT query_id, doc_id, term, weight, query_weight FROM matched"

SCORE_DOCUMENTS = FILE_INDEX_CTES + SCORING_CTES + "SELECT query_id, doc_id, score FROM scores"

RANK_DOCUMENTS = FILE_INDEX_CTES + SCORING_CTES + "SELECT query_id, rank, doc_id, score FROM ranked"

TOP_K = FILE_INDEX_CTES + SCORING_CTES + r"""
SELECT r.query_id, r.rank, r.doc_id, r.score
FROM ranked r JOIN reqs q USING (query_id)
WHERE r.rank <= greatest(coalesce(q.k, 5), 0)
"""

# One index per stop list named in ``req(query_id, lst, k, weighted)``; lst '' means no list.
LIST_INDEX_CTES = r"""
, used AS (SELECT DISTINCT lst FROM req),
entries AS (SELECT DISTINCT list_name AS lst, line AS term FROM stop_lines),
lkept AS (
    SELECT u.lst, t.doc_id, t.term FROM tokens t CROSS JOIN used u
    ANTI JOIN entries e ON e.lst = u.lst AND e.term = t.term
), ltf AS (SELECT lst, doc_id, term, count(*)::BIGINT AS tf FROM lkept GROUP BY ALL),
ldf AS (SELECT lst, term, count(*)::BIGINT AS df FROM ltf GROUP BY ALL),
lval AS (
    SELECT lst, doc_id, term, (1 + ln(tf)) * ln((SELECT n FROM n)::DOUBLE / df) AS tfidf
    FROM ltf JOIN ldf USING (lst, term)
), lnorm AS (SELECT lst, doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM lval GROUP BY ALL),
lidx AS (SELECT lst, doc_id, term, tfidf / nullif(norm, 0) AS weight FROM lval JOIN lnorm USING (lst, doc_id))
"""

# Per-request weights of the verbatim query lines, for ``req``.
REQUEST_WEIGHT_CTES = r"""
, qw AS (
    SELECT l.query_id, r.lst, r.k, l.term,
           CASE WHEN any_value(r.weighted) THEN count(*) ELSE 1 END::BIGINT AS query_weight
    FROM qlines l JOIN req r USING (query_id) GROUP BY l.query_id, r.lst, r.k, l.term
)
"""

# Scores and rankings of ``qw(query_id, lst, k, term, query_weight)`` against ``lidx``.
LIST_RANKING_CTES = r"""
, scores AS (
    SELECT q.query_id, q.lst, q.k, i.doc_id, sum(i.weight * q.query_weight) AS score
    FROM qw q JOIN lidx i ON i.lst = q.lst AND i.term = q.term
    GROUP BY q.query_id, q.lst, q.k, i.doc_id
    HAVING sum(i.weight * q.query_weight) IS NOT NULL AND sum(i.weight * q.query_weight) <> 0
), ranked AS (
    SELECT query_id, lst, k,
           (row_number() OVER (PARTITION BY query_id, lst ORDER BY round(score, 12) DESC, doc_id))::INTEGER AS rank,
           doc_id, score FROM scores
)
"""

# Requests with their own stop list (NULL or unknown: none), k and weighting.
OWN_LIST_REQUEST_CTES = r"""
, known AS (SELECT DISTINCT list_name FROM stop_lines),
req AS (
    SELECT r.query_id, coalesce(k.list_name, '') AS lst, greatest(coalesce(r.k, 5), 0) AS k,
           coalesce(r.weighted, false) AS weighted
    FROM reqs r LEFT JOIN known k ON r.stop_list = k.list_name
)
"""

BATCH_SEARCH_FILES = (FILE_INDEX_CTES + OWN_LIST_REQUEST_CTES + LIST_INDEX_CTES + REQUEST_WEIGHT_CTES
                      + LIST_RANKING_CTES + "SELECT query_id, rank, doc_id, score FROM ranked WHERE rank <= k")
