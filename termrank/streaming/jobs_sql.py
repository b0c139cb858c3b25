"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

After the whole input has streamed through, each job's result equals a batch
job's, so the same statements serve as their check.
"""

from termrank.plans.changes_sql import INDEX_CHANGED_CORPUS
from termrank.plans.files_sql import BATCH_SEARCH_FILES, TERM_FREQUENCY_FILES

STREAM_TERM_COUNTS = TERM_FREQUENCY_FILES

STREAM_INDEX_REFRESH = INDEX_CHANGED_CORPUS

STREAM_QUERY_ANSWERS = BATCH_SEARCH_FILES

STREAM_QUERY_LOAD = r"""
WITH r AS (
    SELECT query_id, any_value(client) AS client, any_value(submitted_at) AS ts FROM queries GROUP BY query_id
)
SELECT client, date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS n_requests FROM r GROUP BY client, date_trunc('hour', ts)
"""

STANDING_QUERY_ALERTS = r"""
WITH reqs AS (
    SELECT query_id, any_value(client) AS client, any_value(stop_list) AS stop_list FROM queries GROUP BY query_id
), terms AS (
    SELECT query_id, client, line AS term FROM reqs JOIN query_lines USING (query_id)
    WHERE line <> '' AND NOT EXISTS (FROM stop_lines s WHERE s.list_name = stop_list AND s.line = query_lines.line)
    GROUP BY ALL
), wanted AS (SELECT query_id, client, list(term) AS terms FROM terms GROUP BY ALL),
texts AS (
    SELECT change_id, any_value(name) AS doc_id,
           regexp_extract_all(replace(lower(any_value(body)), '--', ' '), '[a-z](?:[^ \t\n\r\f]*[a-z])?') AS held
    FROM corpus_changes WHERE action = 'upsert' AND body IS NOT NULL GROUP BY change_id
)
SELECT change_id, query_id, client, doc_id FROM texts JOIN wanted ON list_has_all(held, terms)
"""

STREAM_INDEX_DELTAS = r"""
WITH before AS (""" + TERM_FREQUENCY_FILES + r"""), after AS (""" + INDEX_CHANGED_CORPUS + r""")
SELECT doc_id, term, coalesce(a.tf, 0) - coalesce(b.tf, 0) AS tf_change
FROM before b FULL JOIN after a USING (doc_id, term) WHERE coalesce(a.tf, 0) <> coalesce(b.tf, 0)
"""
