"""Search requests and their query files.

* queries      ``query_id, client, stop_list, k, weighted, submitted_at``  (a request may be logged twice)
* query_lines  ``query_id, line_no, line``  one verbatim term per line of each query file
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.ranking import effective_k


def distinct_requests(queries: DataFrame) -> DataFrame:
    """One row per ``query_id`` (rows with the same id are copies of one request)."""
    return queries.dropDuplicates(["query_id"])


def query_file_lines(query_lines: DataFrame) -> DataFrame:
    """``query_id, line_no, term``: one row per line of each query file, verbatim."""
    return query_lines.dropDuplicates(["query_id", "line_no"]).select(
        "query_id", "line_no", F.col("line").alias("term")
    )


def request_settings(queries: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """``query_id, list_name, k, weighted`` per distinct request.

    ``k`` is the request's k with NULL as the default and negatives as 0.
    ``list_name`` is the stop list to remove, NULL when the request names none
    or (when ``lists`` is given) names a list that does not exist.
    """
    requests = distinct_requests(queries).select(
        "query_id", F.col("stop_list").alias("list_name"),
        effective_k(F.col("k")).alias("k"), F.coalesce(F.col("weighted"), F.lit(False)).alias("weighted"),
    )
    if lists is None:
        return requests
    known = lists.select(F.col("list_name").alias("_known")).distinct()
    return requests.join(known, requests["list_name"] == known["_known"], "left").select(
        "query_id", F.col("_known").alias("list_name"), "k", "weighted"
    )
