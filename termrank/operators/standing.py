"""Standing queries: which of many saved queries does a new text satisfy?

A query is satisfied by a text that holds all its terms. Each query is filed under
one of its terms, the one that the fewest queries share, so a text is compared only
with queries whose rarest term it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.terms import terms_of


def file_queries(query_terms: DataFrame) -> DataFrame:
    """``key, query_id, terms`` from distinct ``query_id, term`` rows; a query without terms is left out.

    Ties between equally rare terms go to the longer one, then to the smaller one in binary order.
    """
    shared = query_terms.groupBy("term").agg(F.count("*").alias("n"))
    best_key = F.min(F.struct("n", (-F.char_length("term")).alias("_length"), "term"))
    return query_terms.join(shared, "term").groupBy("query_id").agg(best_key.alias("_best"), F.collect_set("term").alias("terms")).select(
        F.col("_best.term").alias("key"), "query_id", "terms")


def satisfied(texts: DataFrame, filed: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` without the text, once for every query in ``filed`` whose terms it all holds, with ``query_id``."""
    held = texts.withColumn("_held", F.array_distinct(terms_of(F.col(text_col)))).drop(text_col)
    met = held.withColumn("key", F.explode("_held")).join(filed, "key")
    return met.filter(F.size(F.array_except("terms", "_held")) == 0).drop("key", "terms", "_held")
