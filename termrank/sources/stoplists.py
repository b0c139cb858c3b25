"""Stop lists: one verbatim term per line.

Entries are not trimmed, lower-cased or tokenized, so an entry with a capital or
a space can never equal a token, and the empty line is an entry. A list name
with no rows behaves as an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stop_lists(stop_lines: DataFrame) -> DataFrame:
    """``list_name, term``: one row per distinct entry of each list (``stop_lines``: list_name, line_no, line)."""
    return stop_lines.select("list_name", F.col("line").alias("term")).distinct()


def stop_terms(lists: DataFrame, list_name: str | None) -> DataFrame | None:
    """The entries of one list as a ``term`` table; None (remove nothing) when ``list_name`` is None."""
    if list_name is None:
        return None
    return lists.filter(F.col("list_name") == F.lit(list_name)).select("term")


def read_term_file(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A stop list or query stored as text, one term per line, kept verbatim (``term``)."""
    return spark.read.text(paths).select(F.col("value").alias("term"))
