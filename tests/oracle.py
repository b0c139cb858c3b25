"""Compare a Spark result with DuckDB over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["file_listing", "text_lines", "stop_lines", "queries", "query_lines", "index_lines",
          "corpus_changes", "documents"]


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or the odd-rows copy (``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    got = as_multiset(spark_rows(spark_df), digits)
    want = as_multiset(duckdb_rows(folder, sql), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
