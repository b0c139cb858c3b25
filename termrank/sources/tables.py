"""Named Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Session setting: partitions to deal the rows of a table out to before heavy work on each row.
INPUT_PARTITIONS = "spark.termrank.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt out to as many partitions as the session sets in ``INPUT_PARTITIONS``; unchanged if it sets none.

    Worth its shuffle for a table in one small file, which a single task would
    read. Tables of many files need none.
    """
    want = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(want)) if want else df
