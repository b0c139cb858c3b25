"""Tables replaced by writing a new version next to the old ones.

A stored table at ``path`` is a set of versions ``path/version=<n>``. Writing a
table adds a version above all that were begun; readers take the highest one
that was finished. Nothing is deleted, so a reader never sees a half-replaced
table and a failed write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termrank.session import is_complete, names_in


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions begun at ``path``, highest first."""
    names = (name.removeprefix("version=") for name in names_in(spark, path) if name.startswith("version="))
    return sorted((int(name) for name in names if name.isdigit()), reverse=True)


def latest_version_number(spark: SparkSession, path: str) -> int:
    """The highest finished version; 0 if there is none."""
    finished = (n for n in _versions(spark, path) if is_complete(spark, f"{path.rstrip('/')}/version={n}"))
    return next(finished, 0)


def write_version(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version of the table at ``path``; returns the version number."""
    version = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")
    return version


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The highest version of the table at ``path``."""
    version = latest_version_number(spark, path)
    if version == 0:
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")
