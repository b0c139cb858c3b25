"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termrank.session import fresh_dir


class Scratch:
    """Tables that one run writes below the shared folder, to cut lineage and to give joins measured sizes.

    A stored table survives the loss of executors. ``drop`` removes tables of
    this run that nothing reads any more; the rest stay for the lazy result.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self.made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name not in self.made:
                raise ValueError(f"{name} was not written by this run")
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(name)
