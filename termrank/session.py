"""Session helpers: a local session for command-line use and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "termrank",
                  memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or store intermediate tables write below it, so the
    data survives the loss of an executor. The folder must be set by the
    cluster (or by the caller); no machine-local fallback is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """``df`` written once below the shared folder and read from there, so that no later use computes it again.

    Columns are stored compressed, which takes a fraction of the disk of a checkpoint's rows.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path`` (any Hadoop-supported store) and the path on it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Base names of what lies directly in the folder ``path``; none if it does not exist."""
    fs, hadoop_path = _located(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` in full: with its file system, and from the root if it was relative."""
    fs, hadoop_path = _located(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job finished writing ``path`` (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
