"""From raw documents to training shards, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes each stage's result as Parquet in the shared folder and reads it
back as the next stage's input, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.decontamination import decontaminate
from termrank.llm.mixing import mix_sources
from termrank.llm.near_duplicates import near_duplicates
from termrank.llm.quality_rules import judge_quality
from termrank.llm.scratch import Scratch
from termrank.llm.sharding import with_shard
from termrank.sources.tables import read_table


def keep_usual_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).filter("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies, with the smallest id; a NULL id only where the group has no other.

    Rows are told apart by a number of their own, as ids can repeat with the same or another text.
    """
    scratch = Scratch(spark, "copies")
    # Stored, so that a row has the same number whenever it is read.
    rows = scratch.store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id"), "text")
    copies = near_duplicates(keyed).filter(~F.col("kept")).select("doc_id._row")
    return rows.join(scratch.store(copies, "copies"), "_row", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the test items; ``n_chars`` follows the text."""
    clean = decontaminate(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that source shares flatten, in random order."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the number of their shard."""
    return with_shard(docs)


STAGES = [
    ("quality rules", keep_usual_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    scratch, docs = Scratch(spark, "pipeline"), read_table(spark, folder, "documents")
    for at, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage-{at}")
        if at:
            scratch.drop(f"stage-{at - 1}")
    return docs
