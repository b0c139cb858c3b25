"""Mixing sources to target weights by Poisson replication.

Every document is repeated a number of times that follows a Poisson distribution
with its source's repetition rate as the mean. The number is read off the
inverse distribution at a hash of the document, so it never depends on the
order or the partitioning of the rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Without given weights a source counts with its size to this power: small sources are repeated, large ones thinned.
FLATTENING = 0.7


def poisson_steps(rate: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... as far as the probability of k matters in a 53-bit fraction."""
    steps: list[float] = []
    share, k = 1.0, 0
    while rate > 0 and (k <= rate or share > 2**-60):
        share = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append((steps[-1] if steps else 0.0) + share)
        k += 1
    return steps


@F.pandas_udf(ArrayType(DoubleType()))
def _steps(rates: pd.Series) -> pd.Series:
    return rates.map(poisson_steps)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", size_col: str = "text",
                     flattening: float = FLATTENING) -> DataFrame:
    """``source, size, rate``: how often a source's documents are to appear on average.

    ``weights`` (``source, weight``) gives the target share of the bytes of each
    source, in any unit; sources it does not name get none. The total size stays
    as it is. NULL is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(size_col), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["_source"]), "left").drop("_source").fillna(0.0, ["weight"])
    whole = weighted.agg(F.sum("size").alias("_size"), F.sum("weight").alias("_weight"))
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("_size"), F.col("_weight") * F.col("size")), F.lit(0.0))
    return weighted.join(F.broadcast(whole)).select("source", "size", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", seed: int = 0, flattening: float = FLATTENING) -> DataFrame:
    """``docs`` with every row repeated by its source's rate, in a random order over the whole result.

    The column ``copy`` numbers a document's repetitions from 1 and replaces one
    of that name. Rows that agree in id and text are repeated equally often. An
    empty table stays empty.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rates = repetition_rates(docs, weights, source_col, text_col, flattening)
    # Stored, the table has a measured size: Spark sends it to all tasks if it is small and else splits hot sources.
    steps = scratch.store(rates.select(F.col("source").alias("_source"), _steps("rate").alias("_steps")), "steps")
    document = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    fraction = (F.shiftrightunsigned("_document", 11) + F.lit(0.5)) / F.lit(float(2**53))
    columns = [F.col(c) for c in docs.columns if c != "copy"]
    drawn = docs.withColumn("_document", document).join(steps, docs[source_col].eqNullSafe(steps["_source"])).withColumn(
        "_fraction", fraction)
    counted = drawn.withColumn("_count", F.size(F.filter("_steps", lambda step: step < F.col("_fraction"))))
    repeated = counted.filter(F.col("_count") > 0).select(*columns, "_document", F.explode(F.sequence(F.lit(1), "_count")).alias("copy"))
    placed = repeated.withColumn("_place", F.xxhash64(F.lit(seed + 1), "_document", "copy"))
    return placed.repartition("_place").sortWithinPartitions("_place").drop("_place", "_document")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table with flattened source shares, in training order."""
    return mix_sources(read_table(spark, folder, "documents"))
