"""Approximate summaries of a corpus, for capacity planning and monitoring.

* ``vocabulary_size``   HyperLogLog++ distinct count of terms (``approx_count_distinct``)
* ``frequent_terms``    terms making up at least a given share of all occurrences (exact shares)
* ``length_quantiles``  quantiles of document length (``percentile_approx``)

Each is an aggregate with a map-side step: tasks build small partial states
(a sketch, or one count per distinct term) and only those are shuffled, so the
tokens themselves never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct count: a 2% error is four standard deviations.
VOCABULARY_RSD = 0.005

# Accuracy of the quantile sketch: the rank error is at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def vocabulary_size(tokens: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """One row ``n_terms``: the estimated number of distinct terms among ``tokens``."""
    return tokens.agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("n_terms"))


def frequent_terms(tokens: DataFrame, min_share: float = 0.001) -> DataFrame:
    """``term, share`` for every term with at least ``min_share`` of all occurrences.

    Occurrences are counted per term with a map-side partial count, so each
    task ships at most one row per distinct term it saw; the shares are exact.
    """
    total = tokens.agg(F.count(F.lit(1))).scalar()
    counts = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("_cf"))
    frequent = counts.filter(F.col("_cf") >= F.lit(min_share) * total)
    return frequent.select("term", (F.col("_cf") / total).alias("share"))


def length_quantiles(lengths: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``p, value``: approximate quantiles of the ``length`` column."""
    probs = list(probabilities)
    q = lengths.agg(F.percentile_approx("length", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(F.explode(pairs).alias("_r")).select(
        F.col("_r.p").cast("double").alias("p"), F.col("_r.value").cast("bigint").alias("value"))
