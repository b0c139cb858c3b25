"""Ordering rules shared by every ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimal places, so that
# summation noise does not split documents whose scores are equal.
SCORE_DECIMALS = 12

# Default number of documents a search shows.
DEFAULT_K = 5


def score_key(score: str | Column) -> Column:
    """The comparison key of a score."""
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, SCORE_DECIMALS)


def ranking_order(score: str = "score", doc: str = "doc_id") -> list[Column]:
    """Best first: rounded score descending, then document id ascending (binary order)."""
    return [score_key(score).desc(), F.col(doc).asc()]


def effective_k(k: str | Column) -> Column:
    """A request's k: the default when NULL, never below 0."""
    col = F.col(k) if isinstance(k, str) else k
    return F.greatest(F.coalesce(col, F.lit(DEFAULT_K)), F.lit(0))
