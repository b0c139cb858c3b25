"""Answering queries against an index (jobs 4-5).

Shapes:

* query     ``[keys...,] term, query_weight``   one row per distinct verbatim query term
* matches   ``[keys...,] doc_id, term, weight, query_weight``
* scores    ``[keys...,] doc_id, score``        stage 4
* ranking   ``[keys...,] rank, doc_id, score``  stage 5

``keys`` names the columns that identify one query (for example ``query_id``),
so a whole batch of queries is answered by the same few shuffles. Query terms
are taken verbatim: no trimming, case change or tokenizing, so a query term
that is a stop word, differs in case or carries spaces matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.functions.ranking import DEFAULT_K, effective_k, ranking_order
from termrank.operators import blocks
from termrank.operators.index import (
    Corpus, corpus_counts, document_frequency, document_norms, for_split_join, n_docs_value, stored_tfidf, tfidf,
)
from termrank.operators.ordering import positions
from termrank.session import stored

# Number of buckets a hot group (one query matching very many documents) is
# split into before its top rows are picked.
SALT_BUCKETS = 32
# Up to this k, a request's best documents of all blocks are few enough for one task.
FEW = 10_000


def term_frame(spark: SparkSession, terms: Iterable[str], column: str = "term") -> DataFrame:
    """A one-column DataFrame of terms from a Python list.

    The list is held by the driver, so its size is known and bounded: it is
    marked for broadcast, and joins against it never shuffle the large side.
    """
    return F.broadcast(spark.createDataFrame([(t,) for t in terms], f"{column} string"))


def query_weights(terms: DataFrame, weighted: bool | str = False, keys: Sequence[str] = ()) -> DataFrame:
    """Collapse query lines to one row per distinct term with its weight.

    The weight is 1 by default, so repeating a term adds nothing. With
    ``weighted=True`` (or a boolean column name, per query) it is the number of
    lines equal to the term.
    """
    flag = F.lit(bool(weighted)) if isinstance(weighted, bool) else F.coalesce(F.col(weighted), F.lit(False))
    grouped = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("_lines"), F.max(flag).alias("_weighted"))
    return grouped.select(
        *keys, "term",
        F.when(F.col("_weighted"), F.col("_lines")).otherwise(F.lit(1)).cast("bigint").alias("query_weight"),
    )


def match_query(index: DataFrame, query: DataFrame) -> DataFrame:
    """Index rows whose term equals a query term exactly, with both weights.

    An inner equi-join on ``term``: the query side is small and is broadcast by
    Spark when its size allows. Any term may match; a document need not hold all.
    """
    keys = [c for c in query.columns if c not in ("term", "query_weight")]
    return index.select("doc_id", "term", "weight").join(query, "term").select(
        *keys, "doc_id", "term", "weight", "query_weight"
    )


def score_documents(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stage 4: ``sum(weight * query_weight)`` per document; NULL weights add nothing, zero totals are dropped."""
    scores = matches.groupBy(*keys, "doc_id").agg(
        F.sum(F.col("weight") * F.col("query_weight")).alias("score")
    )
    return scores.filter(F.col("score").isNotNull() & (F.col("score") != 0))


def rank_documents(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stage 5: every scored document with its 1-based position under the ranking rule.

    Order: score rounded to 12 places descending, then ``doc_id`` ascending, so
    equal scores get consecutive ranks in a defined order. Nothing is cut off.
    Positions come from a range-partitioned sort, so a query that scores very
    many documents is spread over many tasks.
    """
    ranked = positions(scores, keys, ranking_order())
    return ranked.select(*keys, "rank", "doc_id", "score")


def first_ranked(scores: DataFrame, keys: Sequence[str], k: int | Column,
                 order: Sequence[Column] | None = None, rank_name: str = "rank",
                 salt_col: str = "doc_id", buckets: int = SALT_BUCKETS,
                 max_k: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (default: the ranking rule), ranked 1..k.

    ``k`` is a number or a per-row column (for example each request's own k);
    values of 0 or less give no rows. Rows are picked in two rounds: first within
    ``(keys, bucket)``, where the bucket is a hash of ``salt_col``, then within
    ``keys`` over the survivors, so a group holding a large share of all rows is
    spread over many tasks; one bucket means that groups are small, and only the
    second round is made. The largest k (``k`` itself or ``max_k``) is a literal
    limit in the first round, by which Spark cuts every bucket in each task
    before the shuffle. With a number for ``k`` and no keys this is Spark's
    take-ordered operator.
    """
    order = list(order) if order is not None else ranking_order()
    keys = list(keys)
    if isinstance(k, int) and not keys:
        if k <= 0:
            return scores.limit(0).select(F.lit(0).alias(rank_name), *scores.columns)
        top = scores.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *scores.columns)
    limit = F.lit(max(k, 0)) if isinstance(k, int) else k
    bound = max(k, 0) if isinstance(k, int) else max_k
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    first = scores if buckets == 1 else scores.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    ).filter(F.col("_r") <= (limit if bound is None else F.lit(bound))).drop("_bucket", "_r")
    ranked = first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if bound is not None:
        ranked = ranked.filter(F.col(rank_name) <= F.lit(bound))
    return ranked.filter(F.col(rank_name) <= limit)


def largest_k(requests: DataFrame, column: str = "k") -> int:
    """The largest per-request k (0 when there are no requests): one small aggregate."""
    row = requests.agg(F.max(column)).first()
    return int(row[0]) if row and row[0] is not None else 0


def top_k(scores: DataFrame, k: int | Column = DEFAULT_K, keys: Sequence[str] = (),
          max_k: int | None = None) -> DataFrame:
    """The first k documents of each ranking: ``[keys...,] rank, doc_id, score``.

    ``k`` may be a column of per-query values (``max_k`` its largest value, if
    known); NULL means the default and values of 0 or less give no rows. Fewer
    scored documents give fewer rows.
    """
    limit = max(k, 0) if isinstance(k, int) else effective_k(k)
    picked = first_ranked(scores, keys, limit, max_k=max_k)
    return picked.select(*keys, "rank", "doc_id", "score")


def query_index(index: DataFrame, query: DataFrame | Iterable[str], k: int = DEFAULT_K,
                weighted: bool = False) -> DataFrame:
    """Jobs 4-5 for one query: its top k documents as ``rank, doc_id, score``.

    ``query`` holds one verbatim term per line (column ``term``) or is a list.
    """
    if not isinstance(query, DataFrame):
        query = term_frame(index.sparkSession, query)
    weights = query_weights(query.select("term"), weighted)
    return top_k(score_documents(match_query(index, weights)), k)


def matched_values(values: DataFrame, query: DataFrame) -> DataFrame:
    """TF-IDF rows joined to the query terms they hold.

    The rows come grouped by term, where a hot term would meet all its queries in
    one task. So rows of no query's terms are dropped in place first, and the few
    that are left are dealt out anew for a join that can split the term.
    """
    asked = query.select("term").distinct()
    return for_split_join(values.select("doc_id", "term", "tfidf").join(asked, "term", "left_semi")).join(query, "term")


def score_values(values: DataFrame, query: DataFrame, keys: Sequence[str] = (),
                 norms: DataFrame | None = None) -> DataFrame:
    """Stage 4 straight from TF-IDF rows: ``[keys...,] doc_id, score`` with ``score = sum(tfidf * qw) / norm``.

    The norm covers all of a document's terms (an aggregate over all rows), but
    only the rows of query terms are matched, summed and divided by it, so the
    full weight table is never built or shuffled. Equal to ``score_documents``
    over the normalized index up to rounding in the last bits.
    """
    if norms is None:
        norms = document_norms(values)
    sums = matched_values(values, query).groupBy(*keys, "doc_id").agg(
        F.sum(F.col("tfidf") * F.col("query_weight")).alias("_sum"))
    scored = sums.join(for_split_join(norms), "doc_id").select(*keys, "doc_id", F.try_divide(F.col("_sum"), F.col("norm")).alias("score"))
    return scored.filter(F.col("score").isNotNull() & (F.col("score") != 0))


def answer_values(values: DataFrame, query: DataFrame, requests: DataFrame, norms: DataFrame | None = None,
                  families: DataFrame | None = None) -> DataFrame:
    """``query_id, rank, doc_id, score``: the first k documents of each request, straight from TF-IDF rows.

    ``query`` holds ``query_id, term, query_weight``, ``requests`` at least ``query_id, k``.
    Scores are those of ``score_values``, but only the best of a block of documents
    leave its task, so that what is shuffled doesn't grow with requests times documents.
    """
    best = blocks.best_in_blocks(values, query, requests, norms, families).join(requests.select("query_id", "k"), "query_id")
    most = largest_k(requests)
    top = first_ranked(best, ["query_id"], F.col("k"), max_k=most, buckets=1 if most <= FEW else SALT_BUCKETS)
    return top.select("query_id", "rank", "doc_id", "score")


def corpus_values(corpus: Corpus, stopwords: DataFrame | None) -> DataFrame:
    """TF-IDF rows (``doc_id, term, tf, df, tfidf``) of a corpus with a stop list removed, over stored counts."""
    return stored_tfidf(stored(corpus_counts(corpus, stopwords), "counts"), n_docs_value(corpus))


def search(corpus: Corpus, stopwords: DataFrame | None, query: DataFrame | Iterable[str],
           k: int = DEFAULT_K, weighted: bool = False) -> DataFrame:
    """The whole run for one query: ``rank, doc_id, score`` of the top k documents of ``corpus``.

    Scores equal those of ``query_index(build_index(corpus, stopwords), ...)``;
    the plan differs: see ``score_values``.
    """
    if not isinstance(query, DataFrame):
        query = term_frame(corpus.documents.sparkSession, query)
    weights = query_weights(query.select("term"), weighted)
    counts = corpus_counts(corpus, stopwords)
    return top_k(score_values(tfidf(counts, document_frequency(counts), n_docs_value(corpus)), weights), k)
