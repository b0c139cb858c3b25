"""Building the term-document index (jobs 1-3).

Shapes (key columns first):

* tokens   ``doc_id, term``                 one row per kept token occurrence
* counts   ``doc_id, term, tf``             stage 1
* df       ``term, df``                     documents per term
* tfidf    ``doc_id, term, tfidf``          stage 2, ``(1 + ln tf) * ln(N / df)``
* norms    ``doc_id, norm``                 Euclidean length of a document's TF-IDF vector
* index    ``doc_id, term, weight``         stage 3, ``tfidf / norm`` (NULL when norm is 0)

Skew: one document or one term may hold a large share of all rows. Every
grouping here is an aggregate with a map-side partial step (counts, df and norms
shrink before their shuffle). Two joins put a per-term or per-document value back
onto the rows. Whole indexes store their counts first, so that the values are
known before the join and are sent to every task if they are few enough
(``for_known_join``); the rows are then never shuffled again. If not, adaptive
execution splits a hot key's rows over several tasks, but only where both sides
are shuffled for the join alone; ``for_split_join`` sees to that, since the
values come out of an aggregate already grouped by the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.functions.terms import terms_of
from termrank.session import stored

# Per-term or per-document values of up to this many rows (some 100 MB) are sent to every task.
MOST_SENT = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """A collection of documents.

    ``documents`` has one row per document (``doc_id``); its row count is N, so
    documents without any term still count. ``segments`` holds the text as
    ``doc_id, offset, text`` pieces that are tokenized independently: lines of a
    file, or the whole text of a table row. No term spans two segments, because
    the pieces are separated by a line break, which separates terms. ``offset``
    orders the pieces of one document; it may be NULL when order is not needed.

    ``parts`` are the same segments in several tables that have no document in
    common. Each is counted on its own, so a table whose documents lie whole in
    one partition each is counted without another shuffle.
    """

    documents: DataFrame
    segments: DataFrame
    parts: tuple[DataFrame, ...] = ()

    @classmethod
    def from_parts(cls, documents: DataFrame, parts: Sequence[DataFrame]) -> "Corpus":
        """A corpus whose segments are those of all ``parts``."""
        return cls(documents, reduce(DataFrame.unionByName, parts), tuple(parts))

    @classmethod
    def from_table(cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> "Corpus":
        """A corpus of one segment per row; a NULL text is an empty document."""
        documents = checked_documents(docs.select(F.col(id_col).alias("doc_id")))
        segments = docs.select(
            F.col(id_col).alias("doc_id"),
            F.lit(0).cast("bigint").alias("offset"),
            F.col(text_col).alias("text"),
        )
        return cls(documents, segments)


def checked_documents(documents: DataFrame) -> DataFrame:
    """The document ids, failing the job if one is NULL or repeated.

    The check is part of the plan (a distinct over the ids only), so it costs no
    separate pass and never brings ids to the driver.
    """
    grouped = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_copies"))
    bad = F.col("doc_id").isNull() | (F.col("_copies") > 1)
    message = F.concat(F.lit("corpus document id is NULL or repeated: "), F.coalesce(F.col("doc_id").cast("string"), F.lit("NULL")))
    return grouped.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).select("doc_id")


def tokenize(corpus: Corpus | DataFrame) -> DataFrame:
    """One ``doc_id, term`` row per token occurrence (a multiset; no stemming)."""
    segments = corpus.segments if isinstance(corpus, Corpus) else corpus
    # Document ids are never NULL (see checked_documents); saying so here keeps the
    # filters Spark infers identical in every branch that reads the tokens, so
    # their shuffles are shared.
    segments = segments.filter(F.col("doc_id").isNotNull())
    return segments.select("doc_id", F.explode(terms_of(F.col("text"))).alias("term"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens exactly equal (binary, case-sensitive) to a stop term; keep every other occurrence.

    ``stopwords`` has a ``term`` column. The anti join keeps duplicates, unlike
    a set difference. Spark broadcasts the stop list when its size allows.
    """
    return tokens.join(stopwords.select("term").distinct(), "term", "left_anti").select("doc_id", "term")


def corpus_size(documents: DataFrame) -> DataFrame:
    """One row: ``n_docs``, the number of documents (empty ones included)."""
    docs = documents.documents if isinstance(documents, Corpus) else documents
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Stage 1: occurrences of each term in each document."""
    return tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def corpus_counts(corpus: Corpus, stopwords: DataFrame | None = None) -> DataFrame:
    """Stage 1 of a corpus with a stop list removed (None removes nothing)."""
    def counts(segments: DataFrame) -> DataFrame:
        tokens = tokenize(segments)
        return term_frequency(tokens if stopwords is None else remove_stopwords(tokens, stopwords))

    return reduce(DataFrame.unionByName, map(counts, corpus.parts or (corpus.segments,)))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents holding each term (counts are unique per document and term).

    Counting rows whose ``tf`` is at least 1 (all of them) rather than rows keeps
    ``tf`` in this branch's input, so its plan stays identical to the stage-1
    counts used elsewhere and Spark shares one shuffle of the tokens instead of
    tokenizing twice.
    """
    return counts.groupBy("term").agg(F.count_if(F.col("tf") >= 1).alias("df"))


def posting_lists(counts: DataFrame) -> DataFrame:
    """Each term with its ``(doc_id, tf)`` list, ordered by ``doc_id``.

    A list is as long as the term's document frequency and is held in one row,
    so this table is for inspection and export; scoring never uses it.
    """
    return counts.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def n_docs_value(documents: DataFrame | Corpus) -> Column:
    """N as a scalar subquery: computed once, used as a constant by every row."""
    return corpus_size(documents).scalar()


def idf(n_docs: Column, df: Column) -> Column:
    """``ln(N / df)``, natural logarithm, floating-point division, no smoothing."""
    return F.ln(n_docs.cast("double") / df.cast("double"))


def for_split_join(values: DataFrame) -> DataFrame:
    """``values`` dealt out anew, so that a join on their key shuffles them itself and can split hot keys."""
    return values.hint("rebalance")


def for_known_join(values: DataFrame) -> DataFrame:
    """``values`` for every task if they have few enough rows; else as in ``for_split_join``."""
    return F.broadcast(values) if values.count() <= MOST_SENT else for_split_join(values)


def tfidf(counts: DataFrame, doc_freq: DataFrame, n_docs: Column) -> DataFrame:
    """Stage 2: ``(1 + ln tf) * ln(N / df)`` for every stage-1 row.

    A term found in every document gets 0 and keeps its rows.
    """
    return _tfidf(counts, for_split_join(doc_freq), n_docs)


def stored_tfidf(counts: DataFrame, n_docs: Column) -> DataFrame:
    """Stage 2 over stored counts, which later steps can read any number of times without a shuffle."""
    return _tfidf(counts, for_known_join(stored(document_frequency(counts), "frequencies")), n_docs)


def _tfidf(counts: DataFrame, doc_freq: DataFrame, n_docs: Column) -> DataFrame:
    return counts.join(doc_freq, "term").select(
        "doc_id", "term", "tf", "df",
        ((F.lit(1.0) + F.ln(F.col("tf").cast("double"))) * idf(n_docs, F.col("df"))).alias("tfidf"),
    )


def document_norms(weights: DataFrame, value: str = "tfidf") -> DataFrame:
    """Euclidean length of each document's vector over all its terms (0 when all values are 0)."""
    return weights.groupBy("doc_id").agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("norm"))


def l2_normalize(weights: DataFrame, norms: DataFrame | None = None, value: str = "tfidf") -> DataFrame:
    """Stage 3: each value divided by its document's norm; NULL (never NaN) where the norm is 0.

    The norm covers all terms of the document, so any filtering by query terms
    must happen after this step.
    """
    if norms is None:
        norms = for_split_join(document_norms(weights, value))
    return weights.join(norms, "doc_id").withColumn("weight", F.try_divide(F.col(value), F.col("norm"))).drop("norm")


def index_from_counts(counts: DataFrame, n_docs: Column) -> DataFrame:
    """Jobs 2-3 from stage-1 counts: ``doc_id, term, tf, df, tfidf, weight``."""
    values = stored_tfidf(stored(counts, "counts"), n_docs)
    return l2_normalize(values, for_known_join(document_norms(values))).select("doc_id", "term", "tf", "df", "tfidf", "weight")


def build_index(corpus: Corpus, stopwords: DataFrame | None = None) -> DataFrame:
    """The index of a corpus with a stop list removed (None removes nothing)."""
    return index_from_counts(corpus_counts(corpus, stopwords), n_docs_value(corpus))
