"""Jobs over the corpus folder (``file_listing`` + ``text_lines``), its stop lists and its requests.

The standing index of the folder removes the stop list ``sw_main``. Requests
(``queries``) name their own stop list and k; query files (``query_lines``)
hold one verbatim term per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import blocks
from termrank.operators import index as ix
from termrank.operators import search as sr
from termrank.plans import runs
from termrank.operators.batch import answer_requests
from termrank.sources.corpus import delivered_lines as corpus_lines
from termrank.sources.corpus import document_texts, file_corpus
from termrank.sources.requests import distinct_requests, query_file_lines, request_settings
from termrank.session import fresh_dir
from termrank.sources import stages as st
from termrank.sources import stoplists
from termrank.sources.stoplists import stop_terms
from termrank.sources.tables import read_table

# The stop list of the folder's standing index.
MAIN_STOP_LIST = "sw_main"


# ---- inputs -----------------------------------------------------------------

def corpus(spark: SparkSession, folder: str) -> ix.Corpus:
    """The file corpus: one document per readable top-level listed file, one segment per delivered line."""
    return file_corpus(read_table(spark, folder, "file_listing"), read_table(spark, folder, "text_lines"))


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, offset, text`` of the corpus's lines, among them those delivered again; needs no shuffle."""
    return corpus_lines(read_table(spark, folder, "file_listing"), read_table(spark, folder, "text_lines"))


def stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    return stoplists.read_stop_lists(read_table(spark, folder, "stop_lines"))


def main_stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    return stop_terms(stop_lists(spark, folder), MAIN_STOP_LIST)


def kept_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ix.remove_stopwords(ix.tokenize(corpus(spark, folder)), main_stop_terms(spark, folder))


def counts(spark: SparkSession, folder: str) -> DataFrame:
    return ix.corpus_counts(corpus(spark, folder), main_stop_terms(spark, folder))


def n_docs(spark: SparkSession, folder: str):
    return ix.n_docs_value(corpus(spark, folder))


def main_index(spark: SparkSession, folder: str) -> DataFrame:
    """The standing index: ``doc_id, term, tf, df, tfidf, weight`` with ``sw_main`` removed."""
    c = corpus(spark, folder)
    return ix.build_index(c, main_stop_terms(spark, folder))


def unstopped_index(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF rows of the folder with no stop list removed; serves every list (see operators.batch)."""
    return sr.corpus_values(corpus(spark, folder), None)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, list_name, k, weighted`` per distinct request; an unknown list counts as none."""
    return request_settings(read_table(spark, folder, "queries"), stop_lists(spark, folder))


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, line_no, term`` of the query files."""
    return query_file_lines(read_table(spark, folder, "query_lines"))


def request_weights(spark: SparkSession, folder: str, reqs: DataFrame | None = None) -> DataFrame:
    """``query_id, term, query_weight`` for every request, with the request's own weighting."""
    reqs = reqs if reqs is not None else requests(spark, folder)
    lines = request_lines(spark, folder).join(reqs.select("query_id", "weighted"), "query_id")
    return sr.query_weights(lines, "weighted", keys=["query_id"])


# ---- corpus and tokens ---------------------------------------------------------

def read_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text`` of every corpus document; lines joined by LF in offset order, '' for an empty file."""
    return document_texts(corpus(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, term`` per token occurrence of the file corpus, before stop-word removal."""
    return ix.tokenize(corpus(spark, folder))


def read_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``list_name, term``: the distinct verbatim entries of every stop list."""
    return stop_lists(spark, folder)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """File-corpus tokens without the exact entries of ``sw_main``; repeated tokens stay repeated."""
    return kept_tokens(spark, folder)


# ---- jobs 1-3 -----------------------------------------------------------------

def term_frequency_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1: ``doc_id, term, tf``."""
    return counts(spark, folder)


def corpus_size_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``n_docs``: documents of the file corpus, empty ones included."""
    return ix.corpus_size(corpus(spark, folder))


def document_frequency_files(spark: SparkSession, folder: str) -> DataFrame:
    """``term, df``: documents holding each kept term."""
    return ix.document_frequency(counts(spark, folder))


def posting_lists_files(spark: SparkSession, folder: str) -> DataFrame:
    """``term, postings``: each term's ``(doc_id, tf)`` list in ``doc_id`` order."""
    return ix.posting_lists(counts(spark, folder))


def tfidf_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2: ``doc_id, term, tfidf``."""
    return main_values(spark, folder).select("doc_id", "term", "tfidf")


def document_norms_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, norm`` over all terms of each document that has a term."""
    return ix.document_norms(main_values(spark, folder))


def l2_normalize_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3, the index: ``doc_id, term, weight`` (NULL for a zero-norm document)."""
    return main_index(spark, folder).select("doc_id", "term", "weight")


def build_index_files(spark: SparkSession, folder: str, out: str | None = None, overwrite: bool = False, resume: bool = False) -> DataFrame:
    """Jobs 1-3 over the folder, every stage stored below ``out``: ``doc_id, term, tf, df, tfidf, weight``.

    Fails if ``out`` exists, unless told to ``overwrite`` it or to ``resume`` a stopped build.
    """
    out = out or fresh_dir(spark, "files-index")
    return runs.store_index(spark, corpus(spark, folder), main_stop_terms(spark, folder), out, overwrite, resume)


# ---- jobs 4-5 -----------------------------------------------------------------

def query_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, term, query_weight`` per query file; weighted only when its request says so."""
    lines = request_lines(spark, folder)
    flags = distinct_requests(read_table(spark, folder, "queries")).select("query_id", "weighted")
    return sr.query_weights(lines.join(flags, "query_id", "left"), "weighted", keys=["query_id"])


def match_query(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, doc_id, term, weight, query_weight``: query-file terms equal to index terms."""
    return sr.match_query(main_index(spark, folder), query_weights(spark, folder))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4: ``query_id, doc_id, score`` per query file.

    Computed as matched TF-IDF sums divided by the document's norm, which is
    the sum of matched weights without building the full weight table. The sums
    are made where the documents are, so matches are never shuffled.
    """
    return blocks.best_in_blocks(main_values(spark, folder), query_weights(spark, folder))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 5: ``query_id, rank, doc_id, score``, the full ranking of every query file."""
    return sr.rank_documents(score_documents(spark, folder), keys=["query_id"])


def main_values(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF rows of the standing index (``sw_main`` removed), before normalization."""
    return sr.corpus_values(corpus(spark, folder), main_stop_terms(spark, folder))


def top_k(spark: SparkSession, folder: str, most: int | None = None) -> DataFrame:
    """``query_id, rank, doc_id, score``: each request's first k documents (``most`` at most, if given) against the standing index."""
    reqs = requests(spark, folder)
    if most is not None:
        reqs = reqs.withColumn("k", F.least("k", F.lit(most)))
    return sr.answer_values(main_values(spark, folder), request_weights(spark, folder, reqs), reqs)


def batch_search_files(spark: SparkSession, folder: str, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Every request against the folder with its own stop list, k and weighting.

    The answers are stored below ``out``: as a table in ``typed`` and as text in ``rankings``.
    """
    out, reqs = out or fresh_dir(spark, "answers"), requests(spark, folder)
    answers = answer_requests(unstopped_index(spark, folder), stop_lists(spark, folder), reqs, request_weights(spark, folder, reqs))
    answers = runs.store_table(answers, f"{out}/typed", overwrite)
    st.write_answers(answers, f"{out}/rankings", overwrite)
    return answers


def first_request(spark: SparkSession, folder: str) -> int:
    """The request a single-request job answers by default: the earliest submitted (lowest id on ties)."""
    row = read_table(spark, folder, "queries").orderBy("submitted_at", "query_id").select("query_id").first()
    if row is None:
        raise ValueError("there are no requests")
    return row[0]


def search_files(spark: SparkSession, folder: str, query_id: int | None = None, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """``rank, doc_id, score`` for one request (default: the first submitted), with its stop list, k and weighting.

    Stages 1-4 and the full ranking are stored below ``out``.
    """
    q = first_request(spark, folder) if query_id is None else query_id
    request = requests(spark, folder).filter(F.col("query_id") == F.lit(q)).first()
    if request is None:
        raise ValueError(f"there is no request {q}")
    stopwords = stop_terms(stop_lists(spark, folder), request["list_name"]) if request["list_name"] is not None else None
    terms = request_lines(spark, folder).filter(F.col("query_id") == F.lit(q)).select("term")
    out = out or fresh_dir(spark, "search")
    return runs.run_search(spark, corpus(spark, folder), stopwords, terms, out, request["k"], bool(request["weighted"]), overwrite)


def stage_text_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write stages 1-3 of the standing index as text below the new folder ``out`` and read them back.

    Returns ``stage, doc_id, term, value`` as read; it equals the typed copy in
    ``out/typed`` value for value.
    """
    out = out or fresh_dir(spark, "stage-text")
    main_index(spark, folder).write.parquet(f"{out}/typed")
    index = spark.read.parquet(f"{out}/typed")
    paths = {s: f"{out}/stage{s}" for s in (1, 2, 3)}
    for s, path in paths.items():
        st.write_stage(index, path, s)
    return st.read_stage_files(spark, paths, repeated=False)
