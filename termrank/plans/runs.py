"""Runs that store their results: index builds with resumable stages, searches, restarts.

Outputs follow one layout under a run's output folder:

* ``stage1`` .. ``stage4``   stage text (``term@doc<TAB>value`` / ``doc<TAB>score``)
* ``ranking``               the full ranking as ``score<TAB>doc`` lines in rank order
* ``typed/...``             Parquet copies of the stages (and N), used to resume

A run fails if its output folder exists, unless told to ``overwrite`` (replace
every output) or to ``resume`` (keep the stages that finished and compute the
rest from the last one).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.functions.ranking import DEFAULT_K
from termrank.operators import index as ix
from termrank.operators import search as sr
from termrank.session import is_complete, path_exists
from termrank.sources import stages as st
from termrank.sources.changes import merged_documents
from termrank.sources.corpus import document_texts
from termrank.sources.versions import write_version


def _check_target(spark: SparkSession, out: str, overwrite: bool, resume: bool) -> None:
    if path_exists(spark, out) and not (overwrite or resume):
        raise FileExistsError(f"{out} exists; pass overwrite=True to replace it or resume=True to continue")


def _digest(tokens: DataFrame, times: Column) -> tuple:
    """Number and summed hashes of the tokens that the rows of ``tokens`` stand for, ``times`` each."""
    hashed = F.xxhash64("doc_id", "term").cast("decimal(20,0)") * times.cast("decimal(18,0)")
    return tuple(tokens.agg(F.sum(times), F.sum(hashed)).first())


def _source_of_counts(spark: SparkSession, out: str, tokens: DataFrame, n_docs: int) -> str | None:
    """The mark on the counts stored under ``out`` if they are those of ``tokens`` and of as many documents, else None.

    The stored counts are enough to tell, so a build that isn't resumed reads
    the corpus no more than it must. The tokens are hashed where they are read.
    """
    paths = [f"{out}/typed/{name}" for name in ("corpus_size", "stage1")]
    if not all(is_complete(spark, path) for path in paths):
        return None
    size, counts = (spark.read.parquet(path) for path in paths)
    first = size.first()
    if first is None or first["n_docs"] != n_docs or _digest(counts, F.col("tf")) != _digest(tokens, F.lit(1)):
        return None
    return first["_source"]


def _stage(spark: SparkSession, out: str, name: str, build, resume: bool, replace: bool = False, source: str = "") -> DataFrame:
    """The typed copy of one stage: read back if a previous run finished it from the same ``source``, else built and written.

    Every row carries the mark of the build whose counts it was made from, so a
    copy that an earlier run left there for another corpus or stop list is never
    taken for this run's. An existing copy is replaced only when the caller asked to overwrite or to resume (then it is
    the unfinished output of the stopped run); otherwise the write fails rather than remove anything.
    """
    typed = f"{out}/typed/{name}"
    if resume and is_complete(spark, typed):
        stored = spark.read.parquet(typed)
        first = stored.select("_source").first() if "_source" in stored.columns else None
        if first and first[0] == source:
            return stored.drop("_source")
    build().withColumn("_source", F.lit(source)).write.mode("overwrite" if (replace or resume) else "errorifexists").parquet(typed)
    return spark.read.parquet(typed).drop("_source")


def store_index(spark: SparkSession, corpus: ix.Corpus, stopwords: DataFrame | None, out: str,
                overwrite: bool = False, resume: bool = False) -> DataFrame:
    """Jobs 1-3 with every stage stored; returns the typed index (``doc_id, term, tf, df, tfidf, weight``).

    Each stage is written as a typed copy first and its text is written from
    that copy, so nothing is computed twice. With ``resume=True`` a stopped run
    continues after its last finished stage: from stored counts (and N) it
    recomputes TF-IDF and weights, from stored TF-IDF only the weights. Stages made
    from another corpus or stop list are built again, and the text is always written.
    """
    _check_target(spark, out, overwrite, resume)
    tokens = ix.tokenize(corpus)
    if stopwords is not None:
        tokens = ix.remove_stopwords(tokens, stopwords)
    replace = overwrite or resume
    n_docs = ix.corpus_size(corpus).first()["n_docs"]
    source = (_source_of_counts(spark, out, tokens, n_docs) if resume else None) or uuid4().hex
    _stage(spark, out, "corpus_size", lambda: spark.range(1).select(F.lit(n_docs).alias("n_docs")), resume, replace, source)
    stage1 = _stage(spark, out, "stage1", lambda: ix.corpus_counts(corpus, stopwords), resume, replace, source)
    n = F.lit(n_docs)
    stage2 = _stage(spark, out, "stage2", lambda: ix.stored_tfidf(stage1, n), resume, replace, source)
    stage3 = _stage(spark, out, "stage3", lambda: ix.l2_normalize(stage2, ix.for_known_join(ix.document_norms(stage2))).select(
        "doc_id", "term", "tf", "df", "tfidf", "weight"), resume, replace, source)
    for s, table in ((1, stage1), (2, stage2), (3, stage3)):
        st.write_stage(table, f"{out}/stage{s}", s, overwrite=replace)
    return stage3


def store_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a typed Parquet copy of a table and return it; fails on an existing path unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_search(spark: SparkSession, corpus: ix.Corpus, stopwords: DataFrame | None, query: DataFrame,
               out: str, k: int = DEFAULT_K, weighted: bool = False, overwrite: bool = False) -> DataFrame:
    """The whole run for one query: stages 1-4 and the full ranking stored under ``out``; returns the top k.

    ``query`` holds one verbatim term per line (``term``).
    """
    _check_target(spark, out, overwrite, False)
    index = store_index(spark, corpus, stopwords, out, overwrite=overwrite)
    scores = sr.score_documents(sr.match_query(index, sr.query_weights(query.select("term"), weighted)))
    scores = _stage(spark, out, "stage4", lambda: scores, False, overwrite)
    st.write_stage(scores, f"{out}/stage4", 4, overwrite=overwrite)
    ranking = _stage(spark, out, "ranking", lambda: sr.rank_documents(scores), False, overwrite)
    st.write_ranking(ranking, f"{out}/ranking", overwrite=overwrite)
    return ranking.filter(F.col("rank") <= F.lit(max(k, 0))).orderBy("rank")


def store_answers(answers: DataFrame, out: str, overwrite: bool = False) -> None:
    """Each request's ranking (``query_id, rank, doc_id, score``) as ``score<TAB>doc`` text, one folder per request."""
    st.write_rankings(answers, f"{out}/rankings", overwrite)


def resume_ranking(spark: SparkSession, stage4: str, out: str, overwrite: bool = False) -> DataFrame:
    """Job 5 from a stored stage-4 folder: writes the full ranking text under ``out`` and returns it."""
    scores = st.stage_rows(st.read_stage_files(spark, {4: stage4}), 4, "score").filter(
        F.col("score").isNotNull() & (F.col("score") != 0))
    ranking = sr.rank_documents(scores)
    st.write_ranking(ranking, out, overwrite)
    return ranking


def resume_weights(spark: SparkSession, stage2: str, out: str, overwrite: bool = False) -> DataFrame:
    """Job 3 from a stored stage-2 folder: writes stage 3 text under ``out`` and returns the weights."""
    values = st.stage_rows(st.read_stage_files(spark, {2: stage2}), 2, "tfidf").withColumn(
        "tfidf", F.coalesce(F.col("tfidf"), F.lit(0.0)))
    index = ix.l2_normalize(values).select("doc_id", "term", "weight")
    st.write_stage(index, out, 3, overwrite)
    return index


def resume_tfidf(spark: SparkSession, stage1: str, out: str, overwrite: bool = False) -> DataFrame:
    """Jobs 2-3 from a stored stage-1 folder: writes ``out/stage2`` and ``out/stage3`` and returns the index.

    N is the number of documents among the counts (empty documents are not in them).
    """
    _check_target(spark, out, overwrite, False)
    counts = st.stage_rows(st.read_stage_files(spark, {1: stage1}), 1, "tf")
    n = counts.select("doc_id").distinct().agg(F.count(F.lit(1))).scalar()
    index = ix.index_from_counts(counts, n)
    store_table(index, f"{out}/typed/stage3", overwrite=overwrite)
    index = spark.read.parquet(f"{out}/typed/stage3")
    st.write_stage(index, f"{out}/stage2", 2, overwrite=overwrite)
    st.write_stage(index, f"{out}/stage3", 3, overwrite=overwrite)
    return index


def store_merged_corpus(corpus: ix.Corpus, path: str) -> int:
    """Store the corpus as a new version of the table ``doc_id, text`` at ``path``; returns the version."""
    return write_version(document_texts(corpus), path)


def replace_index(index: DataFrame, path: str) -> int:
    """Store ``index`` as the new current version of the stored index at ``path``; returns the version."""
    return write_version(index, path)


def answer_from_stored(spark: SparkSession, stage3: str, requests: DataFrame, request_terms: DataFrame,
                       out: str, overwrite: bool = False) -> DataFrame:
    """Jobs 4-5 for many requests from a stored stage-3 folder, without rebuilding the index.

    ``requests``: ``query_id, k``; ``request_terms``: ``query_id, term, query_weight``.
    Malformed stored lines are skipped. Writes each request's stage 4
    (``out/stage4/query_id=<id>``, ``doc<TAB>score``) and its first k rows as a
    ranking (``out/rankings/query_id=<id>``); returns ``query_id, rank, doc_id, score``.
    """
    _check_target(spark, out, overwrite, False)
    index = st.stage_rows(st.read_stage_files(spark, {3: stage3}), 3, "weight")
    scores = sr.score_documents(sr.match_query(index, request_terms), keys=["query_id"])
    scores = _stage(spark, out, "stage4", lambda: scores, False, overwrite)
    st.write_stage_per_query(scores, f"{out}/stage4", overwrite=overwrite)
    with_k = scores.join(requests.select("query_id", "k"), "query_id")
    top = sr.first_ranked(with_k, ["query_id"], F.col("k"), max_k=sr.largest_k(requests)).select(
        "query_id", "rank", "doc_id", "score")
    top = _stage(spark, out, "top", lambda: top, False, overwrite)
    st.write_rankings(top, f"{out}/rankings", overwrite=overwrite)
    return top


def store_merged_changes(changes: DataFrame, path: str, overwrite: bool = False) -> None:
    """The final state of a change feed (``doc_id, text, change_id, changed_at``) as a Parquet table."""
    store_table(merged_documents(changes), path, overwrite)
