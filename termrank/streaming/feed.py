"""Alerts to the senders of standing queries, and index copies kept by signed changes, as the change feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import index as ix
from termrank.operators.batch import drop_listed_terms
from termrank.operators.standing import file_queries, satisfied
from termrank.plans import files
from termrank.session import fresh_dir, is_complete
from termrank.sources.requests import distinct_requests, query_file_lines, request_settings
from termrank.sources.tables import read_table
from termrank.streaming.jobs import start, table_stream
from termrank.streaming.sinks import latest_rows, log_writer, read_log, write_batch

ALERT_SCHEMA = "change_id bigint, query_id bigint, client string, doc_id string"


def standing_queries(queries: DataFrame, query_lines: DataFrame, lists: DataFrame) -> DataFrame:
    """``key, query_id, terms, client``: each request's distinct lines without the empty one and its stop list's entries."""
    reqs = request_settings(queries, lists)
    lines = query_file_lines(query_lines).filter("term != ''").select("query_id", "term").distinct()
    terms = drop_listed_terms(lines, reqs, lists).select("query_id", "term")
    return file_queries(terms).join(distinct_requests(queries).select("query_id", "client"), "query_id")


def run_alerts(spark: SparkSession, changes: DataFrame, queries: DataFrame, out: str, checkpoint: str) -> None:
    """Log an alert in ``out/alerts`` for every change whose new text satisfies a query.

    ``queries`` (see ``standing_queries``) are filed in ``out/queries`` by the first
    run and read by later ones. A change delivered again, however late, is dropped
    by the stream's state, and a micro-batch that runs again replaces its own
    alerts, so a stop loses and repeats none.
    """
    filed = f"{out}/queries"
    if not is_complete(spark, filed):
        queries.write.mode("overwrite").parquet(filed)
    texts = changes.filter("action = 'upsert' AND body IS NOT NULL").dropDuplicates(["change_id"]).select("change_id", F.col("name").alias("doc_id"), "body")
    alerts = satisfied(texts, spark.read.parquet(filed), "body").select("change_id", "query_id", "client", "doc_id")
    start(alerts.writeStream.foreachBatch(log_writer(f"{out}/alerts")), checkpoint)


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/alerts", ALERT_SCHEMA).drop("batch_id")


def standing_query_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``change_id, query_id, client, doc_id``: whom to tell about which new text, while ``corpus_changes`` is read as a stream."""
    out, checkpoint = fresh_dir(spark, "alerts"), fresh_dir(spark, "alerts-checkpoint")
    queries = standing_queries(read_table(spark, folder, "queries"), read_table(spark, folder, "query_lines"), files.stop_lists(spark, folder))
    run_alerts(spark, table_stream(spark, folder, "corpus_changes"), queries, out, checkpoint)
    return alerts_table(spark, out)


# ---- signed changes of the stored counts ---------------------------------------------------

DELTA_SCHEMA = "doc_id string, term string, tf_change bigint, df_change int"
STATE_SCHEMA = "doc_id string, changed_at timestamp, change_id bigint, present boolean"


def run_index_deltas(spark: SparkSession, changes: DataFrame, corpus: ix.Corpus, stop_terms: DataFrame, out: str, checkpoint: str) -> None:
    """Turn a stream of document changes into signed changes of the stored term counts.

    The counts and documents at the start are stored in ``out/base``. Each
    micro-batch writes, for the documents that it changes alone:

    * ``out/counts``       ``doc_id, term, tf_change, df_change``
    * ``out/frequencies``  ``term, df_change``, the change in the number of documents with the term
    * ``out/size``         ``n_docs_change``

    A document's current counts are those at the start plus all changes written
    since. The change with the greatest ``changed_at``, then ``change_id``, wins
    whenever it arrives, so repeated and outdated changes write nothing. A
    micro-batch that runs again reads only what earlier ones wrote and replaces its own.
    """
    base_counts, base_docs = f"{out}/base/counts", f"{out}/base/documents"
    if not is_complete(spark, base_docs):
        ix.corpus_counts(corpus, stop_terms).write.mode("overwrite").parquet(base_counts)
        corpus.documents.write.mode("overwrite").parquet(base_docs)
    order = F.struct("changed_at", "change_id")

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        earlier = lambda name, schema: read_log(spark, f"{out}/{name}", schema).filter(F.col("batch_id") < batch_id)
        latest = rows.groupBy(F.col("name").alias("doc_id")).agg(F.max_by(F.struct("changed_at", "change_id", "action", "body"), order).alias("_c")).select("doc_id", "_c.*")
        state = latest_rows(earlier("state", STATE_SCHEMA).join(latest.select("doc_id"), "doc_id", "left_semi"), ["doc_id"])
        state = state.select("doc_id", F.struct("changed_at", "change_id").alias("_known"), F.col("present").alias("_was"))
        there = spark.read.parquet(base_docs).withColumn("_base", F.lit(True))
        news = latest.join(state, "doc_id", "left").filter(F.col("_known").isNull() | (order > F.col("_known"))).join(there, "doc_id", "left").select(
            "doc_id", "changed_at", "change_id", (F.col("action") == "upsert").alias("present"), F.coalesce("_was", "_base", F.lit(False)).alias("_was"),
            F.coalesce("body", F.lit("")).alias("text")).checkpoint()
        changed, texts = news.select("doc_id"), news.filter("present").select("doc_id", "text")

        now = ix.term_frequency(ix.remove_stopwords(ix.tokenize(texts), stop_terms)).select("doc_id", "term", F.lit(0).alias("old"), F.col("tf").alias("new"))
        before = spark.read.parquet(base_counts).select("doc_id", "term", "tf").unionByName(
            earlier("counts", DELTA_SCHEMA).select("doc_id", "term", F.col("tf_change").alias("tf"))).join(changed, "doc_id", "left_semi")
        both = now.unionByName(before.select("doc_id", "term", F.col("tf").alias("old"), F.lit(0).alias("new")))
        sums = both.groupBy("doc_id", "term").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).filter("old != new")
        deltas = sums.select("doc_id", "term", (F.col("new") - F.col("old")).alias("tf_change"),
                             ((F.col("new") > 0).cast("int") - (F.col("old") > 0).cast("int")).alias("df_change")).checkpoint()
        write_batch(deltas, f"{out}/counts", batch_id)
        write_batch(deltas.groupBy("term").agg(F.sum("df_change").alias("df_change")).filter("df_change != 0"), f"{out}/frequencies", batch_id)
        write_batch(news.agg(F.coalesce(F.sum(F.col("present").cast("int") - F.col("_was").cast("int")), F.lit(0)).alias("n_docs_change")), f"{out}/size", batch_id)
        write_batch(news.select("doc_id", "changed_at", "change_id", "present"), f"{out}/state", batch_id)

    start(changes.writeStream.foreachBatch(each_batch), checkpoint)


def count_changes(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, term, tf_change``: all changes written so far added up, without those that cancel out."""
    log = read_log(spark, f"{out}/counts", DELTA_SCHEMA)
    return log.groupBy("doc_id", "term").agg(F.sum("tf_change").alias("tf_change")).filter("tf_change != 0")


def stream_index_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The signed changes of the ``sw_main`` counts after ``corpus_changes`` was read as a stream."""
    out, checkpoint = fresh_dir(spark, "index-deltas"), fresh_dir(spark, "index-deltas-checkpoint")
    run_index_deltas(spark, table_stream(spark, folder, "corpus_changes"), files.corpus(spark, folder), files.main_stop_terms(spark, folder), out, checkpoint)
    return count_changes(spark, out)
