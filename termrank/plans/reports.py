"""Audits and profiles of the corpus folder and its standing (``sw_main``) index.

These answer questions a data team asks before trusting a ranking: which files
make up the corpus, which documents can never rank and why, which texts are
copies, how much each stop list removes, which terms carry each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import index as ix
from termrank.operators.search import first_ranked
from termrank.plans import files
from termrank.sources.corpus import CORPUS_ROOT, document_sizes, document_texts, is_hidden, is_top_level
from termrank.sources.tables import read_table


def flagged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the file corpus with ``kept`` false when it is an entry of ``sw_main``."""
    tokens = ix.tokenize(files.corpus(spark, folder))
    stop = files.main_stop_terms(spark, folder).distinct().withColumn("_stop", F.lit(True))
    return tokens.join(stop, "term", "left").select("doc_id", "term", F.col("_stop").isNull().alias("kept"))


def corpus_vocabulary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``n_docs, n_tokens, n_kept, n_terms, n_empty_docs`` of the folder with ``sw_main`` removed."""
    corpus = files.corpus(spark, folder)
    per_term = flagged_tokens(spark, folder).groupBy("term").agg(
        F.count(F.lit(1)).alias("_occ"), F.max("kept").alias("_kept")
    )
    totals = per_term.agg(
        F.sum("_occ").alias("n_tokens"),
        F.sum(F.when(F.col("_kept"), F.col("_occ")).otherwise(F.lit(0))).alias("n_kept"),
        F.count_if(F.col("_kept")).alias("n_terms"),
    )
    with_terms = files.counts(spark, folder).select("doc_id").distinct().agg(F.count(F.lit(1))).scalar()
    n_docs = ix.n_docs_value(corpus)
    return totals.select(
        n_docs.alias("n_docs"),
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"),
        F.col("n_terms").cast("bigint").alias("n_terms"),
        (n_docs - with_terms).cast("bigint").alias("n_empty_docs"),
    )


def top_terms_by_df(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """``rank, term, df, idf``: the terms found in the most documents (df descending, then term)."""
    doc_freq = ix.document_frequency(files.counts(spark, folder))
    n_docs = files.n_docs(spark, folder)
    top = first_ranked(doc_freq, [], limit, order=[F.col("df").desc(), F.col("term").asc()])
    return top.select("rank", "term", "df", ix.idf(n_docs, F.col("df")).alias("idf"))


def document_keywords(spark: SparkSession, folder: str, per_document: int = 10) -> DataFrame:
    """``doc_id, rank, term, weight``: each document's highest-weighted terms (NULL and 0 weights ignored)."""
    index = files.main_index(spark, folder).filter(F.col("weight").isNotNull() & (F.col("weight") > 0))
    order = [F.round(F.col("weight"), 12).desc(), F.col("term").asc()]
    top = first_ranked(index.select("doc_id", "term", "weight"), ["doc_id"], per_document, order=order, salt_col="term")
    return top.select("doc_id", "rank", "term", "weight")


def stopword_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop list: ``n_tokens, n_removed, removed_share, n_entries, n_live`` over the folder's tokens."""
    tokens = ix.tokenize(files.corpus(spark, folder))
    occurrences = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("_cf"))
    n_tokens = tokens.agg(F.count(F.lit(1))).scalar()
    entries = files.stop_lists(spark, folder)
    hits = entries.join(occurrences, "term", "left").groupBy("list_name").agg(
        F.coalesce(F.sum("_cf"), F.lit(0)).alias("n_removed"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count("_cf").alias("n_live"),
    )
    return hits.select(
        "list_name", n_tokens.alias("n_tokens"), F.col("n_removed").cast("bigint").alias("n_removed"),
        F.coalesce(F.try_divide(F.col("n_removed"), n_tokens), F.lit(0.0)).alias("removed_share"),
        F.col("n_entries").cast("bigint").alias("n_entries"), F.col("n_live").cast("bigint").alias("n_live"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, n_kept, n_terms`` for documents with at least one token."""
    per_term = flagged_tokens(spark, folder).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("_occ"), F.max("kept").alias("_kept")
    )
    return per_term.groupBy("doc_id").agg(
        F.sum("_occ").alias("n_tokens"),
        F.sum(F.when(F.col("_kept"), F.col("_occ")).otherwise(F.lit(0))).alias("n_kept"),
        F.count_if(F.col("_kept")).alias("n_terms"),
    )


def empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, reason, n_chars``: documents counted in N that have no index term, and why."""
    sizes = document_sizes(files.corpus(spark, folder))
    counts = document_token_counts(spark, folder)
    rows = sizes.join(counts, "doc_id", "left").filter(F.coalesce(F.col("n_terms"), F.lit(0)) == 0)
    reason = (F.when(F.col("n_chars") == 0, F.lit("no_text"))
              .when(F.coalesce(F.col("n_tokens"), F.lit(0)) == 0, F.lit("no_tokens"))
              .otherwise(F.lit("only_stop_words")))
    return rows.select("doc_id", reason.alias("reason"), "n_chars")


def zero_norm_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_terms``: documents whose every term is in all documents (norm 0, never ranked)."""
    index = files.main_index(spark, folder)
    per_doc = index.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("_norm")
    )
    return per_doc.filter(F.col("_norm") == 0).select("doc_id", F.col("n_terms").cast("bigint"))


def duplicate_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, group_id, group_size`` for documents whose text equals another's byte for byte.

    Texts are grouped by their SHA-256 digest and length: an aggregate with a
    map-side step, then an equi-join back, so a large group of copies (many
    empty files, say) is never gathered into one task.
    """
    texts = document_texts(files.corpus(spark, folder)).select(
        "doc_id", F.sha2(F.col("text"), 256).alias("_digest"), F.length("text").alias("_len")
    )
    groups = texts.groupBy("_digest", "_len").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return texts.join(groups, ["_digest", "_len"]).select("doc_id", "group_id", F.col("group_size").cast("bigint"))


def listing_reconciliation(spark: SparkSession, folder: str, root: str = CORPUS_ROOT) -> DataFrame:
    """``path, status, n_lines, n_repeated`` for every path listed or delivered, and why it is or is not a document."""
    listing = read_table(spark, folder, "file_listing").select("path", "name", F.lit(True).alias("_listed"))
    lines = read_table(spark, folder, "text_lines")
    per_offset = lines.groupBy("path", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    per_path = per_offset.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("_copies") - 1).alias("n_repeated")
    )
    paths = listing.join(per_path, "path", "full")
    nested = F.col("path").startswith(root) & F.substring(F.col("path"), len(root) + 1, 1 << 30).contains("/")
    status = (F.when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(is_hidden(F.col("name")), F.lit("hidden"))
              .when(nested, F.lit("nested"))
              .when(F.col("n_lines").isNull(), F.lit("empty"))
              .otherwise(F.lit("document")))
    return paths.select(
        "path", status.alias("status"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
    )


def base_name_collisions(spark: SparkSession, folder: str, root: str = CORPUS_ROOT) -> DataFrame:
    """``name, n_paths, in_corpus``: base names listed under two or more paths."""
    listing = read_table(spark, folder, "file_listing")
    corpus_doc = is_top_level(F.col("path"), F.col("name"), root) & ~is_hidden(F.col("name"))
    return listing.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_paths"), F.max(corpus_doc).alias("in_corpus")
    ).filter(F.col("n_paths") >= 2).select("name", F.col("n_paths").cast("bigint"), "in_corpus")


def at_sign_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``term, df, total_tf`` of index terms containing ``@`` (e-mail addresses and the like)."""
    counts = files.counts(spark, folder).filter(F.col("term").contains("@"))
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("total_tf")
    )


def document_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_chars, n_tokens, n_kept, n_terms, norm`` for every corpus document."""
    sizes = document_sizes(files.corpus(spark, folder))
    counts = document_token_counts(spark, folder)
    norms = files.document_norms_files(spark, folder)
    return sizes.join(counts, "doc_id", "left").join(norms, "doc_id", "left").select(
        "doc_id", "n_chars",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_tokens", "n_kept", "n_terms")],
        "norm",
    )


def index_size_by_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop list (and ``list_name`` NULL for none): the size of the index it would give.

    ``n_docs`` (N, the same for every list), ``n_rows`` (index rows), ``n_terms`` (distinct terms),
    ``n_docs_with_terms`` and ``n_zero_norm`` (documents whose every kept term is in all documents).
    One pass over the unstopped TF-IDF rows serves every list: removing a list drops its terms'
    rows and leaves every other value unchanged.
    """
    values = files.unstopped_index(spark, folder).select("doc_id", "term", "tfidf")
    lists = files.stop_lists(spark, folder)
    names = sorted(r[0] for r in lists.select("list_name").distinct().collect())
    membership = lists.groupBy("term").agg(F.collect_set("list_name").alias("_lists"))
    choices = F.array(F.lit(None).cast("string"), *[F.lit(n) for n in names])
    rows = values.join(membership, "term", "left").select(
        "doc_id", "term", "tfidf", "_lists", F.explode(choices).alias("list_name"))
    kept = rows.filter(F.col("list_name").isNull()
                       | ~F.coalesce(F.array_contains(F.col("_lists"), F.col("list_name")), F.lit(False)))
    per_doc = kept.groupBy("list_name", "doc_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("tfidf") * F.col("tfidf")).alias("_sq"))
    per_list = per_doc.groupBy("list_name").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_docs_with_terms"),
        F.count_if(F.col("_sq") == 0).alias("n_zero_norm"))
    terms = kept.select("list_name", "term").distinct().groupBy("list_name").agg(F.count(F.lit(1)).alias("n_terms"))
    n_docs = files.n_docs(spark, folder)
    return per_list.join(terms, per_list["list_name"].eqNullSafe(terms["list_name"])).select(
        per_list["list_name"], n_docs.alias("n_docs"), F.col("n_rows").cast("bigint"),
        F.col("n_terms").cast("bigint"), F.col("n_docs_with_terms").cast("bigint"),
        F.col("n_zero_norm").cast("bigint"))
