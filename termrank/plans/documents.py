"""Jobs over the ``documents`` table (``doc_id, text, ...``): one row is one document.

These use a fixed stop list of twenty common English words and treat a NULL
text as an empty document that still counts toward N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termrank.operators.index import Corpus, build_index, remove_stopwords, term_frequency, tokenize
from termrank.operators.search import search, term_frame
from termrank.plans.runs import store_table
from termrank.session import fresh_dir
from termrank.sources.tables import read_table, spread

# Stop list used with the documents table: twenty common English words.
COMMON_WORDS = ["the", "and", "of", "to", "a", "in", "is", "that", "it", "was",
                "for", "on", "with", "this", "as", "be", "are", "by", "from", "at"]

# The standing query answered by the flagship search.
FLAGSHIP_QUERY = ["thanea", "eriner", "estion"]


def documents_corpus(spark: SparkSession, folder: str) -> Corpus:
    """The ``documents`` table as a corpus, dealt out first if the session asks for it."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return Corpus.from_table(docs)


def common_words(spark: SparkSession) -> DataFrame:
    return term_frame(spark, COMMON_WORDS)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One ``doc_id, term`` row per token occurrence of every document, before stop-word removal."""
    return tokenize(documents_corpus(spark, folder))


def term_frequency_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1 over the documents table with the common-word stop list removed."""
    tokens = remove_stopwords(tokenize(documents_corpus(spark, folder)), common_words(spark))
    return term_frequency(tokens)


def build_index_documents(spark: SparkSession, folder: str, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Jobs 1-3 over the documents table, stored as Parquet in ``out``: ``doc_id, term, tf, df, tfidf, weight``."""
    index = build_index(documents_corpus(spark, folder), common_words(spark))
    return store_table(index, out or fresh_dir(spark, "documents-index"), overwrite)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The five documents that best match the standing query: ``rank, doc_id, score``."""
    return search(documents_corpus(spark, folder), common_words(spark), FLAGSHIP_QUERY, k=5)
