"""Laws that hold for any input: unit-length weights, counts that add up, document frequencies in
range, top k as a prefix of the full ranking, results independent of partitioning, and the term
rule equal to a plain step-by-step version of it."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from termrank import Corpus, build_index
from termrank.functions.terms import terms_of
from termrank.operators.search import term_frame
from termrank.plans import documents, files
from tests.oracle import as_multiset, data_dir, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_weights_have_unit_length(spark, folder):
    sums = files.build_index_files(spark, folder).filter(F.col("weight").isNotNull()).groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("s"), F.max("weight").alias("m"), F.min("weight").alias("lo"))
    for r in sums.collect():
        assert math.isclose(r.s, 1.0, rel_tol=1e-9) and 0 <= r.lo <= r.m <= 1 + 1e-12


def test_counts_add_up(spark, folder):
    total_tf = files.term_frequency_files(spark, folder).agg(F.sum("tf")).first()[0]
    assert total_tf == files.remove_stopwords(spark, folder).count()


def test_document_frequency_in_range(spark, folder):
    n = files.corpus_size_files(spark, folder).first().n_docs
    lo, hi = files.document_frequency_files(spark, folder).agg(F.min("df"), F.max("df")).first()
    assert 1 <= lo <= hi <= n


def test_top_k_is_a_prefix_of_the_ranking(spark, folder):
    ranking = {(r.query_id, r.rank): r.doc_id for r in files.rank_documents(spark, folder).collect()}
    for r in files.top_k(spark, folder).collect():
        assert ranking[(r.query_id, r.rank)] == r.doc_id


def test_index_does_not_depend_on_partitioning(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    stop = term_frame(spark, documents.COMMON_WORDS)
    one = build_index(Corpus.from_table(docs.repartition(1)), stop)
    many = build_index(Corpus.from_table(docs.repartition(13)), stop)
    assert as_multiset(spark_rows(one), 10) == as_multiset(spark_rows(many), 10)


SEPARATORS = re.compile(r"[ \t\n\r\f]+")


def rule(text: str) -> list[str]:
    """The term rule step by step: split on the separators, lower-case, split on '--', strip to ASCII letters."""
    out = []
    for piece in SEPARATORS.split(text):
        for part in piece.lower().split("--"):
            stripped = re.sub(r"[^a-z]+$", "", re.sub(r"^[^a-z]+", "", part))
            if stripped:
                out.append(stripped)
    return out


# Letters whose lower case is the same in Python and on the JVM, plus digits, punctuation and every separator.
ALPHABET = "abcXYZ-@=.'\"0129 \t\n\r\f\x0b\xa0éÜñ_"


@settings(max_examples=60, deadline=None)
@given(st_.lists(st_.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8))
def test_term_rule_matches_step_by_step_version(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(terms_of(F.col("text"))).collect()]
    assert got == [rule(t) for t in texts]
