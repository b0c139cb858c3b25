"""Index and search on a five-document corpus whose values are worked out by hand."""

import math

import pytest

from termrank import Corpus, build_index, query_index
from termrank.operators.search import term_frame

TEXTS = [
    ("d1.txt", "The apple, apple--and BANANA! common"),
    ("d2.txt", "banana cherry common"),
    ("d3.txt", "cherry cherry cherry date common"),
    ("d4.txt", "banana cherry common"),
    ("d5.txt", "the common"),
]


@pytest.fixture
def corpus(spark):
    return Corpus.from_table(spark.createDataFrame(TEXTS, "doc_id string, text string"))


@pytest.fixture
def index(spark, corpus):
    return build_index(corpus, term_frame(spark, ["the", "and"]))


def ranking(df):
    return [(r.doc_id, round(r.score, 6)) for r in df.orderBy("rank").collect()]


def test_index_values(index):
    rows = {(r.doc_id, r.term): r for r in index.collect()}
    assert len(rows) == 13
    assert rows[("d1.txt", "apple")].tf == 2
    assert round(rows[("d1.txt", "apple")].tfidf, 6) == 2.725015
    assert round(rows[("d1.txt", "apple")].weight, 6) == 0.982880
    assert round(rows[("d3.txt", "cherry")].weight, 6) == 0.554366
    assert rows[("d1.txt", "common")].tfidf == 0.0
    assert rows[("d5.txt", "common")].weight is None


def test_unit_length(index):
    sums = {}
    for r in index.collect():
        if r.weight is not None:
            sums[r.doc_id] = sums.get(r.doc_id, 0.0) + r.weight * r.weight
    assert all(math.isclose(v, 1.0, rel_tol=1e-12) for v in sums.values())


def test_tie_order_and_fewer_than_k(index):
    assert ranking(query_index(index, ["banana"])) == [("d2.txt", 0.707107), ("d4.txt", 0.707107), ("d1.txt", 0.184249)]


def test_any_term_may_match(index):
    assert ranking(query_index(index, ["apple", "cherry"])) == [
        ("d1.txt", 0.982880), ("d2.txt", 0.707107), ("d4.txt", 0.707107), ("d3.txt", 0.554366)]


def test_repeated_term_counts_once_by_default(index):
    assert ranking(query_index(index, ["banana", "banana"])) == ranking(query_index(index, ["banana"]))


def test_weighted_query(index):
    assert ranking(query_index(index, ["apple", "cherry", "cherry"], weighted=True)) == [
        ("d2.txt", 1.414214), ("d4.txt", 1.414214), ("d3.txt", 1.108732), ("d1.txt", 0.982880)]


@pytest.mark.parametrize("terms", [["common"], ["Apple", "apple ", "the", "zzz"], []])
def test_empty_results(index, spark, terms):
    query = term_frame(spark, terms) if terms else spark.createDataFrame([], "term string")
    assert query_index(index, query).count() == 0


def test_empty_document_counts_in_n(spark):
    docs = spark.createDataFrame(TEXTS + [("d6.txt", "")], "doc_id string, text string")
    index = build_index(Corpus.from_table(docs), term_frame(spark, ["the", "and"]))
    assert ranking(query_index(index, ["common"])) == [
        ("d5.txt", 1.0), ("d2.txt", 0.182857), ("d4.txt", 0.182857), ("d3.txt", 0.078754), ("d1.txt", 0.058488)]


@pytest.mark.parametrize("k,rows", [(0, 0), (-1, 0), (100, 3), (1, 1)])
def test_k_limits(index, k, rows):
    assert query_index(index, ["banana"], k=k).count() == rows


def test_repeated_document_id_is_rejected(spark):
    docs = spark.createDataFrame([("a", "x"), ("a", "y")], "doc_id string, text string")
    with pytest.raises(Exception, match="NULL or repeated"):
        build_index(Corpus.from_table(docs)).collect()
