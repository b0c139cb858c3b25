"""The standing search over the documents table returns the known five documents."""

from termrank.plans import documents
from tests.oracle import data_dir


def test_top_five_small_scale(spark):
    rows = documents.search_documents(spark, data_dir("sf0.001")).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.doc_id for r in rows] == [95, 91, 167, 154, 86]
    assert round(rows[0].score, 6) == 0.263167


def test_top_five_with_ties(spark):
    rows = documents.search_documents(spark, data_dir("sf0.01")).collect()
    assert [(r.doc_id, round(r.score, 6)) for r in rows] == [
        (290, 0.297240), (893, 0.297240), (331, 0.288653), (752, 0.288653), (268, 0.278904)]


def test_index_shape(spark):
    index = documents.build_index_documents(spark, data_dir("sf0.01"))
    assert index.count() == 225119
    assert index.select("term").distinct().count() == 59544
    assert index.agg({"df": "max"}).first()[0] == 623
