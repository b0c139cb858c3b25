"""Large tables are shuffled no more often than their jobs need."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from termrank.operators import blocks, index
from termrank.sources import corpus

# Made up for these tests: one line is delivered twice, one file is not listed.
LISTING = [("/data/corpus/a.txt", "a.txt"), ("/data/corpus/b.txt", "b.txt"), ("/data/corpus/empty.txt", "empty.txt")]
LINES = [("/data/corpus/a.txt", 0, "red fox"), ("/data/corpus/a.txt", 8, "red"), ("/data/corpus/a.txt", 8, "red"),
         ("/data/corpus/b.txt", 0, "fox"), ("/data/corpus/b.txt", 90, "fox den"), ("/data/corpus/other.txt", 0, "fox")]


@pytest.fixture
def no_small_tables(spark):
    """Joins send a table to every task only where they are told to."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    shown = io.StringIO()
    with redirect_stdout(shown):
        df.explain()
    return shown.getvalue()


def tables(spark):
    return spark.createDataFrame(LISTING, "path string, name string"), spark.createDataFrame(LINES, "path string, offset long, line string")


@pytest.mark.parametrize("long", [50, 1000])
def test_terms_are_counted_where_repeated_lines_are_found(spark, monkeypatch, long):
    monkeypatch.setattr(corpus, "LONG", long)
    found = corpus.file_corpus(*tables(spark))
    counts = sorted(tuple(row) for row in index.corpus_counts(found).collect())
    assert counts == [("a.txt", "fox", 1), ("a.txt", "red", 2), ("b.txt", "den", 1), ("b.txt", "fox", 2)]
    assert found.segments.count() == 4 and found.documents.count() == 3
    whole = plan(index.term_frequency(index.tokenize(found.parts[0])))
    assert not [line for line in whole.splitlines() if "Exchange hashpartitioning" in line and "term" in line]


def test_numbers_of_terms_reach_the_values_without_a_shuffle(spark, no_small_tables):
    values = spark.createDataFrame([("a", "red", 1.0), ("b", "fox", 2.0)], "doc_id string, term string, tfidf double")
    assert "BroadcastHashJoin" in plan(values.join(blocks._numbered(values), "term"))


def test_delivered_lines_are_read_without_a_shuffle(spark):
    listing, delivered = tables(spark)
    lines = corpus.delivered_lines(F.broadcast(listing), delivered)
    assert lines.count() == 5 and lines.filter(F.col("doc_id") == "a.txt").distinct().count() == 2
    assert "Exchange hashpartitioning" not in plan(lines)
