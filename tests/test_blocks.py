"""First documents of many requests, found block by block."""

import random

import pytest
from pyspark.sql import functions as F

from termrank.operators import blocks
from termrank.operators import search as sr
from tests.oracle import as_multiset


def test_blocks_hold_the_first_documents_of_every_request(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_VALUES", 150)
    choose = random.Random(5)
    # Many documents are copies, so that scores tie; term 0 has no weight.
    texts = [{choose.randrange(12): choose.choice([0.5, 1.0, 2.0]) for _ in range(6)} for _ in range(40)]
    values = [(f"d{n:03}", t, v if t else 0.0) for n in range(200) for t, v in texts[n % 40].items()]
    asked = [(q, t, choose.randint(1, 3)) for q in range(60) for t in choose.sample(range(15), choose.randint(1, 4))]
    values = spark.createDataFrame(values, "doc_id string, term int, tfidf double")
    query = spark.createDataFrame(asked, "query_id long, term int, query_weight long")
    requests = spark.range(60).select(F.col("id").alias("query_id"), (F.col("id") % 9 * 4).cast("int").alias("k"))
    scores = sr.score_values(values, query, ["query_id"])
    want = sr.first_ranked(scores.join(requests, "query_id"), ["query_id"], F.col("k")).select("query_id", "rank", "doc_id", "score")
    want = as_multiset(want.collect())
    assert as_multiset(sr.answer_values(values, query, requests).collect()) == want and len(want) > 500
    # Far fewer rows than matches leave the blocks.
    assert blocks.best_in_blocks(values, query, requests).count() < scores.count()
    assert as_multiset(blocks.best_in_blocks(values, query).collect()) == as_multiset(scores.collect())


def test_all_scores_of_few_documents_are_shared_among_tasks(spark):
    values = spark.range(4000).select(F.concat(F.lit("d"), "id").alias("doc_id"), F.explode(F.sequence(F.lit(3), F.lit(4))).alias("term"), F.lit(-1.5).alias("tfidf"))
    query = spark.createDataFrame([(1, 3, 2), (2, 4, 1)], "query_id long, term int, query_weight long")
    norms = values.select("doc_id", F.array(F.lit(1.0)).alias("norms")).distinct()
    scores = blocks.best_in_blocks(values, query, None, norms)
    assert scores.groupBy("query_id", "score").count().orderBy("query_id").collect() == [(1, -3.0, 4000), (2, -1.5, 4000)]
    assert scores.rdd.getNumPartitions() > 1
