"""Tables that other runs left behind, streams over part files, and joins on hot terms."""

import os

import pytest
from pyspark.sql import functions as F

from termrank.operators import index as ix
from termrank.operators import search as sr
from termrank.plans import runs
from termrank.sources.corpus import read_corpus_folder
from termrank.sources.versions import read_latest, write_version


def corpus(spark, *texts):
    return ix.Corpus.from_table(spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_id string, text string"))


def terms(index):
    return {r.term for r in index.select("term").distinct().collect()}


@pytest.mark.parametrize("done", ["corpus_size", "stage1", "stage2", "stage3"])
def test_resume_never_takes_over_another_corpus(spark, scratch, done, monkeypatch):
    out = f"{scratch}/index"
    runs.store_index(spark, corpus(spark, "aaa bbb", "aaa ccc"), None, out)
    stage = runs._stage

    def stopping(spark, out, name, *rest):
        table = stage(spark, out, name, *rest)
        if name == done:
            raise InterruptedError
        return table

    new = corpus(spark, "xxx yyy", "xxx zzz", "vvv")
    monkeypatch.setattr(runs, "_stage", stopping)
    with pytest.raises(InterruptedError):
        runs.store_index(spark, new, None, out, overwrite=True)
    monkeypatch.setattr(runs, "_stage", stage)
    assert terms(runs.store_index(spark, new, None, out, resume=True)) == {"xxx", "yyy", "zzz", "vvv"}
    assert not any("aaa" in r.value for s in (1, 2, 3) for r in spark.read.text(f"{out}/stage{s}").collect())


def test_versions_survive_a_failed_write_and_an_empty_table(spark, scratch):
    path = f"{scratch}/table"
    write_version(spark.range(3), path)
    with pytest.raises(Exception):
        write_version(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), path)
    assert read_latest(spark, path).count() == 3
    write_version(spark.range(0), path)
    assert read_latest(spark, path).count() == 0
    write_version(spark.range(5), path)
    assert read_latest(spark, path).count() == 5


def test_folder_reader_leaves_out_nested_files(spark, scratch):
    os.makedirs(f"{scratch}/corpus/oldcorpus")
    for name in ("a.txt", "oldcorpus/b.txt"):
        with open(f"{scratch}/corpus/{name}", "w") as file:
            file.write("word")
    found = read_corpus_folder(spark, f"{scratch}/corpus")
    assert [r.doc_id for r in found.documents.collect()] == ["a.txt"] and found.segments.count() == 1


@pytest.mark.parametrize("join", ["tfidf", "norms", "scores"])
def test_hot_keys_are_split(spark, join):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.shuffle.partitions": "16",
        # The rows of the test are so few that their partitions would be merged again.
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        hot = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("t"), F.col("id").cast("string")))
        doc = F.col("id").cast("string")
        rows = spark.range(0, 60000, 1, 8)
        if join == "tfidf":
            counts = rows.select(doc.alias("doc_id"), hot.alias("term"), F.lit(1).cast("long").alias("tf"))
            out = ix.tfidf(counts, ix.document_frequency(counts), F.lit(60000))
        elif join == "norms":
            out = ix.l2_normalize(rows.select(hot.alias("doc_id"), doc.alias("term"), F.rand(1).alias("tfidf")))
        else:
            values = rows.select(doc.alias("doc_id"), hot.alias("term"), F.rand(1).alias("tfidf"))
            query = rows.filter("id < 20000").select((F.col("id") % 3).alias("query_id"), hot.alias("term")).distinct().withColumn("query_weight", F.lit(1))
            out = sr.matched_values(values, query)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_limits_of_any_size_share_a_plan(spark):
    scores = spark.range(30).select((F.col("id") % 3).alias("query_id"), F.col("id").cast("string").alias("doc_id"), F.col("id").cast("double").alias("score"))
    limits = spark.createDataFrame([(0, 0), (1, 5), (2, 20000)], "query_id long, k int")
    found = sr.top_k(scores.join(limits, "query_id"), F.col("k"), ["query_id"], max_k=20000)
    assert {r.query_id: r.n for r in found.groupBy("query_id").agg(F.count("*").alias("n")).collect()} == {1: 5, 2: 10}
