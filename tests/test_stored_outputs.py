"""Jobs that store their results: what they leave in the output folder says the same as what they return."""

import os

import pytest

from termrank.plans import documents, files, runs
from tests.oracle import as_multiset, data_dir, spark_rows

FOLDER = "sf0.001"


def lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_weights_resume_from_a_stage_folder(spark, scratch):
    index = files.build_index_files(spark, data_dir(FOLDER), out=f"{scratch}/out")
    weights = runs.resume_weights(spark, f"{scratch}/out/stage2", f"{scratch}/again")
    assert as_multiset(spark_rows(weights)) == as_multiset(spark_rows(index.select("doc_id", "term", "weight")))
    assert len(lines(spark, f"{scratch}/again")) == index.count() > 0


def test_one_search_equals_its_part_of_the_batch(spark, scratch):
    answers = files.batch_search_files(spark, data_dir(FOLDER))
    best = answers.groupBy("query_id").count().orderBy("count", "query_id", ascending=False).first().query_id
    one = files.search_files(spark, data_dir(FOLDER), best, out=f"{scratch}/out")
    want = answers.filter(answers.query_id == best).select("rank", "doc_id", "score")
    assert as_multiset(spark_rows(one)) == as_multiset(spark_rows(want)) and one.count() > 0
    ranking = lines(spark, f"{scratch}/out/ranking")
    assert [line.split("\t")[1] for line in ranking][:one.count()] == [r.doc_id for r in one.orderBy("rank").collect()]
    assert len(lines(spark, f"{scratch}/out/stage4")) == len(ranking)


def test_posting_lists_hold_the_counts_in_order(spark):
    lists = files.posting_lists_files(spark, data_dir(FOLDER)).collect()
    counts = files.term_frequency_files(spark, data_dir(FOLDER)).select("term", "doc_id", "tf").collect()
    assert sorted((r.term, *p) for r in lists for p in r.postings) == sorted(map(tuple, counts)) != []
    assert all([p.doc_id for p in r.postings] == sorted(p.doc_id for p in r.postings) for r in lists)


def test_stage_text_takes_less_disk_than_its_lines(spark, scratch):
    files.stage_text_roundtrip(spark, data_dir("sf0.001"), f"{scratch}/stages")
    for stage in (1, 2, 3):
        path = f"{scratch}/stages/stage{stage}"
        stored = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("part-"))
        assert 0 < 2 * stored < sum(len(line) + 1 for line in lines(spark, path))


def test_text_just_written_is_read_without_a_shuffle(spark, scratch):
    read = files.stage_text_roundtrip(spark, data_dir("sf0.001"), f"{scratch}/stages")
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
