"""Runs that store their outputs: stage files, resume, refusal to overwrite, folders of text files."""

import os

import pytest
from pyspark.sql import functions as F

from termrank import Corpus
from termrank.operators.index import build_index
from termrank.operators.search import term_frame
from termrank.plans import files
from termrank.plans.runs import  run_search, store_index
from termrank.session import is_complete
from termrank.sources.corpus import read_corpus_folder, read_corpus_texts
from termrank.sources.stoplists import read_term_file
from tests.oracle import as_multiset, data_dir, spark_rows

TEXTS = [
    ("d1.txt", "The apple, apple--and BANANA! common"),
    ("d2.txt", "banana cherry common"),
    ("d3.txt", "cherry cherry cherry date common"),
    ("d4.txt", "banana cherry common"),
    ("d5.txt", "the common"),
]


def small_corpus(spark):
    return Corpus.from_table(spark.createDataFrame(TEXTS, "doc_id string, text string"))


def test_store_index_writes_stages_and_refuses_existing(spark, scratch):
    out = os.path.join(scratch, "run")
    stop = term_frame(spark, ["the", "and"])
    index = store_index(spark, small_corpus(spark), stop, out)
    first = as_multiset(spark_rows(index))
    assert index.count() == 13
    for s in (1, 2, 3):
        assert is_complete(spark, os.path.join(out, f"stage{s}"))
    lines = sorted(r.value for r in spark.read.text(os.path.join(out, "stage1")).collect())
    assert "apple@d1.txt\t2" in lines
    nan_lines = [r.value for r in spark.read.text(os.path.join(out, "stage3")).collect() if r.value.endswith("NaN")]
    assert nan_lines == ["common@d5.txt\tNaN"]
    with pytest.raises(FileExistsError):
        store_index(spark, small_corpus(spark), stop, out)
    again = store_index(spark, small_corpus(spark), stop, out, overwrite=True)
    assert as_multiset(spark_rows(again)) == first


def test_resume_after_stage_one(spark, scratch):
    out = os.path.join(scratch, "run")
    stop = term_frame(spark, ["the", "and"])
    full = store_index(spark, small_corpus(spark), stop, out)
    want = as_multiset(spark_rows(full))
    # A second run that resumes reuses the finished stages and gives the same index.
    resumed = store_index(spark, small_corpus(spark), stop, out, resume=True)
    assert as_multiset(spark_rows(resumed)) == want
    # A run stopped after stage 1: later stages are recomputed from the stored counts and N.
    partial = os.path.join(scratch, "partial")
    store_index(spark, small_corpus(spark), stop, partial)
    for name in ("stage2", "stage3"):
        spark.createDataFrame([], "x int").write.parquet(os.path.join(partial, "typed", name + "-unused"))
    os.remove(os.path.join(partial, "typed", "stage2", "_SUCCESS"))
    os.remove(os.path.join(partial, "typed", "stage3", "_SUCCESS"))
    again = store_index(spark, small_corpus(spark), stop, partial, resume=True)
    assert as_multiset(spark_rows(again)) == want


def test_resume_keeps_counts_only_of_the_same_tokens(spark, scratch):
    out = os.path.join(scratch, "run")

    def written(texts, stop=("the",)):
        """The index resumed for ``texts``, and whether it still is the stored build."""
        before = mark()
        corpus = Corpus.from_table(spark.createDataFrame(texts, "doc_id string, text string"))
        index = as_multiset(spark_rows(store_index(spark, corpus, term_frame(spark, stop), out, resume=True)))
        assert index == as_multiset(spark_rows(build_index(corpus, term_frame(spark, stop))))
        return mark() == before

    def mark():
        path = os.path.join(out, "typed", "stage3")
        return {r[0] for r in spark.read.parquet(path).select("_source").distinct().collect()} if os.path.exists(path) else None

    assert not written(TEXTS)
    assert written(TEXTS)
    # Other spacing and case, the same terms.
    assert written([(d, text.upper() + " ") for d, text in TEXTS])
    assert not written(TEXTS + [("empty.txt", "")])
    assert not written(TEXTS)
    assert not written([("d1.txt", TEXTS[1][1]), ("d2.txt", TEXTS[0][1]), *TEXTS[2:]])
    assert not written(TEXTS, stop=("and",))
    assert not written([("d1.txt", None)])


def test_document_name_with_tab_is_refused(spark, scratch):
    docs = spark.createDataFrame([("bad\tname", "some text")], "doc_id string, text string")
    with pytest.raises(Exception, match="cannot be written"):
        store_index(spark, Corpus.from_table(docs), None, os.path.join(scratch, "run"))


def test_stage_text_roundtrip_job(spark, scratch):
    folder = data_dir("sf0.001")
    back = files.stage_text_roundtrip(spark, folder, f"{scratch}/out")
    index = spark.read.parquet(f"{scratch}/out/typed")
    built = index.select(F.lit(1).alias("stage"), "doc_id", "term", F.col("tf").cast("double").alias("value")).unionByName(
        index.select(F.lit(2).alias("stage"), "doc_id", "term", F.col("tfidf").alias("value"))).unionByName(
        index.select(F.lit(3).alias("stage"), "doc_id", "term", F.col("weight").alias("value")))
    assert as_multiset(spark_rows(back), 17) == as_multiset(spark_rows(built), 17)


def write_folder(root, files_):
    os.makedirs(root)
    for name, content in files_.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(content)


def test_folder_corpus_and_search(spark, scratch):
    root = os.path.join(scratch, "corpus")
    write_folder(root, {
        "a.txt": "apple banana\ncherry", "b c.txt": "banana banana", "p+q.txt": "cherry date",
        "empty.txt": "", "_hid": "apple apple", "sub/nested.txt": "apple",
    })
    corpus = read_corpus_folder(spark, root)
    assert sorted(r.doc_id for r in corpus.documents.collect()) == ["a.txt", "b c.txt", "empty.txt", "p+q.txt"]
    texts = {r.doc_id: r.text for r in read_corpus_texts(spark, root).collect()}
    assert texts["empty.txt"] == "" and texts["a.txt"] == "apple banana\ncherry"
    with open(os.path.join(scratch, "stop.txt"), "w") as f:
        f.write("date\n")
    with open(os.path.join(scratch, "query.txt"), "w") as f:
        f.write("banana\ncherry\n")
    out = os.path.join(scratch, "out")
    top = run_search(spark, corpus, read_term_file(spark, os.path.join(scratch, "stop.txt")),
                     read_term_file(spark, os.path.join(scratch, "query.txt")), out, k=2)
    got = [r.doc_id for r in top.collect()]
    assert len(got) == 2 and got[0] == "b c.txt"
    ranking = [r.value.split("\t")[1] for r in spark.read.text(os.path.join(out, "ranking")).collect()]
    assert ranking[:2] == got
    assert is_complete(spark, os.path.join(out, "stage4"))


def test_answers_from_stored_stage_three(spark, scratch):
    from termrank.plans.runs import answer_from_stored, store_answers
    from termrank.operators.search import query_weights

    out = os.path.join(scratch, "run")
    stop = term_frame(spark, ["the", "and"])
    store_index(spark, small_corpus(spark), stop, out)
    reqs = spark.createDataFrame([(1, 5), (2, 1), (3, 0)], "query_id long, k int")
    lines = spark.createDataFrame([(1, "banana"), (2, "apple"), (2, "cherry"), (3, "banana")], "query_id long, term string")
    weights = query_weights(lines, False, keys=["query_id"])
    top = answer_from_stored(spark, os.path.join(out, "stage3"), reqs, weights, os.path.join(scratch, "answers"))
    got = sorted((r.query_id, r.rank, r.doc_id) for r in top.collect())
    assert got == [(1, 1, "d2.txt"), (1, 2, "d4.txt"), (1, 3, "d1.txt"), (2, 1, "d1.txt")]
    ranking = [r.value for r in spark.read.text(os.path.join(scratch, "answers", "rankings", "query_id=1")).collect()]
    assert [line.split("\t")[1] for line in ranking] == ["d2.txt", "d4.txt", "d1.txt"]
    stage4 = spark.read.text(os.path.join(scratch, "answers", "stage4", "query_id=2")).count()
    assert stage4 == 4
    store_answers(top, os.path.join(scratch, "copy"))
    assert spark.read.text(os.path.join(scratch, "copy", "rankings")).count() == 4


def test_command_line_search(spark, scratch, capsys):
    from termrank.__main__ import main

    root = os.path.join(scratch, "corpus")
    write_folder(root, {"a.txt": "apple banana", "b.txt": "banana cherry", "c.txt": "cherry date"})
    with open(os.path.join(scratch, "stop.txt"), "w") as f:
        f.write("date\n")
    with open(os.path.join(scratch, "query.txt"), "w") as f:
        f.write("banana\n")
    out = os.path.join(scratch, "out")
    assert main(["search", root, out, os.path.join(scratch, "stop.txt"), os.path.join(scratch, "query.txt"), "1"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert len(printed) == 1 and printed[0].split("\t")[0] == "1"
    assert printed[0].split("\t")[1] in ("a.txt", "b.txt")
    with pytest.raises(FileExistsError):
        main(["search", root, out, os.path.join(scratch, "stop.txt"), os.path.join(scratch, "query.txt")])
    assert main(["index", root, os.path.join(scratch, "idx"), os.path.join(scratch, "stop.txt")]) == 0
    assert is_complete(spark, os.path.join(scratch, "idx", "stage3"))
