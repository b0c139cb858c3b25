"""Physical plans: joins against small lists broadcast, top k is a take-ordered, no Python runs per row,
and scans read only the columns they need."""

from termrank.operators.index import build_index
from termrank.operators.search import query_index
from termrank.plans import documents, files
from tests.oracle import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plan(spark):
    df = documents.search_documents(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "TakeOrderedAndProject" in plan or "TakeOrdered" in plan
    assert "SortMergeJoin" not in plan.split("LeftAnti")[0].splitlines()[-1]


def test_stop_list_anti_join_is_broadcast(spark):
    df = files.remove_stopwords(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    anti = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert anti and all("BroadcastHashJoin" in line for line in anti)


def test_query_match_is_broadcast(spark):
    index = files.main_index(spark, data_dir("sf0.001"))
    df = query_index(index, ["lu", "no", "zz"])
    df.collect()
    plan = plan_of(df)
    inner = [line for line in plan.splitlines() if "Inner" in line and "term" in line and "Join" in line]
    assert any("BroadcastHashJoin" in line for line in inner)


def test_scans_are_pruned(spark):
    df = files.term_frequency_files(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    listing_scans = [line for line in plan.splitlines() if "file_listing.parquet" in line]
    assert listing_scans and all("n_bytes" not in line and "mtime" not in line for line in listing_scans)


def test_tokens_computed_once_for_index(spark):
    df = build_index(documents.documents_corpus(spark, data_dir("sf0.001")), documents.common_words(spark))
    df.collect()
    plan = plan_of(df)
    # Later branches reuse the first shuffle of the counts instead of tokenizing again.
    assert "ReusedExchange" in plan


def test_index_rows_are_not_shuffled_once_counted(spark):
    """Frequencies and norms come to the stored counts, not the other way round."""
    for df in (files.tfidf_files(spark, data_dir("sf0.001")), files.main_index(spark, data_dir("sf0.001"))):
        df.collect()
        plan = plan_of(df).split("== Initial Plan ==")[0]
        assert "SortMergeJoin" not in plan and "hashpartitioning(term" not in plan
