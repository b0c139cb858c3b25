"""Rankings: full order, ties, per-group top k, independence from partitioning."""

import random

from pyspark.sql import functions as F

from termrank.operators.search import first_ranked, rank_documents, top_k


def brute_force(rows, k=None):
    by_query = {}
    for q, d, s in rows:
        by_query.setdefault(q, []).append((d, s))
    out = []
    for q, docs in by_query.items():
        docs.sort(key=lambda x: (-round(x[1], 12), x[0]))
        for i, (d, s) in enumerate(docs[: k if k is not None else len(docs)]):
            out.append((q, i + 1, d, s))
    return sorted(out)


def make_scores(spark, n=2000, queries=7, seed=3):
    rnd = random.Random(seed)
    # One hot query holds most rows; ties are frequent.
    rows = [(0 if queries == 1 or rnd.random() < 0.6 else rnd.randrange(1, queries), f"d{i:05d}", rnd.choice([0.5, 0.25, rnd.random()]))
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "query_id long, doc_id string, score double").repartition(5)


def test_full_ranking_matches_brute_force(spark):
    rows, df = make_scores(spark)
    got = sorted(tuple(r) for r in rank_documents(df, ["query_id"]).collect())
    assert got == brute_force(rows)


def test_single_query_ranking(spark):
    rows, df = make_scores(spark, queries=1)
    got = [tuple(r) for r in rank_documents(df.drop("query_id")).orderBy("rank").collect()]
    assert got == [(r, d, s) for _, r, d, s in brute_force([(0, d, s) for _, d, s in rows])]


def test_top_k_per_request_with_own_k(spark):
    rows, df = make_scores(spark)
    ks = {q: q % 4 * 3 - 1 for q in range(7)}
    with_k = df.join(spark.createDataFrame(list(ks.items()), "query_id long, k int"), "query_id")
    got = sorted(tuple(r) for r in top_k(with_k, F.col("k"), ["query_id"]).collect())
    want = [r for r in brute_force(rows) if r[1] <= max(ks[r[0]], 0)]
    assert got == sorted(want)


def test_literal_k_and_partitioning_do_not_matter(spark):
    rows, df = make_scores(spark)
    a = sorted(tuple(r) for r in first_ranked(df, ["query_id"], 5).select("query_id", "rank", "doc_id", "score").collect())
    b = sorted(tuple(r) for r in first_ranked(df.repartition(1), ["query_id"], 5).select("query_id", "rank", "doc_id", "score").collect())
    assert a == b == [r for r in brute_force(rows) if r[1] <= 5]


def test_top_k_with_known_largest_k(spark):
    rows, df = make_scores(spark)
    ks = {q: q % 4 * 3 - 1 for q in range(7)}
    with_k = df.join(spark.createDataFrame(list(ks.items()), "query_id long, k int"), "query_id")
    got = sorted(tuple(r) for r in top_k(with_k, F.col("k"), ["query_id"], max_k=max(ks.values())).collect())
    want = [r for r in brute_force(rows) if r[1] <= max(ks[r[0]], 0)]
    assert got == sorted(want)
