"""Spelling, past months, standing queries, signed changes, families, phrases and topics against plain versions on small made-up data."""

import random
from datetime import datetime, timezone

import pytest
from termrank.operators.standing import file_queries, satisfied
from tests.oracle import  data_dir


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def at(month, day, hour=0):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


CHANGES = "change_id long, name string, action string, body string, changed_at timestamp"


def test_a_query_is_met_only_by_its_rarest_term(spark):
    terms = spark.createDataFrame([(1, "common"), (1, "rare"), (2, "common"), (3, "common"), (3, "café-bar")], "query_id long, term string")
    filed = file_queries(terms)
    assert {r.query_id: r.key for r in filed.collect()} == {1: "rare", 2: "common", 3: "café-bar"}
    texts = spark.createDataFrame([(7, "Common rare -- words"), (8, "rare, alone"), (9, None)], "change_id long, text string")
    assert sorted((r.change_id, r.query_id) for r in satisfied(texts, filed).collect()) == [(7, 1), (7, 2)]


@pytest.fixture
def feed(spark, scratch):
    """The change feed in files that arrive in two halves, with some changes delivered again: its folder and a function that adds a half."""
    rows = spark.read.parquet(f"{data_dir('odd')}/corpus_changes.parquet")
    halves = rows.randomSplit([0.5, 0.5], seed=4)

    def arrive(half):
        again = halves[1 - half].limit(20)
        halves[half].unionByName(again).repartition(3).write.mode("append").parquet(f"{scratch}/feed")
        return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")

    return arrive
