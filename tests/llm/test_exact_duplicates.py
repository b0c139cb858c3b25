"""Exact duplicates against a plain grouping of normalised texts. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from termrank.llm import exact_duplicates

WORDS = ["anden", "bethel", "corin", "dalem", "haben", "geran", "été", "über", "день", "日本語", "x"]


def prose(seed, n, gap=" "):
    return gap.join(random.Random(seed).choices(WORDS, k=n))


def expected(rows):
    """For each row's place: the id that stays, the group's size and the digest."""
    groups = {}
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc, _), text in zip(rows, texts):
        groups.setdefault(text, []).append(doc)
    return sorted((str(doc), str(min((d for d in groups[t] if d is not None), default=None)), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for (doc, _), t in zip(rows, texts))


@pytest.mark.parametrize("id_bits", [64, 2])
def test_copies_equal_a_plain_grouping_even_if_identifiers_collide(spark, monkeypatch, id_bits):
    monkeypatch.setattr(exact_duplicates, "ID_BITS", id_bits)
    long = prose(1, 5000)
    rows = [(9, long), (3, long.replace(" ", " \n\t ")), (4, long + " "), (5, long + "  "), (6, long[:-1]), (7, None), (8, ""), (1, " "), (2, " "),
            (10, "z" * 20000), (11, "z" * 20000), (12, "z" * 19999), (13, prose(2, 40)), (13, prose(2, 40)), (None, prose(2, 40)), (None, "only")]
    rows += [(100 + i, prose(i % 7, 3000)) for i in range(20)]
    docs = spark.createDataFrame([(*row, "given") for row in rows], "doc_id long, text string, kept string")
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected(rows)
    stay = [r for r in got if r.kept]
    assert all(r.doc_id == r.keep_id for r in stay) and len(stay) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in stay})


def test_chunks_hold_the_whole_text_and_return_after_an_insertion(spark):
    text = prose(3, 4000)
    docs = spark.createDataFrame([(1, text), (2, "new words in front " + text), (3, None)], "doc_id long, text string")
    cut = docs.selectExpr("doc_id", f"regexp_extract_all(text, r'{exact_duplicates.CHUNK}', 0) AS chunks").collect()
    assert "".join(cut[0].chunks) == text and max(map(len, cut[0].chunks)) <= 4096
    ids = {r.doc_id: r.ids for r in exact_duplicates.recipes(docs).collect()}
    assert ids[3] == [] and len(set(ids[1]) & set(ids[2])) > len(ids[1]) * 0.8


def test_an_empty_table(spark):
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
