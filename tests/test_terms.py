"""The term rule on hand-made strings."""

import pytest
from pyspark.sql import functions as F

from termrank.functions.terms import terms_of

# Strings invented for the test (the addresses and URLs are made up).
CASES = [
    ("Hello, WORLD!", ["hello", "world"]),
    ("tea-cup--a", ["tea-cup", "a"]),
    ("a---b", ["a", "b"]),
    ("don't 'tis dogs'", ["don't", "tis", "dogs"]),
    ("1952 *** --", []),
    ("3rd b2b mp3", ["rd", "b2b", "mp"]),
    ("(http://example.org/a/1/).", ["http://example.org/a"]),
    ("me@example.org", ["me@example.org"]),
    ("key=value", ["key=value"]),
    ("café über niño", ["caf", "ber", "niño"]),
    ("a\xa0b", ["a\xa0b"]),
    ("a\x0bb", ["a\x0bb"]),
    ("a\tb\r\nc\fd", ["a", "b", "c", "d"]),
    ("", []),
    ("  double  spaces ", ["double", "spaces"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_term_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(terms_of(F.col("text"))).first()[0] == expected


def test_null_text_has_no_terms(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(F.explode(terms_of(F.col("text")))).count() == 0
