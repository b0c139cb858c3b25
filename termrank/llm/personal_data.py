"""Personal data by bootstrapped contextual extraction.

Addresses and numbers of a fixed form are the seeds. The word before a seed is a
lexical pattern. Patterns and the identifiers that follow them form a graph, in
which both sides score each other: a pattern is as good as the share of its
occurrences that introduce known identifiers, and an unseen identifier is as
certain as the patterns before it make it. Identifiers that end up certain are
reported beside the seeds. Everything is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Matches are leftmost and do not overlap. A run of characters is entered at its start or where the last match
# ended, and never given back, so that long runs take linear time.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A word that could be an identifier: it holds a digit or an at sign.
    "other": r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[0-9A-Za-z])?",
}
# What a text must contain for a pattern to match.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "other": "[0-9@]"}

ROUNDS = 3
# A pattern counts from this many different identifiers on; an unseen identifier is reported from this certainty on.
LEAST_IDENTIFIERS, LEAST_CERTAINTY = 5, 0.8
# Characters in which the word before a match is looked for.
_BEFORE = 80


def _found(text: str, kind: str) -> Column:
    """Every match of a pattern with the length of the text between it and the one before, and the word in front."""
    pattern = F.lit(_PATTERNS[kind])
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, _PATTERNS[kind], -1)
    word = lambda gap: F.lower(F.regexp_extract(F.right(gap, F.lit(_BEFORE)), r"(\S+)\s*$", 1))
    entries = F.transform(F.arrays_zip(matches.alias("match"), gaps.alias("gap")), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), m["match"].alias("match"), F.char_length(m["gap"]).alias("gap"), word(m["gap"]).alias("before")))
    return F.when(F.col(text).rlike(_SIGNS[kind]), F.filter(entries, lambda e: e["match"].isNotNull()))


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match of a seed pattern has the numbers that its kind asks for."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    backwards = F.reverse(digits)

    def luhn(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    checksum = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), luhn)
    n = F.char_length(digits)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when((kind == "card") & n.between(14, 19), checksum % 10 == 0)
            .when(kind == "phone", n.between(10, 15)).otherwise(False))


def _marks(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Seeds and other identifiers with their places; a row without a kind for every text with neither."""
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    arrays = [F.coalesce(_found("text", kind), F.array()) for kind in _PATTERNS]
    found = numbered.select("row", "doc_id", F.explode_outer(F.concat(*arrays)).alias("m")).select("row", "doc_id", "m.*")
    found = scratch.store(found, "matches")
    earlier = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.char_length("match")).over(earlier)
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("match"))
    seeds = placed.withColumn("seed", _passes(F.col("kind"), F.col("match")))
    seeds = seeds.filter(F.col("kind").isNull() | F.col("seed") | (F.col("kind") == "other"))
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    free = (F.coalesce(F.max(F.when(F.col("seed"), F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("seed"), F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    # A text whose other identifiers all overlap seeds still has its seeds, so no row of ``docs`` is lost.
    kept = seeds.withColumn("_free", free).filter(F.col("kind").isNull() | F.col("seed") | F.col("_free"))
    return kept.select("row", "doc_id", "kind", "match", "before", "start", "end", "seed")


def _certain(marks: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``match, kind, certainty`` of the unseen identifiers that the patterns make certain."""
    edges = marks.filter("kind is not null and before != ''").groupBy("before", "match", "kind", "seed").agg(F.count("*").alias("n"))
    edges = scratch.store(edges, "edges")
    patterns = edges.filter("seed").groupBy("before").agg(F.count_distinct("match").alias("_seeds")).filter(
        F.col("_seeds") >= LEAST_IDENTIFIERS).select("before")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before")).groupBy("before").agg(F.count("*").alias("total"))
    patterns = scratch.store(patterns.join(words, "before"), "patterns")
    edges = scratch.store(edges.join(patterns, "before"), "pattern-edges")
    seeds = edges.filter("seed").select("match", F.col("kind").alias("as"), F.lit(1.0).alias("certainty")).distinct()
    known = seeds
    for step in range(ROUNDS):
        scores = edges.join(known, "match").groupBy("before", "as").agg(
            F.least(F.sum(F.col("n") * F.col("certainty")) / F.first("total"), F.lit(0.999)).alias("score"))
        scores = scratch.store(scores, f"scores-{step}")
        unseen = edges.filter("not seed").join(scores, "before").groupBy("match", "as").agg(
            (1 - F.exp(F.sum(F.ln(1 - F.col("score"))))).alias("certainty"))
        known = scratch.store(seeds.unionByName(unseen.join(seeds, ["match", "as"], "left_anti")), f"known-{step}")
    best = known.groupBy("match").agg(F.max(F.struct("certainty", "as")).alias("best")).filter(F.col("best.certainty") >= LEAST_CERTAINTY)
    return best.select("match", F.col("best.as").alias("as"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, seeds, spans`` for every row of ``docs``.

    Both are arrays of ``start, nth, end`` in code points (end exclusive) by
    place, where ``nth`` is the position of the kind in ``KINDS``; ``spans`` adds
    identifiers found by their context to the seeds. A NULL text is empty. Rows
    that repeat an id stay apart.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marks = scratch.store(_marks(texts, scratch), "marks")
    certain = scratch.store(_certain(marks, texts, scratch), "certain")
    named = marks.join(certain, "match", "left")
    kind = F.when(F.col("seed"), F.col("kind")).otherwise(F.col("as"))
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("nth"), "end")
    return named.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list(F.when(F.col("seed"), span))).alias("seeds"),
        F.array_sort(F.collect_list(F.when(kind.isNotNull(), span))).alias("spans")).drop("row")


def _listed(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["nth"].cast("int") - 1), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every text of the ``documents`` table."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda i: F.size(F.filter("seeds", lambda s: s["nth"] == i + 1)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_listed("seeds"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
