"""Quality rules that reject robust multivariate outliers.

Every text gets four statistics: mean word length, symbols a word, repeated lines
and repeated words. For each language and source, a minimum-covariance-determinant
estimate describes the usual texts: starting from medians, the closest three
quarters of the texts are chosen and their mean and covariance taken, again and
again. A text whose Mahalanobis distance from it is too large is rejected.
All steps are DataFrame operations: the estimates are sums, and the closest three
quarters are found by an approximate quantile, so no group meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Rules that hold for any text.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
# Share of a group's texts that an estimate is made from, and the factor that makes the covariance of the
# closest three quarters of normally distributed points in four dimensions that of all of them.
CORE, CORE_FACTOR = 0.75, 1.486
STEPS = 4
# The 0.9999 quantile of the chi-square distribution with four degrees of freedom.
CUTOFF = 23.51
# A deviation below this counts as none, even where a group's texts hardly differ.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1}
# Sources with fewer texts in a language share an estimate.
LEAST_TEXTS = 200

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


# Bits of a window's place in the text beside its hash in one sortable number; no text has more words.
_PLACE_BITS = 31


def _equal_neighbours(items: str, key) -> Column:
    """The elements of a sorted array whose key equals that of the element before or after."""
    return F.filter(items, lambda item, i: (key(item) == key(F.get(items, i - 1))) | (key(item) == key(F.get(items, i + 1))))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole text.

    Repeated three-word windows are found within the row: numbers made of a part
    of the window's hash and its place are sorted, and only neighbours with equal
    parts are sorted again by the whole hash. A NULL text has zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(text, _SPACES), ""))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "_windows": windows,
    })
    counted = counted.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    part = F.lit(-1 << _PLACE_BITS)
    marks = F.transform("_windows", lambda h, i: h.bitwiseAND(part).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_marks", F.when(repeats, F.sort_array(marks))).drop("_words", "_lines")
    likely = _equal_neighbours("_marks", lambda mark: F.shiftright(mark, _PLACE_BITS))
    counted = counted.withColumn("_likely", F.transform(likely, lambda mark: mark.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int"))).drop("_marks")
    counted = counted.withColumn("_hashed", F.array_sort(F.transform(
        "_likely", lambda i: F.struct(F.get("_windows", i).alias("hash"), i.alias("place"))))).drop("_windows", "_likely")
    twice = _equal_neighbours("_hashed", lambda window: window["hash"])
    counted = counted.withColumn("_places", F.array_sort(F.transform(twice, lambda window: window["place"]))).drop("_hashed")
    new_words = F.transform("_places", lambda place, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - place, F.lit(3))))
    covered = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def _features() -> dict[str, Column]:
    """The vector of a text; a few invisible usual words keep short texts from standing out by chance."""
    words = F.col("n_words") + F.lit(20)
    return {
        "word_length": F.ln((F.col("word_chars") + F.lit(100)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") * F.lit(5) / words),
        "repeats": F.col("n_repeat_words") / words,
    }


_NAMES = list(LEAST_SPREAD)


def _factor(estimate: DataFrame) -> DataFrame:
    """Adds the Cholesky factor (``l_i_j``) of the covariance (``c_i_j``, only the diagonal where the rest is missing)."""
    for j in range(len(_NAMES)):
        for i in range(j, len(_NAMES)):
            value = F.col(f"c_{i}_{j}")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimate = estimate.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return estimate.select("_group", *(f"m_{i}" for i in range(len(_NAMES))), *(f"l_{i}_{j}" for i in range(len(_NAMES)) for j in range(i + 1)))


def _with_distance(points: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance from the group's estimate (NULL for a group without one)."""
    out, scaled = points.join(estimate, "_group", "left"), []
    for i, name in enumerate(_NAMES):
        value = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"_z{k}")
        out = out.withColumn(f"_z{i}", value / F.col(f"l_{i}_{i}"))
        scaled.append(f"_z{i}")
    distance = sum((F.col(z) * F.col(z) for z in scaled), F.lit(0.0))
    return out.withColumn("distance", distance).select(*points.columns, "distance")


def _estimates(points: DataFrame, scratch: Scratch) -> DataFrame:
    """Location and scatter of every ``_group`` from its closest texts."""
    medians = scratch.store(points.groupBy("_group").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(_NAMES))), "medians")
    spread = points.join(medians, "_group").groupBy("_group").agg(
        *(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(_NAMES))),
        *(F.pow(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5, 1000), 2).alias(f"v_{i}") for i, n in enumerate(_NAMES)))
    floors = [least**2 for least in LEAST_SPREAD.values()]
    start = spread.withColumns({f"c_{i}_{j}": F.col(f"v_{i}") + floors[i] if i == j else F.lit(0.0) for i in range(len(_NAMES)) for j in range(i + 1)})
    estimate = scratch.store(_factor(start), "estimate-0")
    for step in range(1, STEPS + 1):
        measured = _with_distance(points, estimate)
        limits = scratch.store(measured.groupBy("_group").agg(F.percentile_approx("distance", CORE, 1000).alias("_limit")), f"limits-{step}")
        core = measured.join(limits, "_group").filter("distance <= _limit")
        moments = core.groupBy("_group").agg(
            *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(_NAMES)),
            *((CORE_FACTOR * F.covar_pop(a, _NAMES[j]) + (floors[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i, a in enumerate(_NAMES) for j in range(i + 1)))
        estimate = scratch.store(_factor(moments), f"estimate-{step}")
    return estimate


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  keep_text: bool = True) -> DataFrame:
    """``docs`` with the counts of ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    their words in repeated windows; they take no part in the estimates.
    ``distance`` is the squared distance from the usual texts of the language and
    source. NULL is a language or source of its own; a NULL text fails. Columns
    of ``docs`` with the names of added ones are replaced. ``keep_text`` tells
    whether the text is part of the result.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept", "_group", *_NAMES]
    given = docs.withColumns({"_lang": F.col(lang_col), "_source": F.col(source_col), "_text": F.col(text_col)}).drop(*added)
    counted = text_statistics(given, "_text").drop("_text", *([] if keep_text else [text_col]))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = scratch.store(counted.withColumns(_features()).withColumn("base_failed", failed), "rows")

    sizes = scratch.store(rows.groupBy(F.xxhash64(F.struct("_lang", "_source")).alias("_own")).agg(F.count("*").alias("_texts")), "sizes")
    own, shared = F.xxhash64(F.struct("_lang", "_source")), F.xxhash64(F.struct("_lang"))
    grouped = rows.withColumn("_own", own).join(sizes, "_own").withColumn(
        "_group", F.when(F.col("_texts") >= LEAST_TEXTS, F.col("_own")).otherwise(shared)).drop("_own", "_texts", "_lang", "_source")
    points = scratch.store(grouped.filter(~F.col("base_failed")).select("_group", *_NAMES), "points")
    judged = _with_distance(grouped, _estimates(points, scratch))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).drop("_group", *_NAMES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document in the ``documents`` table."""
    judged = judge_quality(read_table(spark, folder, "documents"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
