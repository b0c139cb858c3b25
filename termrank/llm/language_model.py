"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of letters.

The model predicts every byte of a text from up to four before it. The logarithm
of an interpolated probability is a sum: each run of one to five bytes adds what it
changes as the end of a run, and what it changes as the context of the next byte.
The model is therefore one table of runs with a number each. It is made from all
trusted texts and grows with the variety of their language. A document's
perplexity comes from looking up its runs in that table, a shard at a time, and adding up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.hashing import PIECE_BYTES, texts_of
from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Trusted texts are dealt into so many folds; the first sets the thresholds, the others train the model.
FOLDS = 5
# A text is kept up to this quantile of the held-out trusted texts' perplexity in its language.
QUANTILE = 0.99
# Words of usual text that every text is taken to have besides its own, so that one rare word does not condemn a short text.
USUAL_WORDS = 30
# The longest runs of the model, in bytes.
ORDER = 5
# The model is sent to the tasks in shards of about so many runs, one after another.
SHARD_RUNS = 4_000_000

# A run is a number of ORDER symbols, the first one highest; shorter runs end in zeros. Bytes are the symbols 1 to 256.
SYMBOL_BITS = 9
START, END = 257, 258
_LAST = [((1 << SYMBOL_BITS) - 1) << SYMBOL_BITS * (ORDER - k) for k in range(1, ORDER + 1)]
_ALL = (1 << SYMBOL_BITS * ORDER) - 1


def _runs(text: np.ndarray) -> Iterator[np.ndarray]:
    """The longest run from each place of a text between its start and end, a piece of the text at a time."""
    symbols = np.zeros(len(text) + 1 + ORDER, dtype=np.uint16)
    symbols[0], symbols[len(text) + 1] = START, END
    np.add(text, 1, out=symbols[1 : len(text) + 1], dtype=np.uint16)
    for at in range(0, len(text) + 2, PIECE_BYTES):
        n = min(PIECE_BYTES, len(text) + 2 - at)
        runs = np.zeros(n, dtype=np.int64)
        for i in range(at, at + ORDER):
            runs <<= SYMBOL_BITS
            runs |= symbols[i : i + n]
        yield runs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest runs of all texts, counted over about a megabyte at a time."""
    def batch_of(waiting: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(np.concatenate(waiting), return_counts=True)], ["run", "n"])

    for batch in batches:
        waiting, size = [], 0
        for text in texts_of(batch.column("_text")):
            for runs in _runs(text) if len(text) else ():
                waiting.append(runs)
                size += len(runs)
                if size >= PIECE_BYTES:
                    yield batch_of(waiting)
                    waiting, size = [], 0
        if waiting:
            yield batch_of(waiting)


def _with_shorter(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs that begin the given ones, with their counts; the empty run counts the predicted symbols."""
    runs, times = np.unique(runs, return_counts=True)
    found, counts = [np.zeros(1, np.int64)], [np.array([times[runs >> SYMBOL_BITS * (ORDER - 1) != START].sum()])]
    for k, last in enumerate(_LAST, 1):
        begins = runs >> SYMBOL_BITS * (ORDER - k)
        first = np.flatnonzero(np.concatenate(([True], begins[1:] != begins[:-1])))
        sums, shorter = np.add.reduceat(times, first), begins[first] << SYMBOL_BITS * (ORDER - k)
        whole = shorter & last != 0
        found.append(shorter[whole])
        counts.append(sums[whole])
    return np.concatenate(found), np.concatenate(counts)


def _sums(shard: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the runs of a shard add to each text, and how many symbols of the text are predicted."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shard.value
        for batch in batches:
            bits, predicted = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for i, text in enumerate(texts_of(batch.column("_text"))):
                for runs in _runs(text) if len(text) else ():
                    found, times = _with_shorter(runs)
                    at = np.searchsorted(known, found)
                    bits[i] += np.dot(values[at] * (known[at] == found), times)
                    predicted[i] += times[0]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(bits), pa.array(predicted)], ["_key", "bits", "predicted"])
    return sums


def _discounts(once: int, twice: int, thrice: int, four: int) -> list[float]:
    """What is taken from counts of 1, 2 and 3 or more, from how many runs were counted once to four times."""
    once, twice, thrice, four = (max(n, 1) for n in (once, twice, thrice, four))
    share = once / (once + 2 * twice)
    wanted = 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice
    return [min(max(d, 0.1), 0.95 * i) for i, d in enumerate(wanted, 1)]


def _by_length(values: list) -> Column:
    """The value for a run's length."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("length"))


def _counts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``length, run, n``: how often the longest runs and those from a text's start occur, and after how many symbols all others."""
    longest = texts.mapInArrow(_counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    begins = F.explode(F.array(*(F.struct(F.lit(k).alias("length"), F.col("run").bitwiseAND(F.lit(sum(_LAST[:k]))).alias("run")) for k in range(1, ORDER + 1))))
    whole = scratch.store(longest.select(begins.alias("r"), "n").select("r.*", "n"), "runs").filter(F.col("run").bitwiseAND(_by_length(_LAST)) != 0)
    runs = scratch.store(whole.groupBy("length", "run").agg(F.sum("n").alias("n")), "all-runs")
    from_start = F.shiftright("run", SYMBOL_BITS * (ORDER - 1)) == START
    rest = F.shiftleft("run", SYMBOL_BITS).bitwiseAND(F.lit(_ALL))
    preceded = runs.filter("length > 1").groupBy((F.col("length") - 1).alias("length"), rest.alias("run")).agg(F.count("*").alias("n"))
    counted = runs.filter((F.col("length") == ORDER) | from_start & (F.col("length") > 1))
    return scratch.store(counted.unionByName(preceded), "counts")


def train(texts: DataFrame, scratch: Scratch, text_col: str = "text") -> DataFrame:
    """The model of all given texts: ``run, bits``, what each run adds to the logarithm of a text's probability."""
    counts = _counts(texts.select(F.col(text_col).cast("binary").alias("_text")), scratch)
    seen = {r[0]: r[1:] for r in counts.groupBy("length").agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).collect()}
    one, two, more = zip(*(_discounts(*seen.get(k, (0, 0, 0, 0))) for k in range(1, ORDER + 1)))
    taken = F.when(F.col("n") == 1, _by_length(one)).when(F.col("n") == 2, _by_length(two)).otherwise(_by_length(more))
    context = F.col("run").bitwiseAND(_by_length([sum(_LAST[:k]) for k in range(ORDER)]))
    named = counts.select("length", "run", "n", taken.alias("taken"), context.cast("long").alias("context"))
    contexts = scratch.store(named.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("rest")), "contexts")
    # Before anything is known, all bytes and the end of the text are equally likely.
    even = F.lit(1 / 257)
    levels = [counts.sparkSession.range(1).select(F.lit(0).cast("long").alias("run"), even.alias("p"), F.log2(even).alias("own"))]
    for k in range(1, ORDER + 1):
        shorter = levels[-1].select(F.col("run").alias("shorter"), F.col("p").alias("usual"))
        runs = named.filter(F.col("length") == k).withColumn("shorter", F.shiftleft("run", SYMBOL_BITS).bitwiseAND(F.lit(_ALL)))
        usual = F.col("rest") * F.col("usual")
        p = (F.col("n") - F.col("taken")) / F.col("total") + usual
        levels.append(scratch.store(runs.join(contexts, "context").join(shorter, "shorter").select("run", p.alias("p"), F.log2(p / usual).alias("own")), f"runs-of-{k}"))
    ends = reduce(DataFrame.unionByName, levels).select("run", "own")
    bits = F.coalesce("own", F.lit(0.0)) + F.coalesce(F.log2("rest"), F.lit(0.0))
    return scratch.store(ends.join(contexts.withColumnRenamed("context", "run"), "run", "full").select("run", bits.alias("bits")), "model")


def perplexities(keyed: DataFrame, model: DataFrame, scratch: Scratch, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """``_key, perplexity`` (of a byte) for every ``_key`` of ``keyed`` whose ``_text`` is not empty.

    Rows that share a key must share their text; their sums grow alike, so the perplexity is that of one.
    No run is shuffled: each shard of the model is small enough for every task, and the texts are read once a shard.
    """
    spark = keyed.sparkSession
    texts = keyed.select("_key", F.col("_text").cast("binary").alias("_text"))
    # An odd number spreads the runs, whose last bits are often zero.
    shards = model.count() // shard_runs | 1
    parts = []
    for i in range(shards):
        shard = model.filter(F.col("run") % shards == i).sort("run").toArrow()
        # A last run that no text has gives every search a place to end.
        sent = spark.sparkContext.broadcast((np.append(shard["run"].to_numpy(), 1 << 62), np.append(shard["bits"].to_numpy(), 0.0)))
        parts.append(scratch.store(texts.mapInArrow(_sums(sent), "_key long, bits double, predicted long"), f"sums-{i}"))
        sent.unpersist()
    # Every shard counts the same predicted symbols.
    sums = reduce(DataFrame.unionByName, parts).filter("predicted > 0").groupBy("_key").agg((F.sum("bits") * shards / F.sum("predicted")).alias("mean"))
    return sums.select("_key", F.pow(F.lit(2.0), -F.col("mean")).alias("perplexity"))


def classify_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang, n_words, perplexity, threshold, kept`` for every row of ``docs``.

    ``trusted`` names the ids of good texts. A language's threshold comes from
    its held-out trusted texts; a language without any takes the largest of the
    others, and without any at all every text is kept. NULL is a language of its
    own. The perplexity of a short text counts less. A document without words has
    no perplexity and is not kept.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("_text"))
    # Equal texts have one key, so copies of a held-out text are held out with it.
    keyed = named.withColumn("_key", F.xxhash64("_text"))
    ids = scratch.store(trusted.select(F.col(id_col).alias("doc_id")).distinct(), "trusted")
    held_out = F.pmod("_key", F.lit(FOLDS)) == 0
    # Labels grow with the documents, so they are never sent to all tasks; hashing them spares sorting the texts.
    model = train(keyed.filter(~held_out).join(ids.hint("shuffle_hash"), "doc_id", "left_semi"), scratch, "_text")
    scores = scratch.store(perplexities(keyed, model, scratch), "scores")
    n_words = F.size(F.regexp_extract_all("_text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    rows = keyed.select("doc_id", "lang", "_key", F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
    perplexity = F.when(F.col("n_words") > 0, F.col("perplexity")).alias("perplexity")
    scored = scratch.store(rows.join(scores, "_key", "left").select(*rows.columns, perplexity), "scored")
    limits = scored.filter(held_out).join(ids, "doc_id", "left_semi").groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("perplexity", 0.5, 10000).alias("_usual"),
        F.percentile_approx("perplexity", QUANTILE, 10000).alias("_own"))
    limits = scratch.store(limits, "limits")
    largest = limits.agg(F.max("_own").alias("_largest"))
    judged = scored.join(limits, scored["lang"].eqNullSafe(limits["_lang"]), "left").join(F.broadcast(largest))
    threshold = F.coalesce("_own", "_largest", F.lit(float("inf")))
    usual = F.coalesce("_usual", "perplexity")
    smoothed = usual * F.pow(F.col("perplexity") / usual, F.col("n_words") / (F.col("n_words") + USUAL_WORDS))
    return judged.select("doc_id", "lang", "n_words", "perplexity", threshold.alias("threshold"),
                         F.coalesce(smoothed <= threshold, F.lit(False)).alias("kept"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for the ``documents`` table; trusted are texts labelled good and not toxic."""
    labels = read_table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return classify_quality(read_table(spark, folder, "documents"), labels)
