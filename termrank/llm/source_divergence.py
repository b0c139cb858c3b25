"""How far the vocabulary of each source of texts diverges from the others.

Only terms found in enough documents of a language count. They are found by
refining byte prefixes level by level: a prefix is as frequent as the number of
documents with any term that starts so, and no term is more frequent than its
prefixes. So each level sums up only the extensions of prefixes that were frequent
on the level before, and the many rare terms never reach the cluster-wide counts.
Every level's prefixes are as long again as those before, until all that are left
are complete terms.

One pass over the texts counts, inside each task, documents by prefix and
occurrences by term. These tallies are stored; everything after works on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.llm.hashing import distinct, texts_of
from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

MIN_DOCUMENTS = 30
# Added to every count, so that a term that a source lacks has a share too.
SMOOTHING = 5
# Shares are counted in billionths.
SCALE = 1_000_000_000
# Terms reported for each source.
TOP_TERMS = 50

# Bytes of the first level's prefixes.
FIRST_BYTES = 4
# Text that is counted in one go, and tallies that a task gathers before it passes them on.
PIECE_BYTES, MAX_TALLIES = 4 << 20, 1_000_000
# Owners of tallies are numbers: a language's above these bits, its source's below. More levels than LEVELS no text can fill.
SOURCE_BITS, LEVELS = 32, 64
# Stands after a complete term; no term holds it.
END = b"\0"

# Terms are runs of ASCII letters and bytes of other characters; A-Z count as a-z.
_IS_TERM = np.zeros(256, dtype=bool)
_IS_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_TALLIES = "owner long, level int, prefix binary, n long"


def terms_in(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Start offsets of the terms in ``data`` and the terms themselves."""
    inside = np.concatenate(([False], _IS_TERM[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = _LOWER[data[inside[1:-1]]]
    return starts, pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    found = values.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), dtype=bool), ordered[1:] != ordered[:-1])))


def _counted(texts: list[np.ndarray], owners: np.ndarray) -> Iterator[pa.Table]:
    """Tallies of some texts: occurrences of terms by source on level 0, documents with a prefix by language above."""
    gap = np.zeros(1, dtype=np.uint8)
    starts, terms = terms_in(np.concatenate([part for text in texts for part in (text, gap)]))
    if not len(starts):
        return
    codes, names = _codes(terms)
    docs = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right")
    known, group_of = np.unique(owners, return_inverse=True)
    langs, lang_of = np.unique(known >> SOURCE_BITS << SOURCE_BITS, return_inverse=True)

    def table(level: int, keys: np.ndarray, names: pa.Array, owners: np.ndarray) -> pa.Table:
        keys = np.sort(keys)
        first = _runs(keys)
        owner, code = np.divmod(keys[first], len(names))
        return pa.table({"owner": owners[owner], "level": np.full(len(first), level, np.int32), "prefix": names.take(pa.array(code)),
                         "n": np.diff(first, append=len(keys))})

    ended = pc.binary_join_element_wise(names, pa.scalar(END, names.type), pa.scalar(b"", names.type))
    yield table(0, group_of[docs] * len(names) + codes, ended, known)
    # Each term once a document; then on every level each prefix once a document.
    docs, codes = np.divmod(distinct(docs * len(names) + codes), len(names))
    lengths, level, size = pc.binary_length(ended).to_numpy(), 1, FIRST_BYTES
    while len(docs):
        of_term, prefixes = _codes(pc.binary_slice(ended, 0, size))
        doc, prefix = np.divmod(distinct(docs * len(prefixes) + of_term[codes]), len(prefixes))
        yield table(level, lang_of[group_of[doc]] * len(prefixes) + prefix, prefixes, langs)
        longer = lengths[codes] > size
        docs, codes, level, size = docs[longer], codes[longer], level + 1, size * 2


def _added_up(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One tally for each owner, level and prefix; empties ``tables``."""
    whole = pa.concat_tables(tables).combine_chunks()
    tables.clear()
    codes, names = _codes(whole["prefix"].combine_chunks())
    owners, owner = np.unique(whole["owner"].to_numpy(), return_inverse=True)
    keys = (owner * LEVELS + whole["level"].to_numpy()) * len(names) + codes
    order = np.argsort(keys)
    keys = keys[order]
    first = _runs(keys)
    n = np.add.reduceat(whole["n"].to_numpy()[order], first)
    rest, code = np.divmod(keys[first], len(names))
    owner, level = np.divmod(rest, LEVELS)
    columns = {"owner": owners[owner], "level": level.astype(np.int32), "prefix": names.take(pa.array(code)).cast(pa.binary()), "n": n}
    yield from pa.table(columns).to_batches(max_chunksize=100_000)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tallies of a task's rows, added up over many batches."""
    waiting: list[pa.Table] = []
    for batch in batches:
        start, size, owners = 0, 0, batch["owner"].to_numpy()
        texts: list[np.ndarray] = []
        for at, text in enumerate(texts_of(batch["_text"]), 1):
            texts.append(text)
            size += len(text)
            if size >= PIECE_BYTES or at == len(batch):
                waiting.extend(_counted(texts, owners[start:at]))
                start, size, texts = at, 0, []
                if sum(map(len, waiting)) > MAX_TALLIES:
                    yield from _added_up(waiting)
    if waiting:
        yield from _added_up(waiting)


def frequent_terms(tallies: DataFrame, scratch: Scratch, least: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, prefix, term`` of all terms in at least ``least`` documents of their language, by refining prefixes.

    ``term`` is a number of its own for each term of a language.
    """
    level, size, frequent, kept = 1, FIRST_BYTES, None, []
    while frequent is None or frequent.filter("not complete").head(1):
        rows = tallies.filter(F.col("level") == level).select(_lang("owner").alias("lang"), "prefix", "n")
        if frequent is not None:
            start = frequent.select("lang", F.col("prefix").alias("_start"))
            rows = rows.withColumn("_start", F.substring("prefix", 1, size // 2)).join(start, ["lang", "_start"], "left_semi")
        counted = rows.groupBy("lang", "prefix").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        frequent = scratch.store(counted.select("lang", "prefix", F.endswith("prefix", F.lit(END)).alias("complete")), f"prefixes-{level}")
        kept.append(frequent.filter("complete").select("lang", "prefix"))
        level, size = level + 1, size * 2
    return scratch.store(reduce(DataFrame.unionByName, kept).withColumn("term", F.monotonically_increasing_id()), "frequent")


def _lang(owner: str) -> Column:
    """The number of the language that an owner of tallies belongs to."""
    return F.shiftright(owner, SOURCE_BITS)


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in billionths plus one, from whole numbers of any size."""
    exact = lambda text: f"cast({text} as decimal(20,0))"
    return F.expr(f"({exact(SCALE)} * {exact(f'{n} + {SMOOTHING}')}) div {exact(f'{total} + {SMOOTHING} * n_terms')}") + 1


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a batch's terms of how far each source's share is from those of the sources after it."""
    for batch in batches:
        langs = batch["lang"].to_numpy()
        for lang in np.unique(langs):
            shares = np.array(batch["shares"].filter(pa.array(langs == lang)).to_pylist(), dtype=np.int64)
            for at in range(shares.shape[1] - 1):
                gaps = np.abs(shares[:, at + 1 :] - shares[:, at : at + 1]).sum(axis=0)
                others = np.arange(at + 1, shares.shape[1])
                owner = lang << SOURCE_BITS
                yield pa.RecordBatch.from_pydict({"a": np.full(len(others), owner + at), "b": owner + others, "value": gaps})


def source_divergence(docs: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has a row for every other source of the language, with the sum
    of the differences between both sources' shares of the frequent terms. Part
    ``term`` has the ``top`` terms whose share exceeds the whole language's most.
    Ranks follow the value, ties the item in binary order. NULL counts as an empty
    text, language or source. A language without frequent terms has pairs of value
    0 and no terms; a language with one source has no pairs. Repeated rows count
    each time, other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "source-divergence")
    named = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                        F.col(text_col).cast("binary").alias("_text"))
    sources = named.select("lang", "source").distinct()
    langs = sources.select("lang").distinct().withColumn("_lang", F.row_number().over(Window.orderBy("lang")))
    owner = F.shiftleft(F.col("_lang").cast("long"), SOURCE_BITS) + F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = scratch.store(sources.join(langs, "lang").select("lang", "source", owner.alias("owner")), "groups")
    owned = named.join(groups, ["lang", "source"]).select("owner", "_text")
    tallies = scratch.store(owned.mapInArrow(_tallies, _TALLIES), "tallies")
    frequent = frequent_terms(tallies, scratch, least)
    occurring = tallies.filter("level = 0").select("owner", _lang("owner").alias("lang"), "prefix", "n").join(frequent, ["lang", "prefix"])
    counts = scratch.store(occurring.groupBy("term", "owner").agg(F.sum("n").alias("n")), "counts")

    totals = groups.join(counts.groupBy("owner").agg(F.sum("n").alias("total")), "owner", "left").withColumn("lang_no", _lang("owner"))
    sizes = frequent.groupBy(F.col("lang").alias("lang_no")).agg(F.count("*").alias("n_terms"))
    totals = scratch.store(totals.join(sizes, "lang_no", "left").fillna(0, ["total", "n_terms"]), "totals")

    every = totals.select("owner", F.col("lang_no").alias("lang"), "total", "n_terms").join(frequent.select("lang", "term"), "lang").join(
        counts, ["term", "owner"], "left").fillna(0, ["n"])
    rows = every.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("owner", _share("n", "total").alias("share")))).alias("shares"))
    gaps = rows.select("lang", F.col("shares.share").alias("shares")).mapInArrow(_gaps, "a long, b long, value long")
    gaps = scratch.store(gaps.groupBy("a", "b").agg(F.sum("value").alias("value")), "gaps")
    both = gaps.unionByName(gaps.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    own, other = groups.withColumnRenamed("owner", "a"), groups.select("lang", F.col("source").alias("item"), F.col("owner").alias("b"))
    pairs = own.join(other, "lang").filter("a != b").join(both, ["a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    of_lang = counts.groupBy("term").agg(F.sum("n").alias("n_lang"))
    lang_totals = totals.groupBy("lang_no").agg(F.sum("total").alias("lang_total"))
    excess = counts.join(totals.join(lang_totals, "lang_no"), "owner").join(of_lang, "term").withColumn(
        "value", _share("n", "total") - _share("n_lang", "lang_total")).filter("value > 0")
    text = F.expr("substring(prefix, 1, length(prefix) - 1)").cast("string")
    terms = excess.join(frequent.select("term", text.alias("item")), "term").select("lang", "source", F.lit("term").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda frame: frame.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).filter(F.col("rank") <= top))


def divergence_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source in the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
