"""Near-duplicate documents by min-max hashing.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; linked documents form groups, and the smallest id
of a group stays.

1. Every permutation of the shingle hashes yields two signature values, the
   smallest and the largest hash, so half as many permutations are evaluated as
   with minima alone. Bands of signature values put similar sets into buckets.
2. Exact copies of a set count once. In every bucket each set is compared with
   the bucket's smallest one only, so a bucket of n sets costs n comparisons.
3. Sets that still lie in different groups but share a bucket are compared pair
   by pair inside a join, which returns a pair only if longer sketches of both
   sets agree with the threshold, and only in the first bucket they share.
4. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.components import components
from termrank.llm.hashing import mix, shingle_sets
from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# 50 bands of 5 values find a pair at similarity 0.75 with probability 1 - 2e-6. Beyond some
# billions of documents more values a band keep the buckets of unrelated documents small.
BANDS, BAND_VALUES = 50, 5
# A sketch bit is equal with probability (1 + similarity) / 2.
SKETCH_BITS = 2048
# Standard deviations of the sketch's error that a pair at the threshold may be off.
SKETCH_MARGIN = 4.5
# Slots of the fixed-size filter that tells which sets share a bucket: 8 MB at any input size.
FILTER_BITS = 26

_random = np.random.default_rng(75)


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    masks = _random.integers(0, 2**32, n, dtype=np.uint32)
    factors = _random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return masks[:, None], factors[:, None]


_BAND_PERMUTATIONS = _permutations(BANDS * BAND_VALUES // 2)
_BAND_ORDER = _random.permutation(BANDS * BAND_VALUES)
_BAND_FACTORS = _random.integers(0, 2**63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_PERMUTATIONS = _permutations(SKETCH_BITS // 2)


def min_max_values(shingles: np.ndarray, permutations: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest hash under every permutation, then the largest under every permutation."""
    masks, factors = permutations
    low = np.full(len(masks), 2**32 - 1, dtype=np.uint32)
    high = np.zeros(len(masks), dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        hashed = (values[None, at : at + 1024] ^ masks) * factors
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band."""
    values = min_max_values(shingles, _BAND_PERMUTATIONS)[_BAND_ORDER].reshape(BANDS, BAND_VALUES).astype(np.uint64)
    return mix((values * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of every signature value under further permutations, as 64-bit words."""
    bits = (min_max_values(shingles, _SKETCH_PERMUTATIONS) >> np.uint32(13)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set; equal sets have equal keys."""
    if not len(shingles):
        return 0
    return int((mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set key and bucket keys; copies within a batch carry their bucket keys once."""
    for batch in batches:
        sizes, keys, bands, seen = [], [], [], set()
        for shingles in shingle_sets(batch.column("_text")):
            key = set_key(shingles)
            sizes.append(len(shingles))
            keys.append(key)
            bands.append(None if key in seen or not len(shingles) else band_keys(shingles))
            seen.add(key)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _slots_taken(keys: DataFrame) -> np.ndarray:
    """A bit for the first FILTER_BITS bits of every set key: an array of fixed size."""
    slot = F.shiftrightunsigned("set_key", 64 - FILTER_BITS)
    words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    taken = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    taken[words["at"].to_numpy()] = words["bits"].to_numpy()
    return taken


def _sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``set_key, shingles, sketch, codes`` of the distinct sets with the given keys (and of a few others)."""
    taken = texts.sparkSession.sparkContext.broadcast(_slots_taken(keys))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = taken.value
        for batch in batches:
            rows: dict[int, tuple] = {}
            for shingles in shingle_sets(batch.column("_text")):
                key = set_key(shingles)
                slot = (key & 2**64 - 1) >> 64 - FILTER_BITS
                if len(shingles) and key not in rows and int(words[slot >> 6]) >> (slot & 63) & 1:
                    codes = (band_keys(shingles) >> 32).astype(np.int32)
                    rows[key] = shingles.view(np.int64), sketch(shingles), codes
            columns = list(zip(*rows.values())) or [(), (), ()]
            types = pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["set_key", "shingles", "sketch", "codes"])

    found = texts.select("_text").mapInArrow(full, "set_key long, shingles array<long>, sketch array<long>, codes array<int>")
    return found.groupBy("set_key").agg(*(F.first(c).alias(c) for c in ("shingles", "sketch", "codes")))


def _sketches_agree(a: str, b: str, threshold: float) -> F.Column:
    """Whether the sketches differ in no more bits than those of a pair at the threshold may."""
    odds = (1 - threshold) / 2
    limit = SKETCH_BITS * odds + SKETCH_MARGIN * (SKETCH_BITS * odds * (1 - odds)) ** 0.5
    different = (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64))
    return reduce(lambda x, y: x + y, different) <= int(limit)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a, b``) whose full sets reach the threshold."""
    for side in "ab":
        own = sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"_{side}"))
        pairs = pairs.join(own, side)
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return pairs.filter(common * 100 >= union * round(threshold * 100)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group and ``kept`` tells
    whether it is the row's own. ``threshold`` is a similarity in whole
    hundredths. Texts without a word (NULL and empty ones too) have no shingle
    and form no group. Rows that repeat an id with its text are kept together. A
    NULL id is never a group's smallest unless the group has no other; such a
    row is then kept. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = scratch.store(texts.mapInArrow(
        _signatures, f"doc_id {id_type}, n_shingles long, set_key long, bands array<long>"), "rows")

    banded = rows.filter("bands is not null").select("set_key", F.posexplode("bands").alias("band", "bucket"))
    leaders = scratch.store(banded.groupBy("bucket").agg(
        F.min("set_key").alias("leader"), F.max("set_key").alias("_last")).filter("leader < _last").drop("_last"), "leaders")
    members = scratch.store(banded.join(leaders, "bucket").distinct(), "members")
    sets = scratch.store(_sets(texts, members.select("set_key")), "sets")

    pairs = members.filter("set_key != leader").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("sketch").alias(f"_{side}")), side)
    links = scratch.store(_confirmed(pairs.filter(_sketches_agree("_a", "_b", threshold)).select("a", "b"), sets, threshold), "links")
    groups = components(links, scratch, "groups")

    grouped = members.drop("leader").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    mixed = scratch.store(grouped.groupBy("bucket").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low < _high").select("bucket"), "mixed")
    open_rows = scratch.store(grouped.join(mixed, "bucket").join(sets.drop("shingles"), "set_key"), "open")
    a, b = open_rows.alias("a"), open_rows.alias("b")
    first_shared = F.array_position(F.zip_with("a.codes", "b.codes", lambda x, y: x == y), True) - 1
    crossing = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_key") < F.col("b.set_key"))
                      & (F.col("a.component") != F.col("b.component")) & _sketches_agree("a.sketch", "b.sketch", threshold)
                      & (first_shared == F.col("a.band"))).select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"))
    more = scratch.store(_confirmed(crossing, sets, threshold), "more-links")
    groups = components(links.unionByName(more), scratch, "all-groups")

    labelled = scratch.store(rows.drop("bands").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component")), "labelled")
    smallest = scratch.store(labelled.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    scratch.drop("rows", "leaders", "members", "sets", "links", "mixed", "open", "more-links")
    alone = F.col("n_shingles") == 0
    out = labelled.join(smallest, "component", "left").withColumn(
        "component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
