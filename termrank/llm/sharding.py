"""Shards of nearly equal size by best-fit-decreasing bin packing.

Documents with the same text form a group that no shard boundary may cut. Groups
large enough to matter alone are packed one by one; the many small ones are
first bundled by a hash of their text. The number of packed units is therefore
bounded at any input size, and only the units' sizes reach Spark's driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

SHARDS = 24
# Bundles a shard; a group larger than a bundle's share is packed by itself, so there are at most as many of these.
BUNDLES_PER_SHARD = 256
# Bytes a row takes besides its text.
ROW_BYTES = 8
# Pieces in which the rows of a shard are numbered.
SLOT_PARTS = 64


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of every item: largest first, each into the bin with the least room that still holds it.

    Bins stand ordered by remaining room and are searched by halving. An item
    above the capacity gets a bin of its own.
    """
    room: list[tuple[int, int]] = []
    bins, opened = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = max(capacity, sizes[item]), opened
            opened += 1
        bins[item] = chosen
        insort(room, (left - sizes[item], chosen))
    return bins


def even_bins(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Best-fit-decreasing bins of the smallest capacity that needs at most ``n_bins``.

    Items above an even share of what is left get bins of their own first, so
    one huge group does not set the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, alone = sum(sizes), 0
    while alone < min(len(order), n_bins - 1) and sizes[order[alone]] * (n_bins - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    bins = [0] * len(sizes)
    for i, item in enumerate(order[:alone]):
        bins[item] = i
    if rest:
        own, free = [sizes[i] for i in rest], n_bins - alone
        low, high = -(-left // free), -(-left // free) + own[0]
        best = best_fit_decreasing(own, high)
        while low < high:
            middle = (low + high) // 2
            tried = best_fit_decreasing(own, middle)
            if max(tried) < free:
                best, high = tried, middle
            else:
                low = middle + 1
        for item, chosen in zip(rest, best):
            bins[item] = alone + chosen
    return bins


def _text_key(text: str) -> F.Column:
    return F.md5(F.coalesce(F.col(text).cast("binary"), F.lit(b"")))


def _row_size(text: str) -> F.Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def with_shard(docs: DataFrame, n_shards: int = SHARDS, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``n_shards - 1``, replacing one of that name.

    The size of a row is its text in UTF-8 and eight bytes. Rows with equal
    texts share a shard; NULL counts as the empty text. No row moves: the
    assignment of at most ``2 * 256 * n_shards`` units is sent to all tasks.
    """
    spark, n_bundles = docs.sparkSession, n_shards * BUNDLES_PER_SHARD
    scratch = Scratch(spark, "shards")
    groups = scratch.store(docs.select(_text_key(text_col).alias("key"), _row_size(text_col).alias("size")).groupBy("key").agg(
        F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("key"), F.lit(n_bundles)).cast("string")
    large = F.col("size") * n_bundles > total
    units = groups.groupBy(F.when(large, F.col("key")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size")).orderBy("unit").collect()
    scratch.drop("groups")
    shards = even_bins([u.size for u in units], n_shards)
    placed = spark.createDataFrame([(u.unit, s) for u, s in zip(units, shards)], "unit string, shard int")
    alone = F.broadcast(placed.filter("length(unit) = 32").select(F.col("unit").alias("_key"), F.col("shard").alias("_alone")))
    bundled = F.broadcast(placed.filter("length(unit) < 32").select(F.col("unit").alias("_bundle"), F.col("shard").alias("_bundled")))
    keyed = docs.drop("shard").withColumn("_key", _text_key(text_col)).join(alone, "_key", "left")
    keyed = keyed.withColumn("_bundle", F.pmod(F.xxhash64("_key"), F.lit(n_bundles)).cast("string")).join(bundled, "_bundle", "left")
    columns = [c for c in docs.columns if c != "shard"]
    return keyed.select(*columns, F.coalesce("_alone", "_bundled").alias("shard"))


def with_slot(rows: DataFrame, scratch: Scratch, order: Sequence[str], shard: str = "shard") -> DataFrame:
    """``rows`` with their position in the shard, from 0 without gaps.

    Rows are numbered within pieces of a shard; a table of the pieces' sizes
    (shards times ``SLOT_PARTS`` rows) adds what stands before each piece.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(order[0]), F.lit(SLOT_PARTS)))
    parted = scratch.store(parted, "parted")
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy(shard, "_part").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order))
    return parted.withColumn("_place", place).join(F.broadcast(offsets), [shard, "_part"]).withColumn(
        "slot", F.col("_before") + F.col("_place") - 1).drop("_part", "_place", "_before")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the position in it of every document in the ``documents`` table."""
    placed = with_shard(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", _row_size("text").alias("size"), F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard")
    slotted = with_slot(placed, Scratch(spark, "slots"), ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
