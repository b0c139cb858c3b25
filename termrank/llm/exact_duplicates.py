"""Exact duplicates by content-defined chunks.

1. Every text is cut where its own characters say so, so equal passages give
   equal chunks wherever they stand. A document becomes a recipe: the ordered
   identifiers of its chunks, eight bytes for about a thousand characters.
2. Identifiers are verified: the chunks behind one identifier must share their
   SHA-256 digest. Where they don't, the identifier is numbered by digest.
3. Documents are equal when their recipes are. Only recipes and digests are
   moved between tasks, never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Runs of white space that are not one plain space already.
_OTHER_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# A chunk ends inside a word that starts with certain letters, after 512 to 4096 characters. A text
# without such words (in another script, say) is cut every 4096 characters.
CHUNK = r"(?s).{512,4093}? [a-hA-Hа-зА-З][a-eà-èа-е]|.{1,4096}"
# Bits of a chunk's identifier.
ID_BITS = 64


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _OTHER_SPACE, " ")


def _identifier(chunk: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - ID_BITS)


def recipes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``ids`` and ``digests`` of its chunks in order and the digest of the whole."""
    whole = docs.withColumn(text_col, normalised(F.col(text_col)))
    cut = whole.withColumn("_chunks", F.regexp_extract_all(text_col, F.lit(CHUNK), F.lit(0)))
    return cut.withColumns({
        "ids": F.transform("_chunks", _identifier),
        "digests": F.transform("_chunks", lambda chunk: F.unhex(F.sha2(chunk, 256))),
        "text_sha256": F.sha2(text_col, 256),
    }).drop(text_col, "_chunks")


def _shared_identifiers(rows: DataFrame) -> DataFrame:
    """``id, digest, nth`` of identifiers that different chunks share; usually none."""
    chunks = rows.select(F.explode(F.arrays_zip("ids", "digests")).alias("c")).select(
        F.col("c.ids").alias("id"), F.col("c.digests").alias("digest")).distinct()
    shared = chunks.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")
    return chunks.join(shared, "id").withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("digest")))


def _numbered(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``_row, nths``: for each recipe with shared identifiers, which chunk of its identifier each one is."""
    chunks = rows.select("_row", F.posexplode(F.arrays_zip("ids", "digests")).alias("at", "c")).select(
        "_row", "at", F.col("c.ids").alias("id"), F.col("c.digests").alias("digest"))
    found = chunks.join(shared, ["id", "digest"])
    return found.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("at", "nth"))).alias("nths"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are so after each run of white space became one
    space; NULL counts as the empty text. Of every group of equal texts exactly
    one row stays (``kept``): one with the smallest id, which is ``keep_id``. A
    NULL id stays only where the group has no other, and of rows that repeat an id
    with its text one stays. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    named = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    # Stored, so that a row has the same number whenever it is read.
    rows = scratch.store(recipes(named, "_text"), "recipes")
    shared = scratch.store(_shared_identifiers(rows), "shared")
    numbers = _numbered(rows, shared)
    none = F.array().cast(numbers.schema["nths"].dataType)
    lists = rows.drop("digests").join(numbers, "_row", "left").withColumn("nths", F.coalesce("nths", none)) if shared.head(1) else (
        rows.drop("digests").withColumn("nths", none))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    groups = scratch.store(lists.groupBy("ids", "nths").agg(best.alias("_best"), F.count("*").alias("_size")).filter("_size > 1"), "groups")
    out = lists.join(groups, ["ids", "nths"], "left")
    alone = F.col("_size").isNull()
    return out.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("_best.doc_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_best._row"))).alias("kept"), "text_sha256")


def copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of the ``documents`` table are copies, and of which row."""
    return exact_duplicates(read_table(spark, folder, "documents"))
