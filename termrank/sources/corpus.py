"""The corpus: documents read from a folder of text files or from a table.

A folder is described by two tables, as a file system lister and a line reader
deliver it:

* listing  ``path, name, n_bytes, mtime``  one row per file found under the folder
* lines    ``path, offset, line``          every line of every non-empty file

The corpus is the set of readable top-level files: a path equal to the folder
followed by the file's base name (no further ``/``), whose name does not start
with ``_`` or ``.``. A document is named by its exact base name. A listed file
without lines (zero bytes) is an empty document that still counts toward N.
Lines of hidden, nested or unlisted paths are ignored, and a line delivered more
than once (same path and offset) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators.index import Corpus, checked_documents
from termrank.session import full_path

# The folder the listing of the corpus describes.
CORPUS_ROOT = "/data/corpus/"
# Documents with a line that starts this many bytes from their beginning are too long for one task.
LONG = 8_000_000


def is_hidden(name: Column) -> Column:
    """Names the file reader skips: those starting with ``_`` or ``.``."""
    return name.startswith("_") | name.startswith(".")


def is_top_level(path: Column, name: Column, root: str) -> Column:
    """The path is the folder followed directly by the base name."""
    return (path == F.concat(F.lit(root), name)) & ~name.contains("/")


def listed_documents(listing: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``path, doc_id`` of the listed files that are corpus documents."""
    keep = is_top_level(F.col("path"), F.col("name"), root) & ~is_hidden(F.col("name"))
    return listing.filter(keep).select("path", F.col("name").alias("doc_id"))


def delivered_lines(listing: DataFrame, lines: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``doc_id, offset, text`` of the lines of corpus documents, as often as they were delivered."""
    named = lines.filter(F.col("path").startswith(root)).select(
        F.substr("path", F.lit(len(root) + 1)).alias("doc_id"), "offset", F.col("line").alias("text"))
    return named.join(listed_documents(listing, root).select("doc_id"), "doc_id", "left_semi")


def file_corpus(listing: DataFrame, lines: DataFrame, root: str = CORPUS_ROOT) -> Corpus:
    """The corpus of a listed folder, with one segment per delivered line.

    A line delivered twice is an exact copy, so a distinct over the rows leaves
    one. To find copies, the lines of a document are brought together, where its
    terms can then be counted without another shuffle. Long documents are kept
    apart: their lines are spread over all tasks.
    """
    # There is at most one of these for every LONG bytes of text, so each task can know them all.
    long = F.broadcast(lines.filter(F.col("offset") >= LONG).select("path").distinct())
    whole = delivered_lines(listing, lines.join(long, "path", "left_anti"), root).repartition("doc_id").distinct()
    spread = delivered_lines(listing, lines.join(long, "path", "left_semi"), root).distinct()
    return Corpus.from_parts(checked_documents(listed_documents(listing, root).select("doc_id")), [whole, spread])


def document_texts(corpus: Corpus) -> DataFrame:
    """``doc_id, text``: each document's segments joined by one line feed in offset order.

    A document without segments has text ``''``. The text of one document is a
    single value, so it is built in one task per document; use the segments
    (not this table) for anything that can work line by line.
    """
    texts = corpus.segments.groupBy("doc_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("offset", "text"))), lambda s: s["text"]),
            "\n",
        ).alias("text")
    )
    return corpus.documents.join(texts, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def document_sizes(corpus: Corpus) -> DataFrame:
    """``doc_id, n_segments, n_chars`` without building the text: characters of the segments plus one line feed between each."""
    sizes = corpus.segments.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum(F.length(F.coalesce(F.col("text"), F.lit("")))).alias("_chars"),
    )
    return corpus.documents.join(sizes, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("n_segments"), F.lit(0)).cast("bigint").alias("n_segments"),
        F.coalesce(F.col("_chars") + F.col("n_segments") - 1, F.lit(0)).cast("bigint").alias("n_chars"),
    )


def read_corpus_folder(spark: SparkSession, folder: str) -> Corpus:
    """A corpus straight from a folder of text files, one document per top-level file.

    Files are found by Spark's file index, which skips names starting with
    ``_`` or ``.``; files in subfolders are left out. The document list comes
    from the index's file listing (which the driver holds for any scan), so
    zero-byte files, for which the readers return no row, are documents too.
    The text comes from the line reader. Document ids are the decoded base names.
    """
    root = full_path(spark, folder)
    reader = spark.read.option("recursiveFileLookup", "true")
    uris = reader.text(root).inputFiles()
    listing = spark.createDataFrame([(u,) for u in uris], "_uri string")
    docs = _top_level(listing, root).select("_uri", _base_name(F.col("_uri")).alias("doc_id"))
    lines = reader.text(root).select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("text"))
    # The listing and the reader spell URIs differently; top-level base names are unique, so join on those.
    named = _top_level(lines, root).select(_base_name(F.col("_uri")).alias("doc_id"), "text")
    segments = named.join(docs.select("doc_id"), "doc_id").select(
        "doc_id", F.lit(None).cast("bigint").alias("offset"), "text")
    return Corpus(checked_documents(docs.select("doc_id")), segments)


def read_corpus_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text`` of a folder: each top-level file's whole content, ``''`` for empty files."""
    root = full_path(spark, folder)
    corpus = read_corpus_folder(spark, folder)
    whole = (
        spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("text"))
    )
    named = _top_level(whole, root).select(_base_name(F.col("_uri")).alias("doc_id"), "text")
    return corpus.documents.join(named, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def _base_name(uri: Column) -> Column:
    """Decoded last path component of a file URI (``+`` is a literal plus, not a space)."""
    raw = F.regexp_extract(uri, r"([^/]*)$", 1)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _plain(uri: Column) -> Column:
    """A decoded file URI with one slash where an empty host would stand (``+`` is a literal plus)."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^([a-z0-9]+):///", "$1:/")


def _top_level(files: DataFrame, root: str) -> DataFrame:
    """Files directly in ``root``, a full path."""
    return files.filter(_plain(F.regexp_extract(F.col("_uri"), r"^(.*)/[^/]*$", 1)) == F.lit(root))
