"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that can be read alone. The last frame of a
bundle is skipped by ordinary readers; it lists the sizes of all frames, so a
reader finds any record from its frame number and its offset in the frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 16 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# The capture time of pages that come without one.
_DATE = "1970-01-01T00:00:00Z"
# The four bytes that end a seekable file, as the text writer's end of line in Latin-1.
_END = struct.pack("<I", _SEEKABLE)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of the given compressed and plain sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """The offset and compressed size of every frame, from the seek table."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        places.append((at, size))
        at += size
    return places


def read_frame(bundle: bytes, frame: int) -> bytes:
    """The plain content of one frame."""
    at, size = frame_places(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[at : at + size])


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit names the response that holds its payload."""
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {_DATE}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    return "\r\n".join([*headers, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The offset, headers and content of every record in a frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        headers = dict(line.split(": ", 1) for line in frame[at:body].decode().split("\r\n")[1:] if line)
        end = body + int(headers["Content-Length"])
        yield at, headers, frame[body:end]
        at = end + 4


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundles without the four bytes that the writer appends."""
    compressor = zstandard.ZstdCompressor(level=3)
    frame, frames, sizes = bytearray(), [], []

    def close_frame() -> None:
        if frame:
            frames.append(compressor.compress(bytes(frame)))
            sizes.append((len(frames[-1]), len(frame)))
            frame.clear()

    def close_bundle() -> Iterator[pa.RecordBatch]:
        close_frame()
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join([*frames, seek_table(sizes)])[:-4]], pa.binary())], ["value"])
            frames.clear()
            sizes.clear()

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("page_id", "url", "_payload", "_digest", "_refers_to"))):
            page, url, payload, digest, refers_to = (value.as_py() for value in row)
            frame += record(page, url, payload, digest, refers_to, refers_to is not None and refers_to != page)
            if len(frame) >= FRAME_BYTES:
                close_frame()
                if sum(size for _, size in sizes) >= BUNDLE_BYTES:
                    yield from close_bundle()
    yield from close_bundle()


def write_bundles(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Store the pages as bundles below the new folder ``path``, in any file system that Spark writes.

    Of equal payloads of at least 1000 bytes the one with the largest id is a
    response and the others are revisits of it. Rows that repeat its id are
    responses too, and a NULL id revisits any other. A NULL page has no payload.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    hashed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("_payload")).withColumn(
        "_digest", F.sha1("_payload"))
    same = hashed.filter(F.octet_length("_payload") >= LEAST_SHARED).groupBy("_digest").agg(
        F.max("page_id").alias("_refers_to"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    # Stored, the table has a measured size: Spark sends it to all tasks if it is small and else splits hot payloads.
    same = Scratch(pages.sparkSession, "payloads").store(same, "same")
    bundles = hashed.join(same, "_digest", "left").mapInArrow(_bundles, "value binary")
    bundles.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option(
        "lineSep", _END.decode("latin-1")).text(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: its page, type and payload, and its bundle, frame and offset in the frame.

    The payload of a response is checked against its digest.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, bundle in zip(batch.column("path"), batch.column("content")):
                content = bundle.as_py()
                reader = zstandard.ZstdDecompressor()
                for frame, (start, size) in enumerate(frame_places(content)):
                    rows = []
                    for at, headers, payload in records(reader.decompress(content[start : start + size])):
                        page, refers_to = (headers.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"][5:]
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload of page {page} in {name}")
                        rows.append((int(page) if page else None, headers["WARC-Target-URI"], int(headers["WARC-Payload-Length"]), digest, kind,
                                     int(refers_to) if refers_to else None, payload, name.as_py(), frame, at))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "bundle", "frame", "offset"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int32(), pa.int64()]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        scan, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, "
              "bundle string, frame int, offset long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and return what the archives hold, with the place of every record."""
    path = f"{Scratch(spark, 'archives').root}/bundles"
    write_bundles(read_table(spark, folder, "pages"), path)
    return read_bundles(spark, path).drop("payload", "url")
