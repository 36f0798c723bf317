"""Web pages as WARC archives in seekable Zstandard bundles.

Copies of a payload are found by their SHA-1, and only the first one is stored; the
others refer to it.  Tasks build whole bundles, and Spark's own writer stores them, so
archives can lie wherever Spark can write, and a task that is lost or runs twice leaves
nothing behind.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.llm.warc_bundle import SEEKABLE_MAGIC, Bundle, BundleWriter, Page, to_record
from vinledger.session import cut_lineage

PAGE_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages as page_id, url, payload, digest, size and ``copy_of``, the first page with an equal payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                         F.octet_length(payload).cast("long").alias("size"))
    digests = cut_lineage(pages.where(F.col("size") >= min_bytes).select("page_id", "digest", "size"), "digests")
    # Few payloads have copies; Spark splits the join's partitions that hold very common ones.
    first = (digests.groupBy("digest", "size").agg(F.min("page_id").alias("copy_of"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    copies = cut_lineage(digests.join(first, ["digest", "size"]).where("page_id != copy_of").distinct(), "copies")
    return pages.join(copies, ["page_id", "digest", "size"], "left")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None,
                   frame_bytes: int = 1 << 20, bundle_bytes: int = 32 << 20) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    The payload is the HTML in UTF-8; a null page is an empty one.  Of equal payloads
    of at least ``min_bytes``, that with the smallest ``page_id`` is a response record
    and the others are revisit records without payload; all else are responses, as are
    pages without an id and repeated rows of one page.  ``date`` is the records' date,
    by default now.

    Frames hold about ``frame_bytes`` and bundles about ``bundle_bytes``; a longer page
    has a frame of its own.  An empty table gives archives without records.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(frame_bytes)
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                row = dict(zip(batch.schema.names, (v.as_py() for v in values), strict=True))
                row["digest"] = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                writer.add(row["page_id"], to_record(Page(**row), date))
                if writer.size >= bundle_bytes:
                    yield as_row(writer)
                    writer = BundleWriter(frame_bytes)
        if writer.places:
            yield as_row(writer)

    def as_row(writer: BundleWriter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([writer.finish()[:-4]], pa.binary())], ["bundle"])

    # The text writer stores bytes as they are and a line separator after each row:
    # here the four bytes that end every bundle.
    (with_originals(pages, min_bytes).mapInArrow(bundle, "bundle binary")
     .select(F.col("bundle").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", SEEKABLE_MAGIC).decode("latin-1")).text(path))


def _bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def record_places(spark: SparkSession, path: str) -> DataFrame:
    """Where each page's record lies: ``page_id``, ``path``, ``frame``, and ``offset`` and ``length`` in it."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = [place._asdict() | {"path": file.as_py()} for place in Bundle(content.as_py()).places()]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int32()),
                     ("offset", pa.int64()), ("length", pa.int64())]))

    return _bundles(spark, path).mapInArrow(places, "page_id long, path string, frame int, offset long, length long")


def read_archives(spark: SparkSession, path: str, page_ids: set[int] | None = None) -> DataFrame:
    """The records under ``path``, or those of ``page_ids``, whose frames alone are decompressed.

    Columns: page_id, url, record_type (response or revisit), refers_to (the response's
    page_id for revisits), payload_digest (SHA-1 in base32), payload_bytes and payload
    (null for revisits).  A damaged payload fails the job.
    """
    def wanted(bundle: Bundle) -> list:
        return [place for place in bundle.places() if page_ids is None or place.page_id in page_ids]

    return _bundles(spark, path).mapInArrow(_reader(wanted), PAGE_SCHEMA)


def _reader(wanted: Callable[[Bundle], list], rows_at_once: int = 256):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                bundle = Bundle(content.as_py())
                places = wanted(bundle)
                for first in range(0, len(places), rows_at_once):
                    found = list(bundle.pages(places[first:first + rows_at_once]))
                    columns = [[p.page_id for p in found], [p.url for p in found],
                               ["response" if p.copy_of is None else "revisit" for p in found],
                               [p.copy_of for p in found], [p.digest for p in found], [p.size for p in found],
                               [p.payload for p in found]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return read
