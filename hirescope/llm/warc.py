"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file compressed in independent frames of a few records each,
ended by a seek table in a frame that ordinary decoders skip. An index maps each
record identifier to its bundle, frame and place in the frame, so one record is
read by decompressing one frame.

Of pages with equal payloads one is stored, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.files import stored, work_dir
from hirescope.sources.tables import read_table

FRAME_BYTES = 1 << 18  #: records are added to a frame until it holds this much
BUNDLE_BYTES = 1 << 30  #: a new bundle is begun when one has grown to this size
MOST_READ_BYTES = 1 << 27  #: compressed bytes of frames that one task reads back
LEAST_READ_BYTES = 1 << 20  #: fewer are read by one task only when there is no more for others

# The seekable format: a skippable frame with one (compressed size, decompressed
# size) pair per frame, then the number of frames, a flag byte and a magic number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_FOOTER = struct.Struct("<IBI")

INDEX_SCHEMA = (
    "page_id long, record_id string, bundle string, frame long, frame_bytes long, "
    "record_offset long, record_bytes long"
)
PAGE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def header_block(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def build_record(
    page_id: int | None, url: str | None, payload: bytes, original: int | None, repeats: bool, date: str
) -> bytes:
    """A ``response`` record, or a ``revisit`` of page ``original`` without the payload."""
    http = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))},
    )
    content = http if repeats else http + payload
    fields = {
        "WARC-Type": "revisit" if repeats else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        # A line break would end the header.
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    if repeats:
        fields["WARC-Refers-To"] = record_uri(original)
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    return header_block("WARC/1.1", fields) + content + b"\r\n\r\n"


def parse_headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The fields of ``PAGE_SCHEMA``. A stored payload must match its digest."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = parse_headers(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    repeats = fields["WARC-Type"] == "revisit"
    if not repeats and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        page_of(fields["WARC-Record-ID"]),
        int(parse_headers(http)["Content-Length"]),
        digest,
        fields["WARC-Type"],
        page_of(fields["WARC-Refers-To"]) if repeats else None,
        fields["WARC-Target-URI"],
        None if repeats else payload,
    )


class BundleWriter:
    """Writes records to one bundle and keeps their places."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        file = f"{path}/{self.name.rpartition('/')[2]}"
        self.out = store.open_output_stream(file, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames: list[tuple[int, int]] = []
        self.size = 0
        self.open = io.BytesIO()
        self.waiting: list[tuple] = []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Index rows of the frame that this record completes, if it does."""
        self.waiting.append((page_id, record_uri(page_id), self.open.tell(), len(record)))
        self.open.write(record)
        return self.end_frame() if self.open.tell() >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        data = self.open.getvalue()
        if not data:
            return []
        packed = self.compress(data)
        self.out.write(packed)
        rows = [
            (page_id, uri, self.name, self.size, len(packed), offset, length)
            for page_id, uri, offset, length in self.waiting
        ]
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)
        self.open, self.waiting = io.BytesIO(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = SEEK_FOOTER.pack(len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        return rows


def seek_table(bundle: str) -> list[tuple[int, int, int]]:
    """(offset, compressed size, decompressed size) of each frame, from the bundle's end."""
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as source:
        end = source.size()
        n_frames, _, magic = SEEK_FOOTER.unpack(source.read_at(SEEK_FOOTER.size, end - SEEK_FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table in {bundle}")
        table = source.read_at(8 * n_frames, end - SEEK_FOOTER.size - 8 * n_frames)
    frames, offset = [], 0
    for packed, size in struct.iter_unpack("<II", table):
        frames.append((offset, packed, size))
        offset += packed
    return frames


def as_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def mark_repeats(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``repeats`` and ``original``: the largest ``page_id`` with the same payload.

    A null ``html`` is an empty payload. Payloads shorter than ``min_bytes`` are
    all kept. Rows that repeat the largest ``page_id`` itself are kept too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.unhex(F.sha1("payload"))
    )
    shared = (
        pages.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Stored first, so that the join can split a payload that very many pages have.
    joined = pages.join(stored(shared, "payloads"), "digest", "left")
    repeats = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.select("page_id", "url", "payload", "original", repeats.alias("repeats"))


def write_bundles(marked: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive pages marked by ``mark_repeats`` under ``folder``; returns the stored index.

    ``folder`` is a path or URI on storage that every executor can write. A task
    that is repeated writes new bundles; the index names only those of the attempt
    that succeeded.
    """
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 4]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, payload, original, repeats in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or BundleWriter(folder)
                rows += bundle.add(page_id, build_record(page_id, url, payload, original, repeats, date))
                if bundle.size >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield as_batch(rows, names, types)
        if bundle:
            yield as_batch(bundle.close(), names, types)

    columns = ["page_id", "url", "payload", "original", "repeats"]
    return stored(marked.select(*columns).mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_tasks(frame_bytes: int, cores: int) -> int:
    """Tasks for reading frames of this compressed size: all cores, and more for large archives."""
    return max(1, math.ceil(frame_bytes / MOST_READ_BYTES), min(cores, math.ceil(frame_bytes / LEAST_READ_BYTES)))


def read_pages(index: DataFrame) -> DataFrame:
    """Read the records named by ``index`` (all of it, or a selection) from their bundles.

    The index is small next to the archives, so its own size doesn't tell how many
    tasks the reading needs; the frames' sizes do.
    """
    names = [field.split()[0] for field in PAGE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    frames = index.groupBy("bundle", "frame", "frame_bytes").agg(
        F.collect_list(F.struct("record_offset", "record_bytes")).alias("records")
    )
    frames = stored(frames, "warc-frames")
    total = frames.agg(F.coalesce(F.sum("frame_bytes"), F.lit(0))).first()[0]
    frames = frames.repartition(read_tasks(total, index.sparkSession.sparkContext.defaultParallelism))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for bundle, frame, size, records in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as source:
                    data = decompress(source.read_at(size, frame))
                rows = [
                    parse_record(data[r["record_offset"] : r["record_offset"] + r["record_bytes"]])
                    for r in records
                ]
                yield as_batch(rows, names, types)

    return frames.mapInArrow(read, PAGE_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and return what the archives hold, one row per page."""
    marked = mark_repeats(read_table(spark, tables_dir, "pages"))
    index = write_bundles(marked, work_dir(spark, "warc"))
    return read_pages(index).drop("payload", "url")
