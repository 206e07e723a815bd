"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding whole WARC
records, followed by a seek table in a skippable frame, so any Zstandard
decoder still reads the file from start to end. The index returned by
:func:`write_archives` maps each record to its bundle, its frame and its
offset inside the decompressed frame: one record costs one frame to read.

Tasks give their bundles new names and report them only once they are closed.
Bundles of failed attempts are therefore never in the index.

Pages with the same payload are stored once: the one with the smallest id is
the response, the others are revisits that refer to it. Null html is an empty
payload. Repeated rows of the responding page are responses too. Pages without
an id are responses and nothing refers to them.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import math
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import shared_dir, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Record bytes that one task reads back.
READ_BYTES = 128 << 20

# Values of the Zstandard seekable format.
_SKIPPABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_SEEK_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = struct.Struct("<II")

_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int32()),
                    ("length", pa.int32())])
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64())])
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that holds ``path``, and the path inside it; the ``s3a`` scheme of Hadoop means S3."""
    if "://" not in path and not path.startswith("file:"):
        return pa.fs.LocalFileSystem(), path
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page holding it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            .encode())
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              # Line breaks in an address would end the field.
              ("WARC-Target-URI", url and re.sub("[\r\n%]", lambda m: f"%{ord(m[0]):02X}", url)),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
              ("WARC-Profile", None if refers_to is None else _PROFILE),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record as columns; a response's digest and size come from the payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    url = fields.get("WARC-Target-URI")
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": url and re.sub("%(0D|0A|25)", lambda m: chr(int(m[1], 16)), url),
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)}


class _Bundle:
    """Writes records into the frames of one file."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, inner = _file_system(self.path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple] = []
        self.buffer = bytearray()
        self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, self.path, len(self.frames), len(self.buffer), len(record)))
        self.buffer += record
        if len(self.buffer) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.buffer:
            frame = zstandard.ZstdCompressor().compress(bytes(self.buffer))
            self.file.write(frame)
            self.frames.append((len(frame), len(self.buffer)))
            self.size += len(frame)
            self.buffer.clear()

    def close(self) -> pa.RecordBatch:
        """Ends the file with its seek table and returns the index of its records."""
        self.end_frame()
        table = b"".join(_SEEK_ENTRY.pack(*frame) for frame in self.frames)
        table += _SEEK_FOOTER.pack(len(self.frames), 0, _SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()
        return pa.RecordBatch.from_pydict(dict(zip(_INDEX.names, zip(*self.records))), _INDEX)


def frame_places(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame, from the seek table at the end of a bundle."""
    file.seek(size - _SEEK_FOOTER.size)
    number, _, magic = _SEEK_FOOTER.unpack(file.read(_SEEK_FOOTER.size))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    file.seek(size - _SEEK_FOOTER.size - number * _SEEK_ENTRY.size)
    places, at = [], 0
    for compressed, _ in _SEEK_ENTRY.iter_unpack(file.read(number * _SEEK_ENTRY.size)):
        places.append((at, compressed))
        at += compressed
    return places


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records under ``folder``; returns the stored index of records.

    Payloads below ``min_revisit_bytes`` are always stored in full.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))
    payloads = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    first = stored(payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated_payloads")
    # Only ids and digests meet here, so a payload that a third of the pages share moves no page text.
    revisits = stored(payloads.join(first, "digest").where("page_id > refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                bundle = bundle or _Bundle(folder)
                page_id = page_id.as_py()
                bundle.add(page_id, format_record(page_id, url.as_py(), html.as_py().encode(), refers_to.as_py(), date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return stored(pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")
                  .select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, "page_id long, bundle string, frame int, offset int, length int"), "archive_index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index point to; every frame is read and decompressed once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, frame, places, file, data = None, None, [], None, b""
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != path:
                    path, frame = row["bundle"], None
                    store, inner = _file_system(path)
                    file = store.open_input_file(inner)
                    places = frame_places(file, file.size())
                if row["frame"] != frame:
                    frame = row["frame"]
                    file.seek(places[frame][0])
                    data = zstandard.ZstdDecompressor().decompress(file.read(places[frame][1]))
                rows.append(parse_record(data[row["offset"]:row["offset"] + row["length"]]))
                size += row["length"]
                if size >= 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    # Index rows are tiny next to the records they stand for, so Spark cannot tell from them how many tasks are needed.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(total / READ_BYTES))
    return (index.select("page_id", "bundle", "frame", "offset", "length").repartition(tasks, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                              "payload_digest string, refers_to long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC records and read back: size and digest of each payload, and who holds it."""
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}")
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
