"""Web pages in WARC archives of seekable Zstandard.

Records are grouped into frames that decompress on their own. A bundle ends
with the table of its frames' sizes (the Zstandard seekable format), and an
index maps each record to its bundle, frame and offset within the frame, so one
record is read without the rest. Bundles go to a shared folder under names of
their own; the index, which Spark commits, lists only those of finished tasks.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table
from reelstat.plans.workspace import shared_folder

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Of the Zstandard seekable format: the skippable frame that holds the seek table, and the table's last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What stays as it is in an address. "%" does, since addresses come with escapes of their own.
URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page ``refers_to`` without."""
    block = HTTP + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records into one bundle, a frame for every ``frame_bytes`` of records."""

    def __init__(self, folder: str, frame_bytes: int) -> None:
        self.path, self.frame_bytes = f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes
        files, path = fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0])
        self.file = files.open_output_stream(path, compression=None)
        self.frame, self.sizes, self.written = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self._end_frame()
        place = (len(self.sizes), len(self.frame))
        self.frame += record
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.file.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str) -> None:
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.sizes = [*struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))]

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        start = sum(s[0] for s in self.sizes[:number])
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=size)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest ``page_id`` with an equal payload, null for that page itself.

    Payloads under ``min_bytes`` bytes, and pages without an id, have null.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest"))
    firsts = prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    later = prints.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    return keyed.join(later, ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page into bundles in ``folder`` and returns their index.

    Reads ``page_id``, ``url``, ``html`` (null: an empty payload) and
    ``refers_to`` (null: a response, else a revisit). Repeated rows get a record
    each. ``date`` is the capture time that the records name. The index is
    written to ``folder`` too. An empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/bundles", frame_bytes)
                record = warc_record(page_id, url, (html or "").encode(), refers_to, date)
                rows.append((page_id, bundle.path, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in INDEX.split(", ")])
        if bundle is not None:
            bundle.close()

    pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def parse_record(record: bytes) -> tuple:
    """A record's values in the order of ``RECORDS``; payload length and digest are taken from a response's payload itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    payload = block[len(HTTP) : int(fields["Content-Length"])]
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), payload_digest(payload)
    else:
        payload, size, digest = None, int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), size, digest, payload


def read_archives(index: DataFrame, tasks: int) -> DataFrame:
    """The records that ``index`` lists, with the columns of ``RECORDS``; a frame is decompressed once, in one of ``tasks`` tasks.

    Urls come back as URIs: other characters than visible ASCII are percent-encoded.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, frame, bundle = None, b"", None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for path, number, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True):
                    if at is None or at[0] != path:
                        bundle = BundleReader(path)
                    if at != (path, number):
                        at, frame = (path, number), bundle.frame(number)
                    rows.append(parse_record(frame[offset : offset + length]))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [c.split()[0] for c in RECORDS.split(", ")])

    places = index.select("bundle", "frame", "offset", "length")
    return places.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    folder = f"{shared_folder(spark)}/warc/{uuid.uuid4().hex}"
    index = write_archives(mark_revisits(read_table(spark, data_dir, "pages")), folder)
    frames = index.select("bundle", "frame").distinct().count()
    records = read_archives(index, max(1, min(frames, spark.sparkContext.defaultParallelism + frames // 16)))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
