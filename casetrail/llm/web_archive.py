"""Web pages as WARC records in seekable Zstandard files.

Each task writes one file. Records are grouped into frames of about ``FRAME_BYTES``, every one
compressed on its own, and a seek table of all frames stands in a skippable frame at the end of the
file (the public Zstandard seekable format), so any reader of .zst files can also read it from end
to end. A stored index maps each record's page id to its file, its frame and its place in the
frame: one record costs the decompression of one frame.

Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest page id is
written whole, as a response; the others are revisit records that refer to it. Which these are is
decided on digests alone, so the page texts are shuffled once.

NULL html is an empty payload, a NULL or empty url becomes the page's own identifier. Of repeated
rows with the largest id, one is the response and the others revisit it. File names are new for every
attempt and only the index says which count, so lost executors and repeated attempts do no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, open_folder, ship_package, store

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # marks of the seekable format
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, file string, frame int, offset long, length long"
_unsafe = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, date: str, revisits: bool = False, original: int | None = None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``original`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    target = _unsafe.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or _name(page_id).strip("<>")
    fields = {"WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisits:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(original)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record in an uncompressed frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        fields = _fields(frame[at:body - 4])
        end = body + int(fields["Content-Length"])
        payload = frame.index(b"\r\n\r\n", body) + 4
        yield fields, _fields(frame[body:payload - 4]), frame[payload:end]
        at = end + 4


class BundleWriter:
    """Appends records to a stream in frames; ``close`` adds the seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor()
        self.held, self.size, self.sizes = [], 0, []

    def add(self, data: bytes) -> tuple[int, int]:
        """The record's frame and its offset in that frame."""
        if self.held and self.size + len(data) > self.frame_bytes:
            self._end_frame()
        place = (len(self.sizes), self.size)
        self.held.append(data)
        self.size += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.held))
        self.stream.write(packed)
        self.sizes.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class BundleReader:
    """Frames of a file by number, found by its seek table."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.places, at = [], 0
        for packed, plain in entries:
            self.places.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def _decided(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages with ``original``, the page that a revisit refers to, and whether they are one."""
    named = pages.withColumn("sha", F.sha1("text"))
    rows = named.where(F.octet_length("text") >= min_bytes).groupBy("sha", "doc_id").agg(F.count(F.lit(1)).alias("same"))
    groups = rows.groupBy("sha").agg(F.max(F.struct("doc_id", "same")).alias("last"), F.sum("same").alias("n"))
    copies = store(groups.where("n > 1").select("sha", F.col("last.doc_id").alias("original"), F.col("last.same").alias("same")),
                   "equal-pages")  # stored, so that Spark can split a large group's join
    joined = named.join(copies, "sha", "left").withColumn("revisits", F.expr("same is not null and not doc_id <=> original"))
    if copies.where("same > 1").isEmpty():
        return joined
    tied = F.expr("coalesce(same, 1) > 1 and not revisits")
    first = F.row_number().over(Window.partitionBy("sha").orderBy("url"))
    return joined.where(~tied).unionByName(joined.where(tied).withColumn("revisits", first > 1))


def write_archives(pages: DataFrame, out_dir: str, min_bytes: int = 0, frame_bytes: int = FRAME_BYTES, date: str | None = None) -> None:
    """Write pages (page_id, url, html) as WARC files and their index into ``out_dir``, a folder that executors share."""
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, folder = open_folder(out_dir)
    system.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        file = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}.warc.zst"
        system, folder = open_folder(out_dir)
        with system.open_output_stream(f"{folder}/{file}", compression=None) as stream:
            bundle = BundleWriter(stream, frame_bytes)
            while batch is not None:
                places = []
                for page_id, url, text, revisits, original in zip(*(c.to_pylist() for c in batch.columns)):
                    data = record(page_id, url, text.encode("utf-8", "surrogatepass"), date, revisits, original)
                    places.append((page_id, file, *bundle.add(data), len(data)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), _TYPES)] if places else [pa.array([], t) for t in _TYPES],
                                                 [c.split()[0] for c in _INDEX.split(", ")])
                batch = next(batches, None)
            bundle.close()
    rows = id_and_text(pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"), "url"), "url")
    (_decided(rows, min_bytes).select("doc_id", "url", "text", "revisits", "original")
     .mapInArrow(write, _INDEX).write.parquet(f"{out_dir}/index"))


_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]


def archive_index(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX).parquet(f"{out_dir}/index")


def find_page(spark: SparkSession, out_dir: str, page_id: int) -> list[tuple[dict[str, str], bytes]]:
    """WARC fields and payload of a page's records, reading only their frames."""
    found = []
    for r in archive_index(spark, out_dir).where(F.col("page_id") == page_id).collect():
        frame = BundleReader(f"{out_dir}/{r.file}").frame(r.frame)
        found += [(fields, payload) for fields, _, payload in parse_records(frame[r.offset:r.offset + r.length])]
    return found


def read_archives(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per record, from the files: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A payload that doesn't have the digest its record states fails the job.
    """
    ship_package(spark)
    frames = archive_index(spark, out_dir).groupBy("file").agg((F.max("frame") + 1).alias("frames"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, count in ((f, n) for batch in batches for f, n in zip(*(c.to_pylist() for c in batch.columns))):
            bundle = BundleReader(f"{out_dir}/{file}")
            for number in range(count):
                rows = []
                for fields, http, payload in parse_records(bundle.frame(number)):
                    digest, revisits = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisits and digest != payload_digest(payload):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {file}")
                    rows.append((_page(fields["WARC-Record-ID"]), int(http["Content-Length"]) if revisits else len(payload), digest,
                                 fields["WARC-Type"], _page(fields["WARC-Refers-To"]) if revisits else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    tasks = max(1, frames.count())  # stated, as Spark would join the few small rows into one task
    return frames.repartition(tasks, "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
