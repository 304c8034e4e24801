"""Web archives as seekable Zstandard bundles of WARC records.

Records are packed into independent frames of about ``FRAME_BYTES``, and a
table in a last, skippable frame gives every frame's size, as the public
seekable format lays down; other readers skip that frame.  An index maps
each record to its frame and its offset in the frame's content, so one
record costs one small read.

Equal payloads are stored once: the record of the largest page id is the
response, and the others are revisit records that refer to it.
"""

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table, utf8
from salesloom.llm.files import new_file, new_folder, open_file

FRAME_BYTES = 1 << 19
ARCHIVE_BYTES = 1 << 28
REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, archive string, frame int, offset long, length long"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Pages (page_id, url, payload, digest, refers_to): ``refers_to`` is the
    largest page id with an equal payload of at least ``least_bytes``, where
    that is another page.  Only digests and ids are grouped; repeated rows
    of the largest id are responses all."""
    payload = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (payload.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return payload.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to"))


def _record(date: str, page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    block = HTTP % len(payload) + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """One archive; ``add`` returns where a record will stand."""

    def __init__(self, folder: str):
        self.name, self._file = new_file(folder, ".warc.zst")
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frame, self._filled, self._table, self.size = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self._filled >= FRAME_BYTES:
            self._end_frame()
        place = len(self._table), self._filled
        self._frame.append(record)
        self._filled += len(record)
        return place

    def _end_frame(self) -> None:
        content = b"".join(self._frame)
        packed = self._compressor.compress(content)
        self._file.write(packed)
        self.size += len(packed)
        self._table.append(struct.pack("<III", len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._frame, self._filled = [], 0

    def close(self) -> None:
        if self._filled:
            self._end_frame()
        entries = b"".join(self._table) + struct.pack("<IBI", len(self._table), 0x80, SEEKABLE)
        self._file.write(struct.pack("<II", SKIPPABLE, len(entries)) + entries)
        self._file.close()


class ArchiveReader:
    def __init__(self, folder: str, name: str):
        self._file = open_file(folder, name)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        entries = self._file.read_at(12 * frames, size - 9 - 12 * frames)
        self._table, at = [], 0
        for packed, content, checksum in struct.iter_unpack("<III", entries):
            self._table.append((at, packed, content, checksum))
            at += packed

    def __len__(self) -> int:
        return len(self._table)

    def frame(self, number: int) -> bytes:
        at, packed, size, checksum = self._table[number]
        content = zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content


def parse_record(content: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at an offset, and where it ends."""
    end = content.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, content[start:stop], stop + 4


def read_record(folder: str, archive: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record, by its place in the index: reads its frame only."""
    return parse_record(ArchiveReader(folder, archive).frame(frame), offset)[:2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and
    return the index (page_id, archive, frame, offset, length), which is
    kept beside the archives.  NULL html is an empty payload."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, names = None, [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            rows = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, *rest = (v.as_py() for v in row)
                archive = archive or ArchiveWriter(folder)
                record = _record(archive.date, page_id, *rest)
                rows.append((page_id, archive.name, *archive.add(record), len(record)))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5,
                                                (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], names)
        if archive:
            archive.close()

    with_originals(pages).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed archives: page_id, url, payload_bytes and
    payload_digest of the full payload, record_type, refers_to and the
    payload, which is NULL for revisits.  A response's payload is checked
    against its digest."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                archive = ArchiveReader(folder, name)
                for number in range(len(archive)):
                    content, at, rows = archive.frame(number), 0, []
                    while at < len(content):
                        headers, block, at = parse_record(content, at)
                        rows.append(_page(headers, block))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     [c.split()[0] for c in schema.split(", ")])

    archives = index.select("archive").distinct()
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def _page(headers: dict[str, str], block: bytes) -> tuple:
    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
    return (page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"],
            page(headers.get("WARC-Refers-To")), payload)


def archived_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = new_folder(spark, "archives")
    return read_archives(write_archives(table(spark, landing_dir, "pages"), folder), folder).drop("payload")
