"""Web pages as WARC archives, compressed record by record with a shared dictionary.

Each file starts with a skippable Zstandard frame that holds the dictionary, trained
on some of the records, followed by one frame for each record, so that a record can
be read on its own. Pages whose payload another page already has become revisit
records that refer to it. Empty skippable frames may stand between records.
"""

from __future__ import annotations

import base64
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.storage import read_files, write_blocks

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the dictionary of the frames after it
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # skippable frame without content
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 1_000  # pages that the dictionary is trained on, about
SAMPLE_CHARS = 16_384  # of each of them, from any place
BLOCK_BYTES = 4 << 20  # after which a block of records ends
FILE_BLOCKS = 64  # of a file, whose size this bounds whatever a task writes
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def record(page_id: int | None, url: str | None, html: bytes, digest: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page that has the payload if this one revisits it."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else name
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    fields = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
              f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
        html = b""
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(html)}"]
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + http.encode() + html + b"\r\n\r\n"


def records(content: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes, bytes]]:
    """(fields, HTTP head, payload) of each record of a file."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file doesn't start with a dictionary")
    shared = zstandard.ZstdCompressionDict(content[8:8 + size]) if size else None
    frames = memoryview(content)[8 + size:]
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        io.BytesIO(frames), read_across_frames=True), 1 << 20)
    while reader.readline():
        fields = {}
        while (line := reader.readline()) != b"\r\n":
            key, value = FIELD.fullmatch(line).groups()
            fields[key] = value
        block = reader.read(int(fields[b"Content-Length"]))
        reader.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        yield fields, head, payload


def train_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES, rows: int = SAMPLE_PAGES) -> bytes:
    """Dictionary trained on about ``rows`` of the distinct ``pages``; empty if they are too few for one."""
    known = pages.where("html <> ''").withColumn("hash", F.xxhash64("page_id", "url", "html"))
    total = max(known.agg(F.approx_count_distinct("hash")).first()[0], 1)
    spare = F.greatest(F.length("html") - SAMPLE_CHARS, F.lit(0))
    piece = F.col("html").substr((F.pmod(F.xxhash64("hash", F.lit(1)), spare + 1) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    sample = (known.where(F.pmod(F.xxhash64("hash"), F.lit(total)) < rows)
              .select("page_id", "url", piece, "hash")
              .dropDuplicates(["hash"]).collect())
    sample.sort(key=lambda r: r["hash"])
    samples = [record(r[0], r[1], r[2].encode(), bytes(20), None, "2000-01-01T00:00:00Z") for r in sample]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(dictionary: bytes, date: str, level: int):
    """Task code: blocks of compressed records, the first one of each file with the dictionary."""

    def block(parts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=level, dict_data=shared).compress
        begin = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)), dictionary]
        held, size, blocks = [], 0, 0
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, digest, first = (x.as_py() for x in row)
                held.append(compress(record(page_id, url, html, digest, first, date)))
                size += len(held[-1])
                if size >= BLOCK_BYTES:
                    yield block(begin * (blocks % FILE_BLOCKS == 0) + held)
                    held, size, blocks = [], 0, blocks + 1
        if held:
            yield block(begin * (blocks % FILE_BLOCKS == 0) + held)

    return run


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None, level: int = 3) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it. A null html is an empty
    payload; a null url is replaced by the record's own name. A row without an id is
    always a response. Rows that repeat an id and payload are all responses. An empty
    table gives no archive. Files end after about a quarter of a gigabyte.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"))
              .withColumn("digest", F.unhex(F.sha1("html"))))
    firsts = (hashed.where(F.length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
              .select(F.col("digest").alias("first_digest"), "first"))
    marked = (hashed.join(firsts, F.col("digest") == F.col("first_digest"), "left")
              .select("page_id", "url", "html", "digest", F.expr("CASE WHEN first < page_id THEN first END").alias("first")))
    write_blocks(marked.mapInArrow(_write(train_dictionary(pages), date, level), "block binary"), path, EMPTY_FRAME,
                 FILE_BLOCKS)


def _read(keep_html: bool, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                rows = []
                for fields, head, payload in records(content.as_py()):
                    page, first = (fields.get(k, b"").decode()[10:-1] for k in (b"WARC-Record-ID", b"WARC-Refers-To"))
                    url = fields[b"WARC-Target-URI"].decode()
                    rows.append((int(page) if page else None, None if url == f"urn:page:{page}" else url,
                                 int(head.rpartition(b" ")[2]), fields[b"WARC-Payload-Digest"].decode()[5:],
                                 fields[b"WARC-Type"].decode(), int(first) if first else None, payload)[:len(names)])
                    if len(rows) == 256:
                        yield _batch(rows, names)
                        rows = []
                if rows:
                    yield _batch(rows, names)

    return run


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, path: str, keep_html: bool = True) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to[, html]) of every record in ``path``.

    Size and digest are of the full payload, also for a revisit, whose own html is empty.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["html"] * keep_html
    return read_files(spark, path).mapInArrow(
        _read(keep_html, names), "page_id long, url string, payload_bytes long, payload_digest string,"
        " record_type string, refers_to long" + ", html binary" * keep_html)
