"""WARC archives: written by Spark's own text writer, read back record by record.

Every record is one gzip member. A member ends with the high byte of its content's length, which is zero below 16 MiB;
that byte is the "line end" with which Spark's writer closes each row. So each file is exactly a sequence of members, in
any store that Spark can write, and lost tasks are repeated by Spark's own commit protocol. A larger record is followed
by an empty member, whose last byte is zero too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table
from habitlake.operators.joins import small_side
from habitlake.session import scratch_path

#: Shorter payloads are stored again rather than referred to.
REVISIT_FROM = 1000
#: A file is closed once its records take so many compressed bytes, as readers load one file at a time.
FILE_BYTES = 32_000_000
EMPTY_MEMBER = gzip.compress(b"", 6, mtime=0)
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = 1 << 16


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str = DATE) -> bytes:
    """One WARC record. With ``first``, the page whose record has the same payload, it is a revisit without content."""
    body = b"" if first is not None else payload
    clean = re.sub(r"[\x00-\x20\x7f]+", "%20", url or "urn:x-unknown")
    coded = lambda hex_digest: base64.b32encode(bytes.fromhex(hex_digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {clean}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{coded(digest)}",
             f"WARC-Block-Digest: sha1:{coded(hashlib.sha1(body).hexdigest())}", f"X-Payload-Length: {len(payload)}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{first}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of each gzip member in a stream of bytes, decompressed piece by piece; empty ones are skipped."""
    reader, out, rest = zlib.decompressobj(31), [], b""
    for chunk in chunks:
        rest = chunk
        while rest:
            out.append(reader.decompress(rest))
            rest = reader.unused_data
            if not reader.eof:
                break
            if content := b"".join(out):
                yield content
            reader, out = zlib.decompressobj(31), []
    if out and any(out):
        raise ValueError("the archive ends within a record")


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content) of each record in order. Wrong lengths or digests raise a ValueError."""
    for member in _members(chunks):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        body = rest[:int(headers["Content-Length"])]
        if not version.startswith("WARC/") or rest[len(body):] != b"\r\n\r\n":
            raise ValueError(f"bad framing of {headers.get('WARC-Record-ID')}")
        found = f"sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
        if found != headers["WARC-Block-Digest"] or headers["WARC-Type"] == "response" and found != headers["WARC-Payload-Digest"]:
            raise ValueError(f"bad digest of {headers['WARC-Record-ID']}")
        yield headers, body


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to compressed archives below ``path``.

    The payload is the page in UTF-8; a null page is empty. Of several equal payloads of ``REVISIT_FROM`` bytes or more
    the one with the largest page_id is stored, and the other records refer to it. Rows without a page_id, and rows that
    repeat the largest one, are stored in full. Each task fills files of ``file_bytes`` and one record at most, in folders
    ``part=0``, ``part=1`` and so on.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    repeated = small_side(rows.filter((F.octet_length("payload") >= REVISIT_FROM) & F.col("page_id").isNotNull())
                          .groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("low"))
                          .filter("low < first").select("digest", "first"))
    marked = rows.join(repeated, "digest", "left").withColumn(
        "first", F.when(F.col("page_id") < F.col("first"), F.col("first")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            out, parts = [], []
            for page_id, url, payload, digest, first in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "payload", "digest", "first")), strict=True):
                member = gzip.compress(record(page_id, url, payload, digest, first), 6, mtime=0)
                out.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
                parts.append(written // file_bytes)
                written += len(out[-1]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(parts, pa.int64())], ["value", "part"])

    (marked.select("page_id", "url", "payload", "digest", "first").mapInArrow(packed, "value binary, part long")
     .select(F.col("value").cast("string"), "part").write.partitionBy("part").option("lineSep", "\0").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, payload_bytes, payload_digest (hex), refers_to and content.

    Each file is read from its start to its end, as its records can't be found otherwise.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: int(name[12:-1]) if name and name != "<urn:x-page:>" else None
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "content"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column("content"):
                data = memoryview(archive.as_buffer())
                rows, size = [], 0
                for h, body in read_records(data[k:k + READ] for k in range(0, len(data), READ)):
                    digest = base64.b32decode(h["WARC-Payload-Digest"][5:]).hex()
                    rows.append((page(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], int(h["X-Payload-Length"]),
                                 digest, page(h.get("WARC-Refers-To")), body))
                    size += len(body)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return files.mapInArrow(unpacked, "page_id long, url string, record_type string, payload_bytes long, "
                                      "payload_digest string, refers_to long, content binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored page to WARC archives in the shared folder and list the records read back from them."""
    path = scratch_path(spark, "web-archive")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
