"""WARC archives of web pages: written by Spark tasks, read back record by record.

Every record is a gzip member of its own, so a reader can start at any record.
The reader decompresses a file chunk by chunk, frames each record by its
Content-Length and checks the digest of every payload; it never holds more
than one chunk and one header block. Pages whose payload equals an earlier
one's are stored as revisit records without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows
from placepulse.session import new_table_path
from placepulse.sources.sinks import stage_table

# A writing task starts a new archive once the last one has grown to this size.
ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, intact boolean"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path.

    ``s3a`` and ``s3n`` are the names under which Spark's file systems know ``s3``.
    """
    if ":" not in uri:
        return fs.LocalFileSystem(), uri
    try:
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    except pa.ArrowInvalid as refused:
        raise ValueError(f"archives cannot be stored under {uri}: {refused}") from refused


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
    refers_to: int | None, captured_at: str,
) -> bytes:
    """One record as a gzip member: a response, or a revisit of page ``refers_to``.

    ``size`` is the length of the full payload, which a revisit's HTTP header
    still states although the payload itself is left out.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        # White space and control characters cannot stand in a header line.
        headers["WARC-Target-URI"] = re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url
        )
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """What the reader learns of one record."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload_bytes: int
    payload_digest: str
    intact: bool


class _Member:
    """The decompressed content of one gzip member, handed out piece by piece."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self._file, self._rest, self._held = file, rest, b""
        self._inflate = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self._inflate.eof:
            return False
        packed = self._inflate.unconsumed_tail or self._rest or self._file.read(CHUNK_BYTES)
        self._rest = b""
        plain = self._inflate.decompress(packed, CHUNK_BYTES)
        if not packed and not plain and not self._inflate.eof:
            raise EOFError("the archive ends inside a record")
        self._held += plain
        return True

    def header_block(self) -> tuple[list[str], int]:
        """Lines up to the next empty line, and the bytes that they take with it."""
        while b"\r\n\r\n" not in self._held:
            if not self._more():
                raise ValueError("a record without a complete header")
        head, _, self._held = self._held.partition(b"\r\n\r\n")
        return head.decode("utf-8", "replace").split("\r\n"), len(head) + 4

    def body(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces; fewer if the member ends before."""
        while size > 0:
            if not self._held and not self._more():
                return
            piece, self._held = self._held[:size], self._held[size:]
            size -= len(piece)
            yield piece

    def finish(self) -> bytes:
        """Check that only the record's end is left; returns the bytes after the member."""
        while len(self._held) <= 4 and self._more():
            pass
        if self._held != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        return self._inflate.unused_data


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of one archive in order.

    A broken frame is an error; a payload that does not match its digest
    makes a record that is not ``intact``.
    """
    rest = file.read(CHUNK_BYTES)
    while rest:
        member = _Member(file, rest)
        (version, *lines), _ = member.header_block()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = _fields(lines)
        length = int(headers["content-length"])
        # The block is an HTTP header followed by the payload.
        (_, *lines), header_bytes = member.header_block()
        http_headers = _fields(lines)
        digest, size = hashlib.sha1(), 0
        for piece in member.body(length - header_bytes):
            digest.update(piece)
            size += len(piece)
        stated = headers["warc-payload-digest"].removeprefix("sha1:")
        found = base64.b32encode(digest.digest()).decode()
        revisit = headers["warc-type"] == "revisit"
        yield Record(
            headers=headers,
            http_headers=http_headers,
            payload_bytes=int(http_headers["content-length"]) if revisit else size,
            payload_digest=stated if revisit else found,
            intact=size == 0 if revisit else found == stated,
        )
        rest = member.finish() or file.read(CHUNK_BYTES)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null for that page itself.

    Payloads under ``least_bytes`` are stored in full each time. A null html
    is an empty payload. Rows that repeat the smallest page_id, and rows
    without a page_id, are stored in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # Only repeated payloads need a partner, so the joined side stays small.
    firsts = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return rows.join(firsts, "sha1", "left").select(
        "page_id",
        "url",
        F.octet_length("payload").cast("long").alias("size"),
        "sha1",
        F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to"),
        F.when(~F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False)), F.col("payload")).alias("payload"),
    )


def write_archives(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns the list of archives.

    Tasks write archives of about ``ARCHIVE_BYTES`` under ``folder``, by
    default a new folder in the session's shared folder. A task that is run
    again writes files of new names, and the returned table (``archive``,
    ``records``) names only those of tasks that succeeded.
    """
    spark = pages.sparkSession
    target = folder or new_table_path(spark, "warc")
    open_folder(target)  # an unsuitable folder is an error before any task starts

    def write(rows: Iterator[tuple]) -> Iterable[tuple]:
        system, path = open_folder(target)
        system.create_dir(path, recursive=True)
        row = next(rows, None)
        while row is not None:
            name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{path}/{name}", compression=None) as file:
                while row is not None and size < ARCHIVE_BYTES:
                    page_id, url, length, sha1, refers_to, payload = row
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    packed = record_bytes(page_id, url, payload or b"", digest, length, refers_to, captured_at)
                    file.write(packed)
                    size += len(packed)
                    records += 1
                    row = next(rows, None)
            yield f"{target}/{name}", records

    return stage_table(
        spark, map_rows(mark_revisits(pages, least_bytes), "archive string, records long", write), "archives"
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``archive``.

    Archives are read side by side, each by one task from start to end.
    Returns page_id, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type, refers_to, url and intact.
    """

    def number(text: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", text or "")
        return int(found[1]) if found else None

    def read(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (archive,) in rows:
            system, path = open_folder(archive)
            with system.open_input_stream(path, compression=None) as file:
                for record in read_records(file):
                    yield (
                        number(record.headers["warc-record-id"]),
                        record.payload_bytes,
                        record.payload_digest,
                        record.headers["warc-type"],
                        number(record.headers.get("warc-refers-to")),
                        record.headers.get("warc-target-uri"),
                        record.intact,
                    )

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return map_rows(spread, RECORD_SCHEMA, read)
