"""Utilities for writing, reading and parsing WARC files (ISO 28500)."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import reduce
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.schema import require_columns
from edgewise.sources.folders import Folder

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([!-~]+)", re.IGNORECASE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 23

_PATH = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<name>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}


class Record(NamedTuple):
    """The byte range of a record. Unparseable ranges have no `record_id`."""

    offset: int
    length: int
    record_id: str | None


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, records_per_file: int = 1000
) -> None:
    """Write ``(page_id, url, html)`` rows to a new directory as uncompressed ``resource`` records.

    A null ``html`` becomes an empty block and a null ``url`` becomes ``about:blank``. Line breaks
    in URLs are percent-encoded. Duplicate rows produce identical records.
    """
    require_columns(pages, "pages", page_id="bigint", url="string", html="string")
    url = F.expr(r"replace(replace(nvl(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')")
    block = F.coalesce("html", F.lit(""))
    id_hash = F.md5(F.concat_ws(" ", "page_id", url))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}\r\n"
        "WARC-Target-URI: %s\r\nWARC-Block-Digest: sha256:%s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        url,
        F.sha2(block, 256),
        F.octet_length(block),
    )
    writer = pages.select(F.concat(header, block)).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, lineSep=_BLANK_LINE.decode()
    )


def list_archives(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return ``(replica, archive, path)`` for every file under each replica's directory.

    ``archive`` is the path relative to that directory. Files are not read, so any size works.
    """
    return _load_archives(spark, replicas, "path")


def read_archives(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Like `list_archives`, but load ``content``, for file systems that only Spark can access.

    Each file is loaded as one row, so it must be smaller than 2 GB. Executors need a few times
    the largest file's size in memory per core.
    """
    return _load_archives(spark, replicas, "content")


def _load_archives(
    spark: SparkSession, replicas: Mapping[str, str], column: str
) -> DataFrame:
    def load_replica(replica: str, path: str) -> DataFrame:
        folder = Folder(spark, path)
        prefix = (
            folder.file_system.makeQualified(folder.hadoop_path).toString().rstrip("/")
        )
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        archive = F.substr("path", F.lit(len(prefix) + 2)).alias("archive")
        return reader.load(folder.path).select(
            F.lit(replica).alias("replica"), archive, column
        )

    return reduce(
        DataFrame.unionByName, (load_replica(*replica) for replica in replicas.items())
    )


def open_archive(path: str) -> BinaryIO:
    """Open a ``path`` from `list_archives` inside a task, using Arrow's file system API."""
    if not (match := _PATH.fullmatch(path)):
        raise ValueError(
            f"the path of an archive must start with a scheme, got {path!r}"
        )
    scheme, host, file_path = match.groups("")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(file_path)}"
    file_system, location = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


def split_records(source: bytes | BinaryIO) -> Iterator[Record]:
    """Yield records covering every byte of a seekable file, uncompressed or gzipped per record.

    Corrupt data is yielded as a range that extends to the next possible record start.
    Records are not held in memory, and the caller may read from the file between iterations.
    """
    file = io.BytesIO(source) if isinstance(source, bytes) else source
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        is_gzipped = _read_at(file, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        parsed = (
            _parse_gzipped_record(file, offset)
            if is_gzipped
            else _parse_plain_record(file, offset, file_size)
        )
        record = parsed or Record(
            offset, _find_next_record_start(file, offset + 1, file_size) - offset, None
        )
        yield record
        offset += record.length


def iter_record_bytes(file: BinaryIO, record: Record) -> Iterator[bytes]:
    """Yield a record's raw bytes in bounded-size chunks."""
    end = record.offset + record.length
    for start in range(record.offset, end, _BUFFER_BYTES):
        yield _read_at(file, start, min(_BUFFER_BYTES, end - start))


def _read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _READ_CHUNK_BYTES):
        if match := _RECORD_START.search(
            _read_at(file, start, _READ_CHUNK_BYTES + _MAX_MARKER_BYTES)
        ):
            return start + match.start()
    return file_size


def _parse_plain_record(file: BinaryIO, offset: int, file_size: int) -> Record | None:
    header = _read_header(file, offset)
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return None
    block_end = offset + len(header) + int(length_match[1])
    if (
        block_end > file_size
        or _read_at(file, block_end, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        return None
    return Record(
        offset, block_end + len(_BLANK_LINE) - offset, _parse_record_id(header)
    )


def _parse_gzipped_record(file: BinaryIO, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = offset
    while not decompressor.eof and (chunk := _read_at(file, end, _READ_CHUNK_BYTES)):
        end += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
    if not decompressor.eof:
        return None
    length = end - len(decompressor.unused_data) - offset
    return Record(offset, length, _parse_record_id(_read_header(io.BytesIO(prefix), 0)))


def _read_header(file: BinaryIO, offset: int) -> bytes:
    """Return the header at `offset` with its trailing blank line, or empty bytes if not found."""
    for length in (_READ_CHUNK_BYTES, _MAX_HEADER_BYTES):
        prefix = _read_at(file, offset, length)
        if not prefix.startswith(b"WARC/"):
            break
        if (end := prefix.find(_BLANK_LINE)) >= 0:
            return prefix[: end + len(_BLANK_LINE)]
    return b""


def _parse_record_id(header: bytes) -> str | None:
    match = _RECORD_ID.search(header)
    return match[1].decode() if match else None
