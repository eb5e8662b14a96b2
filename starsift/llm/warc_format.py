"""Streaming reader and writer for WARC records (ISO 28500) that avoid buffering entire payloads."""

import base64
import gzip
import hashlib
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "error": pa.string(),
        "data": pa.binary(),
    }
)

_VERSION_LINE_BYTES = 64
_WRITE_BYTES = 1 << 20
_GZIP_WBITS = 31


def write_record(
    archive: BinaryIO, parts: Iterable[bytes | memoryview], compression_level: int
) -> None:
    """Append the parts as one record in its own gzip member, so that readers can seek to it."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    for part in (*parts, b"\r\n\r\n"):
        for start in range(0, len(part), _WRITE_BYTES):
            if compressed := compressor.compress(part[start : start + _WRITE_BYTES]):
                archive.write(compressed)
    archive.write(compressor.flush())


def read_chunks(
    archive_name: str, archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows from an uncompressed stream. On corrupt input, yield an `error` row and stop."""
    for record_no in count():
        try:
            while (line := archive.readline(_VERSION_LINE_BYTES)).isspace():
                pass
            if not line:
                return
            if not line.startswith(b"WARC/"):
                raise ValueError("no WARC version line")
            for chunk in _read_record_chunks(archive, chunk_bytes):
                yield archive_name, record_no, *chunk
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield archive_name, record_no, None, None, True, None, None, None, None, str(
                error
            ), b""
            return


def _read_record_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    fields = re.sub(
        r"\r?\n[ \t]+", " ", _read_header(archive).decode(errors="replace")
    ).split("\n")
    headers = {
        name.lower(): value.strip()
        for name, colon, value in (field.partition(":") for field in fields)
        if colon
    }
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    content_length = int(headers["content-length"])
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = _read_header(archive, content_length) if is_http else b""

    payload_bytes = content_length - len(http_head)
    bytes_read = 0
    hasher = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        data = archive.read(read_size)
        if len(data) < read_size:
            raise EOFError("the archive ends inside a record")
        bytes_read += read_size
        hasher.update(data)
        is_last = bytes_read == payload_bytes
        metadata = (headers, http_head.decode("latin-1")) if is_last else (None, None)
        yield headers.get(
            "warc-record-id"
        ), chunk_no, is_last, bytes_read, encode_base32(
            hasher.digest()
        ), *metadata, None, data
        if is_last:
            return


def encode_base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _read_header(archive: BinaryIO, max_bytes: int = sys.maxsize) -> bytes:
    """Read up to and including the first empty line, but no more than `max_bytes`."""
    header = bytearray()
    while line := archive.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
