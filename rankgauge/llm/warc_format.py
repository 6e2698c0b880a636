"""Byte-level encoding, validation and corruption recovery for WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A valid record. If it is gzipped, offset and length refer to the enclosing gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A skipped byte range between valid records, with the failure reason at its first byte."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when no valid record starts at an offset. The argument is the failure reason."""


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    computed = {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **computed}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(data: bytes, level: int = 3) -> bytes:
    return zlib.compress(data, level, _GZIP_WBITS)


def recover_records(archive: BinaryIO, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable archive, gzipped or uncompressed, in file order."""
    size = archive.seek(0, io.SEEK_END)
    offset, gap = 0, None
    while offset < size:
        try:
            entries = _read_at(archive, offset, max_record_bytes)
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(archive, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        offset, gap = archive.tell(), None
        yield from entries
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_at(archive: BinaryIO, offset: int, max_bytes: int) -> list[Record | Gap]:
    """Read the record or gzip member at ``offset``, leaving the stream positioned after it."""
    archive.seek(offset)
    is_gzip = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(offset)
    if not is_gzip:
        return [_read_record(archive, max_bytes)]
    content = _decompress_member(archive, max_bytes)
    if content.startswith(_GZIP_MAGIC):
        raise CorruptRecordError("bad_version")
    span = {"offset": offset, "length": archive.tell() - offset}
    return [
        entry._replace(**span)
        for entry in recover_records(io.BytesIO(content), max_bytes)
    ]


def _decompress_member(archive: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := archive.read(_READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized")
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(archive: BinaryIO, max_bytes: int) -> Record:
    offset = archive.tell()
    if not _VERSION_LINE.fullmatch(archive.read(_MAX_MARKER_BYTES)):
        raise CorruptRecordError("bad_version")
    headers = _read_headers(archive)
    length = int(headers["content-length"])
    if length > max_bytes:
        raise CorruptRecordError("oversized")
    block = archive.read(length)
    trailer = archive.read(len(_BLANK_LINE))
    if trailer != _BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(trailer) < len(_BLANK_LINE) else "bad_length"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # A revisit's payload digest belongs to the original record, so it cannot be verified here.
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(offset, archive.tell() - offset, headers, payload)


def _read_headers(archive: BinaryIO) -> dict[str, str]:
    """Parse the header fields up to the next blank line, keyed by lowercase name."""
    buffer = bytearray()
    while (line := archive.readline(_MAX_HEADER_BYTES - len(buffer))) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise CorruptRecordError("bad_header")
        buffer += line
    lines = _HEADER_CONTINUATION.sub(" ", buffer.decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = [_HEADER_FIELD.match(line) for line in lines]
    headers = {field[1].lower(): field[2].strip() for field in fields if field}
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    if not (
        all(fields) and has_length and {"warc-type", "warc-record-id"} <= headers.keys()
    ):
        raise CorruptRecordError("bad_header")
    return headers


def _check_digest(header_value: str, data: bytes) -> None:
    """Verify an MD5, SHA-1 or SHA-256 digest in base32 or hex. Other algorithms are skipped."""
    algorithm, _, expected = header_value.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        actual = hashlib.new(algorithm, data).digest()
        actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (actual_base32, actual.hex()):
            raise CorruptRecordError("bad_digest")


def _find_next_record_start(archive: BinaryIO, offset: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or of EOF if none."""
    while True:
        archive.seek(offset)
        window = archive.read(_READ_BYTES + _MAX_MARKER_BYTES)
        if match := _START_MARKER.search(window):
            return offset + match.start()
        if len(window) <= _READ_BYTES:
            return offset + len(window)
        offset += _READ_BYTES
