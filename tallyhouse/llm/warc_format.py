"""Read and write Zstandard WARC files: a skippable dictionary frame, then one frame per record.

This follows WARC 1.1 (ISO 28500) and the IIPC's "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the 16 skippable frame types, and the skippable frame type that
# holds the dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Headers required on every record, with the patterns their values must match.
_REQUIRED_HEADERS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T[\d:.]+(Z|[+-]\d\d:\d\d))?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 * 2**10
_TRAINING_RECORDS = 500
_READ_BYTES = 4096


class _WarcFormatError(Exception):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A record parsed from the frame at ``offset``, or the ``error`` encountered reading it."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting null headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def write_archive(file: BinaryIO, records: Sequence[bytes]) -> None:
    """Write records with a dictionary trained on a sample, or without one if there are too few."""
    samples = list(records[:: len(records) // _TRAINING_RECORDS + 1])
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        file.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in records:
        file.write(compressor.compress(record))


def read_archive(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in a seekable file, resuming at the next frame after a corrupt one."""
    file_size, offset = file.seek(0, 2), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < file_size:
        file.seek(offset)
        header = file.read(_SKIPPABLE_HEADER.size).ljust(_SKIPPABLE_HEADER.size, b"\0")
        magic, length = _SKIPPABLE_HEADER.unpack(header)
        try:
            if magic not in _SKIPPABLE_MAGICS:
                data, end = _read_frame(file, offset, decompressor, max_record_bytes)
                yield _parse_record(offset, data)
            elif (end := offset + len(header) + length) > file_size:
                raise _WarcFormatError("the file ends inside a skippable frame")
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _load_dictionary(file, length, max_record_bytes)
        except (_WarcFormatError, zstandard.ZstdError) as error:
            yield Record(offset, error=str(error))
            end = _find_next_frame(file, offset + 1, file_size)
        offset = end


def _load_dictionary(
    file: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if length > max_bytes:
        raise _WarcFormatError(f"the dictionary has more than {max_bytes} bytes")
    start, content = file.tell(), file.read(length)
    if content.startswith(_FRAME_MAGIC):
        content, _ = _read_frame(file, start, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(
    file: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    file.seek(offset)
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        chunk = file.read(_READ_BYTES)
        if not chunk:
            raise _WarcFormatError("the file ends inside a frame")
        content += stream.decompress(chunk)
        if len(content) > max_bytes:
            raise _WarcFormatError(f"the frame holds more than {max_bytes} bytes")
    return bytes(content), file.tell() - len(stream.unused_data)


def _find_next_frame(file: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        file.seek(offset)
        magic_index = file.read(_READ_BYTES + len(_FRAME_MAGIC) - 1).find(_FRAME_MAGIC)
        if magic_index >= 0:
            return offset + magic_index
    return file_size


def _parse_record(offset: int, data: bytes) -> Record:
    raw_headers, _, body = data.partition(_BLANK_LINE)
    headers = {}
    try:
        headers = _parse_headers(raw_headers.decode(errors="replace"))
        for name, pattern in _REQUIRED_HEADERS.items():
            if not pattern.fullmatch(headers.get(name, "")):
                raise _WarcFormatError(f"{name} is missing or malformed")
        length = int(headers["content-length"])
        if body[length:] != _BLANK_LINE:
            raise _WarcFormatError("content-length is not the length of the block")
        block = payload = body[:length]
        if headers.get("content-type", "").lower().startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        _check_digest(headers, "warc-block-digest", block)
        is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
        if headers["warc-type"] != "revisit" and not is_partial:
            _check_digest(headers, "warc-payload-digest", payload)
    except _WarcFormatError as error:
        return Record(offset, headers, error=str(error))
    return Record(offset, headers, payload)


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-case name, joining repeated fields with commas."""
    version, *lines = _FOLDED_LINE.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise _WarcFormatError("the frame does not start with a known WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise _WarcFormatError("a header line is not a named field")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected_digest.rstrip("=") not in (base32_digest, digest.hex()):
            raise _WarcFormatError(f"{name} does not match")
