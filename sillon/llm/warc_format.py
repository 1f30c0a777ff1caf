"""Serialize and parse ``.warc.zst`` files, following WARC 1.1 and the IIPC's "Zstandard Compression for WARC Files".

A file may start with a skippable frame containing an optionally compressed dictionary. Each record is then stored
in its own Zstandard frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_DICTIONARY_BYTES = 16 * 2**20
_READ_BYTES = 8192

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class WarcError(ValueError):
    """Raised when a record or frame is invalid."""


class Frame(NamedTuple):
    """A byte range of a file, with either its decompressed content or the decoding error."""

    offset: int
    length: int
    content: bytes | None
    problem: str | None = None


class Record(NamedTuple):
    """A parsed record with lowercase ``fields`` keys. A revisit has no payload but may report the original's size."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


def format_message(first_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP header and body, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE + body


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return format_message(_VERSIONS[-1], all_fields, block) + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcError("header without an end")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    parts = [line.partition(":") for line in lines]
    if first_line in _VERSIONS and not all(colon for _, colon, _ in parts):
        raise WarcError("header line without a colon")
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in parts},
        body,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"wrong {name}")


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, mandatory fields, length, terminator and digests."""
    version, fields, body = _parse_message(content)
    if version not in _VERSIONS:
        raise WarcError("unknown version")
    for name in _MANDATORY_FIELDS + _FIELDS_BY_TYPE.get(fields.get("warc-type"), ()):
        if name not in fields:
            raise WarcError(f"missing {name}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or len(block) != _parse_int(fields["content-length"]):
        raise WarcError("wrong content-length")
    _check_digest(fields, "warc-block-digest", block)
    is_http = block and fields.get("content-type", "").startswith("application/http")
    _, http_fields, payload = _parse_message(block) if is_http else ("", {}, block)
    if fields["warc-type"] == "revisit":
        return Record(fields, None, _parse_int(http_fields.get("content-length")))
    if "warc-truncated" not in fields and "transfer-encoding" not in http_fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload))


def _decode_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position, leaving the stream at the end of that frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise WarcError("frame cut short")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise WarcError(f"frame of over {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), 1)
    return bytes(content)


def _load_dictionary(stream: BinaryIO, size: int) -> zstandard.ZstdDecompressor:
    if size > _MAX_DICTIONARY_BYTES:
        raise WarcError("oversized dictionary")
    content = stream.read(size)
    if content.startswith(_FRAME_MAGIC):
        stream.seek(-size, 1)
        content = _decode_frame(
            stream, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _next_frame_start(stream: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _READ_BYTES):
        stream.seek(start)
        if (
            magic_index := stream.read(_READ_BYTES + len(_FRAME_MAGIC)).find(
                _FRAME_MAGIC
            )
        ) >= 0:
            return start + magic_index
    return file_size


def read_frames(
    stream: BinaryIO, file_size: int, max_record_bytes: int
) -> Iterator[Frame]:
    """Yield record frames from a seekable file one at a time. After a corrupt frame, resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < file_size:
        stream.seek(offset)
        magic, length = _SKIPPABLE_HEADER.unpack(
            stream.read(_SKIPPABLE_HEADER.size).ljust(_SKIPPABLE_HEADER.size)
        )
        try:
            if magic in _SKIPPABLE_MAGICS:
                if (end := offset + _SKIPPABLE_HEADER.size + length) > file_size:
                    raise WarcError("frame cut short")
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _load_dictionary(stream, length)
            else:
                stream.seek(offset)
                content, end = (
                    _decode_frame(stream, decompressor, max_record_bytes),
                    stream.tell(),
                )
                yield Frame(offset, end - offset, content)
        except (WarcError, zstandard.ZstdError) as error:
            end = _next_frame_start(stream, offset + 1, file_size)
            yield Frame(offset, end - offset, None, str(error))
        offset = end
