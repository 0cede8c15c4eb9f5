"""Parse and build individual WARC records (ISO 28500), and decode their HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
# A body that decompresses beyond this size is treated as a decompression bomb.
MAX_BODY_BYTES = 256 * 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_WBITS_BY_ENCODING = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}


class RecordError(ValueError):
    """Raised when a record or its response cannot be read. The message is a short error code."""


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Split headers from body at the first blank line, unfolding multi-line headers."""
        header_bytes, *body = _BLANK_LINE.split(data, maxsplit=1)
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header, or None if absent. `name` must be lowercase."""
        return next((value for key, value in self.headers if key.lower() == name), None)


def parse_record(data: bytes | None) -> Message:
    """Parse one WARC record, trimming its body to the content block."""
    record = Message.parse(data or b"")
    length = record.get("content-length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise RecordError("not_a_record")
    if len(record.body) < int(length):
        raise RecordError("truncated_record")
    return Message(record.first_line, record.headers, record.body[: int(length)])


def build_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record with its Content-Length. Omit null headers and escape CR/LF in others."""
    fields = [*headers, ("Content-Length", str(len(block)))]
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), RECORD_END, block, RECORD_END]
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records by Content-Length, also yielding any malformed segments."""
    header_lines: list[bytes] = []
    for line in stream:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if line.strip():
            header_lines.append(line)
        elif header_lines and header_lines[0].startswith(b"WARC/"):
            length_match = _CONTENT_LENGTH.search(
                header_bytes := b"".join([*header_lines, line])
            )
            block = b"".join(_read(stream, int(length_match[1]) if length_match else 0))
            is_complete = length_match and len(block) == int(length_match[1])
            yield header_bytes + block + (RECORD_END if is_complete else b"")
            header_lines = []
    if header_lines:
        yield b"".join(header_lines)


def _read(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Read up to `size` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    while size > 0 and (chunk := stream.read(min(size, 2**20))):
        size -= len(chunk)
        yield chunk


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check data against a base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def extract_payload(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed."""
    if "chunked" not in (response.get("transfer-encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.match(
        rb"([0-9a-fA-F]{1,15})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks += _read(stream, int(size_match[1], 16))
        stream.readline()
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) or response.body


def decompress(payload: bytes, encoding: str | None) -> bytes:
    """Decompress a payload according to its Content-Encoding."""
    encoding = (encoding or "identity").lower()
    if encoding == "identity" or not payload:
        return payload
    for window_bits in _WBITS_BY_ENCODING.get(encoding, []):
        decompressor = zlib.decompressobj(window_bits)
        try:
            body = decompressor.decompress(payload, MAX_BODY_BYTES + 1)
        except zlib.error:
            continue
        if len(body) > MAX_BODY_BYTES:
            raise RecordError("body_too_large")
        # The crawler may have truncated the body; partial content is still useful.
        if body or decompressor.eof:
            return body
    raise RecordError("unreadable_coding")
