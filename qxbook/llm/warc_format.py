"""Parse and build WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)

# Number of leading bytes to scan for a charset declaration, per the HTML standard.
_CHARSET_SNIFF_BYTES = 1024
# A body that decompresses to more than this is treated as a decompression bomb.
_MAX_BODY_BYTES = 1 << 28


class Message(NamedTuple):
    """A parsed WARC record or HTTP message. Header order and duplicates are preserved."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split headers from body at the first blank line. Non-UTF-8 headers decode as Latin-1."""
        head, *body = _HEADER_END_RE.split(data, 1)
        try:
            text = head.decode()
        except UnicodeDecodeError:
            text = head.decode("latin-1")
        first_line, *lines = _HEADER_FOLD_RE.sub(" ", text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def build_record(headers: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + RECORD_END + block + RECORD_END


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by ``Content-Length``, preserving any bytes between them."""
    pending: list[bytes] = []
    for line in stream:
        if line.startswith(b"WARC/1.") and pending:
            yield b"".join(pending)
            pending = []
        pending.append(line)
        if line.startswith(b"WARC/1."):
            while pending[-1].strip():
                pending.append(stream.readline())
            length = Message.parse(b"".join(pending)).fields().get("content-length", "")
            pending.append(
                stream.read(int(length) if re.fullmatch("[0-9]{1,10}", length) else 0)
            )
    if pending:
        yield b"".join(pending)


def compute_digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest in the conventional ``sha1:<value>`` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex ``algorithm:value`` digest. Return None if missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), base32.rstrip("="))


def payload_digest_holds(expected: str | None, response: Message) -> bool | None:
    """Apply ``verify_digest`` to the raw body, falling back to the dechunked body.

    The standard hashes the dechunked payload, but many crawlers hash the body as transmitted.
    """
    is_valid = verify_digest(expected, response.body)
    if is_valid is False:
        with suppress(ValueError):
            return verify_digest(expected, _get_payload(response))
    return is_valid


def decode_body(response: Message) -> str:
    """Decode a body's transfer, content and character encodings, or raise ``ValueError``."""
    fields = response.fields()
    body = _get_payload(response)
    content_encoding = fields.get("content-encoding", "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        declarations = (
            fields.get("content-type", "").encode() + b" " + body[:_CHARSET_SNIFF_BYTES]
        )
        for charset in _CHARSET_RE.findall(declarations):
            try:
                return body.decode(charset.decode(), "replace")
            except LookupError:
                continue
    return body.decode("utf-8-sig", "replace")


def _get_payload(response: Message) -> bytes:
    is_chunked = "chunked" in response.fields().get("transfer-encoding", "").lower()
    return _decode_chunked(response.body) if is_chunked else response.body


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    raise ValueError("broken chunks")


def _decompress_body(body: bytes) -> bytes:
    # Servers may send gzip, zlib or raw deflate streams.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, _MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("broken or oversized compressed body")
