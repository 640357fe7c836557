"""Format and parse WARC 1.1 records. Each is a separate gzip member, allowing access by offset."""

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Used when the URL is missing, because the WARC standard requires a target URI.
_PLACEHOLDER_URL = "about:invalid"

_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"


class Capture(NamedTuple):
    """The id, URL and capture time (an ISO 8601 string in UTC) of a fetched page."""

    page_id: int | None
    url: str | None
    captured_at: str

    @property
    def target(self) -> str:
        """The header-safe URL, with spaces, control characters and non-ASCII percent-encoded."""
        return quote(self.url, string.punctuation) if self.url else _PLACEHOLDER_URL

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*self, digest))).urn}>"


def compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(capture: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Serialise a response record, or a revisit record without the payload if `original` is set."""
    digest = compute_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.captured_at,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.captured_at,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR, 6, mtime=0
    )


def parse_record(record: bytes) -> dict | None:
    """Parse a decompressed response or revisit record, or return None for any other type.

    Raises `ValueError` if the record is truncated or its payload does not match the declared digest.
    """
    version, fields, body = _parse_headers(record)
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or length < 0
        or body[length:] != _HEADER_TERMINATOR
    ):
        raise ValueError("not one whole WARC record")
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    _, http_headers, payload = _parse_headers(body[:length])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    is_response = fields["warc-type"] == "response"
    if is_response:
        expected_digest = digest
        digest = compute_digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} is damaged"
            )
    target = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return {
        "page_id": _get_int_header(fields, "page-id"),
        "url": None if target == _PLACEHOLDER_URL else target,
        "captured_at": fields.get("warc-date", ""),
        "record_type": fields["warc-type"],
        "refers_to": _get_int_header(fields, "refers-to-page-id"),
        "payload_bytes": (
            len(payload)
            if is_response
            else _get_int_header(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, chunk = 0, b""
    while chunk := chunk or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        length = len(chunk)
        parts = [decompressor.decompress(chunk)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        chunk = decompressor.unused_data
        length -= len(chunk)
        yield offset, length, b"".join(parts)
        offset += length


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    first_line, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _get_int_header(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
