"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"

# Standard profile URI for a revisit record with the same payload as the record it refers to.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END

_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """Return a deterministic record ID derived from ``parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in the URL."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_header(content_length: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    return b"HTTP/1.1 200 OK" + LINE_END + format_fields(fields) + LINE_END


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize header fields one per line, skipping ``None`` values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase field name."""
    pairs = (line.decode().partition(":") for line in header.splitlines())
    return {name.lower(): value.strip() for name, _, value in pairs}


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record with its content length and block digest, and no gzip timestamp."""
    header = format_fields(
        {**fields, "WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    )
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    record = VERSION + LINE_END + header + LINE_END + block + BLANK_LINE
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Validate each record in a decompressed archive and yield its header fields and block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version[:40]!r}.")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        block = stream.read(int(fields["content-length"]))
        terminator = stream.read(len(BLANK_LINE))
        if terminator != BLANK_LINE or digest(block) != fields["warc-block-digest"]:
            raise ValueError(f"The record {fields['warc-record-id']} is damaged.")
        yield fields, block
