"""Executor-side serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any

BLANK_LINE = b"\r\n\r\n"

_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def labelled_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so that a retried task writes the same id."""
    digest = hashlib.sha256(name.encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[13:16]}-a{digest[17:20]}-{digest[20:32]}>"


def compressed_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that tools can seek to it."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )
    # Initializing a full-size window would take longer than compressing a short record.
    window_bits = min(max(len(record).bit_length(), 9), 15)
    compressor = zlib.compressobj(1, zlib.DEFLATED, 16 + window_bits, window_bits - 7)
    return compressor.compress(record) + compressor.flush()


def consume_records(buffer: bytearray) -> Iterator[dict[str, Any]]:
    """Parse the complete records at the start of an uncompressed buffer, then remove them from it."""
    offset = 0
    while True:
        while buffer.startswith(b"\r\n", offset):
            offset += 2
        if (header_end := buffer.find(BLANK_LINE, offset)) < 0:
            break
        header = buffer[offset:header_end].decode(errors="replace")
        version, *lines = _FOLDED_LINE.sub(" ", header).split("\r\n")
        fields = [
            (name.lower(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        content_length = dict(fields).get("content-length", "")
        if not version.startswith("WARC/") or not content_length.isdecimal():
            raise ValueError(f"not the header of a WARC record: {header[:200]!r}")
        block_start = header_end + len(BLANK_LINE)
        if block_start + int(content_length) + len(BLANK_LINE) > len(buffer):
            break
        offset = block_start + int(content_length)
        yield _parse_record(header, fields, bytes(buffer[block_start:offset]))
    del buffer[:offset]


def _parse_record(
    header: str, fields: list[tuple[str, str]], block: bytes
) -> dict[str, Any]:
    field_map = dict(fields)
    http_header = None
    payload = block
    if field_map.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(BLANK_LINE)
        http_header = http_header_bytes.decode("latin-1")
    has_content = field_map.get("warc-type") in ("response", "resource")
    return {
        "record_id": field_map.get("warc-record-id"),
        "record_type": field_map.get("warc-type"),
        "target_uri": field_map.get("warc-target-uri"),
        "date": field_map.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": field_map.get("warc-refers-to"),
        "header": header,
        "http_header": http_header,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": (
            labelled_digest(hashlib.sha1(payload).digest())
            if has_content
            else field_map.get("warc-payload-digest")
        ),
    }
