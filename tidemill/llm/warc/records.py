"""Encodes and parses WARC records: header fields, a blank line and a block of declared length."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. ``head`` holds its HTTP headers or its ``warc-fields`` block."""

    record_id: str | None = None
    record_type: str | None = None
    concurrent_to: list[str] | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    head: str | None = None
    declared_digest: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    error: str | None = None


def digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise one WARC record, omitting fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([header, BLANK_LINE, block, BLANK_LINE])


def parse_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """Parse the records of one archive that has been split on :data:`BLANK_LINE`.

    Blocks are reassembled by ``Content-Length``, so they may contain anything, even an archive.
    Malformed input yields a record with an ``error``, and parsing resumes at the next header.
    """
    is_resyncing = False
    for chunk in chunks:
        if not (header := chunk.lstrip(b"\r\n")):
            continue
        fields = _fields(header) if header.startswith(b"WARC/") else {}
        declared_length = fields.get("content-length", [""])[0]
        if not declared_length.isdecimal() or len(declared_length) > 18:
            if not is_resyncing:
                yield Record(error="no record header")
            is_resyncing = True
            continue
        is_resyncing = False
        length = int(declared_length)
        parts = []
        bytes_read = 0
        while bytes_read < length and (part := next(chunks, None)) is not None:
            parts += (part, BLANK_LINE)
            bytes_read += len(part) + len(BLANK_LINE)
        content = b"".join(parts)
        length_matches = bytes_read >= length and not content[length:].strip(b"\r\n")
        yield _record(
            fields, content[:length], None if length_matches else "wrong block length"
        )


def _fields(header: bytes) -> dict[str, list[str]]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields: dict[str, list[str]] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    return fields


def _record(fields: dict[str, list[str]], block: bytes, error: str | None) -> Record:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    else:
        head, payload = b"", block
    if "warc-record-id" not in headers:
        error = error or "no record id"
    return Record(
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type"),
        concurrent_to=fields.get("warc-concurrent-to", []),
        refers_to=headers.get("warc-refers-to"),
        url=headers.get("warc-target-uri"),
        date=headers.get("warc-date"),
        head=head.decode(errors="replace"),
        declared_digest=headers.get("warc-payload-digest"),
        payload_digest=digest(payload) if payload else _EMPTY_DIGEST,
        payload_bytes=len(payload),
        payload=payload,
        error=error,
    )


_EMPTY_DIGEST = digest(b"")
