"""Writes pages as ``.warc.gz`` files, deduplicating identical payloads."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import text_or_empty
from tidemill.llm.warc.records import digest, encode_record
from tidemill.operators.joins import lookup_size_aware
from tidemill.sources.filesystem import Folder
from tidemill.workspace import materialize

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = re.compile(r"(?:[^:/?#]+://)?(?:[^/?#]*@)?([^/?#]*)/?([^#]*)")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_PIECE_BYTES = 4 * 2**20
_GZIP_LEVEL = 2


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``, one file per task.

    Each page becomes a request, a response and a metadata record with its ``page_id``, each in its
    own gzip member. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    highest ``page_id`` keeps the response, and the others get revisit records that refer to it.

    Null HTML becomes an empty payload, a null URL or id is omitted, and whitespace and control
    characters in a URL are percent-encoded. Record ids are derived from the page's content, so task
    retries and duplicate rows produce identical records.
    """
    df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    is_large = F.octet_length("payload") >= min_revisit_bytes
    df = df.withColumn("content", F.when(is_large, F.unhex(F.sha2("payload", 256))))
    originals = materialize(
        df.filter(is_large)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined = lookup_size_aware(df, originals, "content").drop("content")
    members = joined.mapInArrow(partial(_encode_pages, date=date), "members binary")

    # Spark's text sink provides a commit protocol and supports every file system, but appends a
    # separator to each row. Each page's trailing zero byte is dropped and restored by lineSep.
    lines = members.select(F.col("members").cast("string"))
    lines.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _encode_pages(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for chunk in split_by_bytes(batches, "payload", _PIECE_BYTES):
        encoded = []
        for page in chunk.to_pylist():
            members = b"".join(map(_gzip, _encode_transaction(**page, date=date)))
            # A gzip member ends in the high byte of its uncompressed size, zero below 16 MiB.
            encoded.append((members + _gzip(b"") if members[-1] else members)[:-1])
        yield pa.record_batch([pa.array(encoded, pa.binary())], ["members"])


def _encode_transaction(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> Iterator[bytes]:
    """Yield the encoded request, response or revisit, and metadata records for one page."""
    payload_digest = digest(payload)
    request_id, response_id, metadata_id = _generate_record_ids(
        page_id, url, payload_digest, date
    )
    target_uri = _escape_url(url)

    def encode(
        kind: str, record_id: str, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date}
        fields |= {"WARC-Target-URI": target_uri, **extra, "Content-Type": content_type}
        return encode_record(fields, block)

    concurrent_to = {"WARC-Concurrent-To": response_id}
    host, path = _URL_PARTS.match(target_uri or "").groups()
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield encode(
        "request",
        request_id,
        "application/http;msgtype=request",
        request,
        concurrent_to,
    )

    kind, body, warc_fields = (
        "response",
        payload,
        {"WARC-Payload-Digest": f"sha1:{payload_digest}"},
    )
    if original not in (None, {"page_id": page_id, "url": url}):
        kind, body = "revisit", b""
        warc_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _generate_record_ids(
                *original.values(), payload_digest, date
            )[1],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + body
    yield encode(
        kind, response_id, "application/http;msgtype=response", response, warc_fields
    )

    metadata = b"" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    yield encode(
        "metadata", metadata_id, "application/warc-fields", metadata, concurrent_to
    )


def _generate_record_ids(*key_parts: object) -> list[str]:
    hash_bytes = hashlib.sha384(repr(key_parts).encode()).digest()
    return [
        f"<{uuid.UUID(bytes=hash_bytes[i : i + 16], version=4).urn}>"
        for i in (0, 16, 32)
    ]


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _gzip(content: bytes) -> bytes:
    return zlib.compress(content, _GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
