"""Reads the records of web archives, streaming each file through one task."""

import gzip
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tidemill.llm.warc.records import BLANK_LINE, Record, parse_records
from tidemill.sources.filesystem import get_arrow_filesystem

_NON_STRING_TYPES = {
    "concurrent_to": pa.list_(pa.string()),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
_SCHEMA = pa.schema(
    (name, _NON_STRING_TYPES.get(name, pa.string()))
    for name in (*Record._fields, "file")
)
_BATCH_BYTES = 4 * 2**20
_RECORD_BYTES = 512
_READ_BYTES = 2**20


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records from the ``.warc.gz`` and ``.warc`` files under ``folder``, recursively.

    The columns are those of :class:`~tidemill.llm.warc.records.Record`, plus the source ``file``.
    ``payload_digest`` and ``payload_bytes`` are computed from the bytes read. If ``payloads`` is
    false, ``payload`` is null. Corrupt sections become rows with an ``error``. If an archive is
    truncated or fails to decompress, its preceding complete records are returned plus an error row.

    Memory use depends on the largest record, not on file size. An empty folder gives no rows.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.load(folder, "binaryFile", **options).select(
        "_metadata.file_path"
    )
    return files.mapInArrow(
        partial(_parse_files, payloads=payloads), from_arrow_schema(_SCHEMA)
    )


def _read_archive_records(uri: str) -> Iterator[Record]:
    folder, _, name = unquote(uri).rpartition("/")
    with get_arrow_filesystem(folder).open_input_stream(
        name, None, _READ_BYTES
    ) as file:
        read = gzip.GzipFile(fileobj=file).read1 if name.endswith(".gz") else file.read
        try:
            yield from parse_records(
                _split_on_blank_lines(iter(partial(read, _READ_BYTES), b""))
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield Record(error="broken compression")


def _split_on_blank_lines(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Split a stream of byte blocks into chunks delimited by blank lines."""
    buffer, tail = [], b""
    for block in blocks:
        *complete_chunks, remainder = (tail + block).split(BLANK_LINE)
        for chunk in complete_chunks:
            yield b"".join([*buffer, chunk])
            buffer = []
        # Carry over the last few bytes in case a delimiter spans two blocks.
        buffer.append(remainder[: 1 - len(BLANK_LINE)])
        tail = remainder[1 - len(BLANK_LINE) :]
    yield b"".join([*buffer, tail])


def _parse_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for file in (file for batch in batches for file in batch[0].to_pylist()):
        for record in _read_archive_records(file):
            rows.append(
                (*(record if payloads else record._replace(payload=None)), file)
            )
            size += (
                _RECORD_BYTES
                + len(record.head or "")
                + payloads * (record.payload_bytes or 0)
            )
            if size >= _BATCH_BYTES:
                yield _to_record_batch(rows)
                rows, size = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_SCHEMA)
