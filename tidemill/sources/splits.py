"""Number the lines of text files without a sort or shuffle.

The first scan summarizes each file split: its offset, line count, byte count and digest. These
summaries determine each split's starting line number, the file's digest, whether its last line is
terminated, and whether all its bytes were read. A second scan of the same splits then numbers each
line within its partition.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemill.operators.frames import record_table
from tidemill.operators.joins import lookup_size_aware

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
# Spark's reader skips a byte order mark.
_BOM_BYTES = 3
# A digest is the sum of each line's hash times its line number, modulo this prime.
_MODULUS = 2**61 - 1


class ScannedFile(NamedTuple):
    """The scan summary for one ``version`` of a file. ``splits`` are in file order."""

    version: str
    splits: Sequence[Row]

    @property
    def lines(self) -> int:
        """The number of lines."""
        return sum(split.lines for split in self.splits)

    @property
    def bytes_read(self) -> int:
        """The total size of all lines in bytes, counting a line break for each."""
        return sum(split.bytes for split in self.splits)

    @property
    def last_bytes(self) -> int:
        """The length of the last line in bytes."""
        return self.splits[-1].last_bytes

    def is_complete(self, size: int) -> bool:
        """Return whether the scan read all of a file of ``size`` bytes."""
        return size - self.bytes_read in (0, _BOM_BYTES) or self.is_open(size)

    def is_open(self, size: int) -> bool:
        """Return whether the last line is unterminated, given a file of ``size`` bytes."""
        return size - self.bytes_read in (-1, _BOM_BYTES - 1)

    def shifts(self) -> list[int]:
        """Return each split's offset from a row's position in its partition to its line number."""
        first_lines = accumulate((split.lines for split in self.splits), initial=1)
        return [
            line_no - split.first for line_no, split in zip(first_lines, self.splits)
        ]

    def digest(self, with_last: bool = True) -> int:
        """Compute the digest of all lines, optionally excluding the last."""
        split_offsets = zip(self.splits, self.shifts(), strict=True)
        total = sum(
            int(split.weighted) + int(split.hashes) * offset
            for split, offset in split_offsets
        )
        return (
            total - (0 if with_last else self.splits[-1].last_hash * self.lines)
        ) % _MODULUS


def to_lines_with_splits(scan: DataFrame, version: Column, is_whole: bool) -> DataFrame:
    """Convert a text scan to lines tagged with their file version, split and position.

    Unless it reads whole files, the scan must use line feeds as its only line separator.
    """
    value = F.col("value")
    if is_whole:
        line_array = F.array(
            F.regexp_replace(value, r"\A\x{FEFF}|(?:\r\n|\r|\n)\z", "")
        )
    else:
        line_array = F.split(F.regexp_replace(value, r"\r\z", ""), "\r")
        line_array = F.when(value.contains("\r"), line_array).otherwise(F.array(value))
    lines_df = scan.select(
        version.alias("version"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length(value) + 1).alias("bytes"),
        F.posexplode(line_array).alias("piece", "line_text"),
    )
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    byte_count = F.when(F.col("piece") == 0, F.col("bytes"))
    return lines_df.withColumns({"position": position, "bytes": byte_count}).drop(
        "piece"
    )


def summarise(placed: DataFrame) -> dict[str, ScannedFile]:
    """Return scan summaries keyed by file version, collecting one row per split to the driver."""
    position = F.col("position")
    line_hash = F.xxhash64("line_text")
    splits_df = placed.groupBy("version", "split").agg(
        F.min(position).alias("first"),
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.sum(_cast_to_decimal(line_hash)).alias("hashes"),
        F.sum(_cast_to_decimal(line_hash) * position).alias("weighted"),
        F.max_by(line_hash, position).alias("last_hash"),
        F.max_by(F.octet_length("line_text"), position).alias("last_bytes"),
    )
    by_version = groupby(sorted(splits_df.collect()), attrgetter("version"))
    return {
        version: ScannedFile(version, list(file_splits))
        for version, file_splits in by_version
    }


def with_line_numbers(
    placed: DataFrame, files: Iterable[tuple[ScannedFile, dict]], schema: str
) -> DataFrame:
    """Return the lines of ``files`` with ``line_no`` and the per-file columns in ``schema``."""
    split_records = [
        {
            "place": {"version": summary.version, "split": split.split},
            "shift": offset,
            **values,
        }
        for summary, values in files
        for split, offset in zip(summary.splits, summary.shifts(), strict=True)
    ]
    lookup_schema = (
        f"place struct<version: string, split: bigint>, shift bigint, {schema}"
    )
    lookup_df = record_table(placed.sparkSession, split_records, lookup_schema)
    lines_df = placed.withColumn("place", F.struct("version", "split"))
    lines_df = lookup_size_aware(lines_df, lookup_df, "place", "inner")
    return lines_df.withColumn("line_no", F.col("position") + F.col("shift"))


def aggregate_line_digest(line_text: Column) -> Column:
    """Aggregate a file's numbered lines into the same digest as :meth:`ScannedFile.digest`."""
    return F.pmod(
        F.sum(_cast_to_decimal(F.xxhash64(line_text)) * F.col("line_no")), _MODULUS
    ).cast("bigint")


def _cast_to_decimal(number: Column) -> Column:
    return number.cast("decimal(19)")
