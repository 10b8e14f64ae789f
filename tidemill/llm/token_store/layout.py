"""The file layout of a token store. All numbers are little-endian.

``shards/<number>.bin``
    Raw token ids, two bytes each if the vocabulary fits and four otherwise. In filename order, the
    shards hold all documents sorted by ascending key. A document never spans shards.
``index/<part>.idx``
    One index partition: a ``HEADER``, the perfect hash blocks, and one ``SLOT`` per key.
``manifest.json``
    A :class:`Manifest`. It is written last, and a folder without it is not a valid store.

A key's *digest* is the MD5 of ``=`` followed by the key as a string, or of the empty string for
null. The digest's CRC-32 selects the index partition, and its last eight bytes are the fingerprint.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F

MANIFEST = "manifest.json"
HEADER = np.dtype([("seed", "<u4"), ("blocks", "<u4"), ("slots", "<u4")])
# A document's location. ``start`` is its global token offset; ``offset`` is relative to its shard.
LOCATION_FIELDS = ("start", "shard", "offset", "n_tokens")
SLOT = np.dtype(
    [
        ("fingerprint", "<u8"),
        *zip(LOCATION_FIELDS, ["<u8", "<u8", "<u4", "<u4"], strict=True),
    ]
)


class Manifest(NamedTuple):
    """Token store metadata. ``id_type`` is the NumPy dtype string of the token ids."""

    id_type: str
    end_id: int
    index_parts: int
    documents: int
    keys: int
    tokens: int


def shard_name(shard: int) -> str:
    """Return the relative path of a shard."""
    return f"shards/{shard:015d}.bin"


def part_name(part: int) -> str:
    """Return the relative path of an index partition."""
    return f"index/{part:09d}.idx"


def key_digest(key_col: str) -> Column:
    """Compute the digest of each key in ``key_col``."""
    return F.unhex(
        F.md5(
            F.coalesce(F.concat(F.lit("="), F.col(key_col).cast("string")), F.lit(""))
        )
    )


def index_part(digest_col: str, parts: int) -> Column:
    """Compute the index partition of each digest in ``digest_col``."""
    return F.crc32(digest_col) % parts


def address(key: int | str | None, parts: int) -> tuple[int, pa.Array]:
    """Compute :func:`index_part` and :func:`key_digest` for a single key, without Spark."""
    digest = hashlib.md5(
        b"" if key is None else f"={key}".encode(), usedforsecurity=False
    ).digest()
    return zlib.crc32(digest) % parts, pa.array([digest])


def digests_to_hash_keys(digests: pa.Array) -> np.ndarray:
    """Convert each digest to a pair of uint64 values, the second of which is the fingerprint."""
    return np.frombuffer(
        b"".join(digests.to_numpy(zero_copy_only=False)), "<u8"
    ).reshape(-1, 2)


@contextmanager
def new_file(folder: FileSystem, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, by moving a temporary file into place once it is complete.

    Every task attempt writes the same bytes, so it does not matter which one finishes last.
    """
    parent = name.rpartition("/")[0]
    folder.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    with folder.open_output_stream(temp_path) as file:
        yield file
    folder.move(temp_path, name)
