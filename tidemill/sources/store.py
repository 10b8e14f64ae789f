"""Table storage with atomic multi-table commits.

Spark cannot overwrite a table while reading it, and a job that fails between two writes would
leave its tables inconsistent. Each write therefore goes to a new folder, and a versioned manifest,
written last, records each table's current folders along with the job's progress markers. Tables
are plain files that use Spark's native partitioning and bucketing. This module never deletes data:
:meth:`TableStore.unused_folders` lists the folders that a retention job can remove.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators.frames import Routed
from tidemill.sources.catalog import BucketSpec, open_bucketed, save_bucketed
from tidemill.sources.csv_files import INTERNAL_CSV_OPTIONS
from tidemill.sources.filesystem import Folder
from tidemill.workspace import run_concurrently

_FORMAT_OPTIONS = {"csv": INTERNAL_CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}
# Spark treats a table's per-write folders as its top-level partitions.
_WRITE_ID_COLUMN = "write_id"


class TableLayout(NamedTuple):
    """A table's partition column and bucketing spec."""

    partition_by: str | None = None
    buckets: BucketSpec | None = None


class TableStore:
    """A group of related tables under one root folder. Supports one writer at a time.

    Tables are stored as Parquet unless overridden in ``formats``.
    """

    def __init__(
        self, spark: SparkSession, root: str, formats: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.formats = dict(formats or {})

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self, self._latest_version())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot()[name]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically if the block exits without an error."""
        txn = Change(self, self._latest_version())
        initial_manifest = txn.manifest()
        yield txn
        if txn.manifest() != initial_manifest:
            self.folder.publish_text(_manifest_name(txn.version + 1), txn.manifest())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in its own commit and return the stored table."""
        with self.change() as txn:
            return txn.replace(name, df)

    def deliver(self, outputs: Routed, passed_table: str, failed_table: str) -> Routed:
        """Atomically overwrite two tables with a check's outputs and return the stored tables."""
        with self.change() as txn:
            writes = map(
                partial, [txn.replace] * 2, (passed_table, failed_table), outputs
            )
            return Routed(*run_concurrently(self.spark, *writes))

    def rewrite(self, name: str) -> None:
        """Compact the small files that repeated appends have left in a table."""
        with self.change() as txn:
            layout = txn.layout(name)
            rebalanced_df = txn[name].hint(
                "rebalance", *filter(None, [layout.partition_by])
            )
            txn.replace(name, rebalanced_df, layout)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. Call only while no job is writing."""
        snapshot = self.snapshot()
        referenced = {folder for name in snapshot for folder in snapshot.folders(name)}
        referenced_parents = set(map(dirname, referenced))

        def find_unreferenced(parent: str) -> Iterator[str]:
            for entry in (f"{parent}/{name}" for name in self.folder.names(parent)):
                if self.folder.path(entry) in referenced_parents:
                    yield from find_unreferenced(entry)
                elif self.folder.path(entry) not in referenced:
                    yield self.folder.path(entry)

        table_names = self.folder.names("tables")
        return [
            folder
            for name in table_names
            for folder in find_unreferenced(f"tables/{name}")
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one commit, keyed by name, with its progress markers in ``marks``."""

    def __init__(self, store: TableStore, version: int):
        manifest = (
            json.loads(store.folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        self.spark, self.version = store.spark, version
        self.marks: dict = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._store = store

    def __getitem__(self, name: str) -> DataFrame:
        spark = self.spark
        table = self._tables[name]
        layout = self.layout(name)
        schema = StructType.fromJson(table["schema"])
        root = self._root(name)
        if layout.buckets:
            partition_cols = [_WRITE_ID_COLUMN, *filter(None, [layout.partition_by])]
            schema_ddl = f"{schema.toNullable().toDDL()}, {_WRITE_ID_COLUMN} string"
            df = open_bucketed(spark, root, schema_ddl, partition_cols, layout.buckets)
            write_ids = {
                folder.split("/")[0].split("=")[1] for folder in table["folders"]
            }
            return df.filter(F.col(_WRITE_ID_COLUMN).isin(sorted(write_ids))).select(
                *schema.names
            )
        reader = spark.read.schema(schema).options(
            **_FORMAT_OPTIONS.get(table["format"], {})
        )
        if not layout.partition_by:
            return reader.load(self.folders(name), table["format"])
        return reader.load(self.folders(name), table["format"], basePath=root).select(
            *schema.names
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def layout(self, name: str) -> TableLayout:
        """Return the partitioning and bucketing that a table was created with."""
        partition_by, buckets = self._tables[name]["layout"]
        return TableLayout(partition_by, buckets and BucketSpec(*buckets))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, so that external tools can read its files directly."""
        return [
            f"{self._root(name)}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def manifest(self) -> str:
        """Serialize the progress markers and table metadata as a JSON manifest."""
        return json.dumps({"marks": self.marks, "tables": self._tables}, sort_keys=True)

    def _root(self, name: str) -> str:
        return self._store.folder.path(f"tables/{name}")


class Change(Snapshot):
    """An open transaction. It reads its own writes, which others see only after the commit."""

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        self._tables[name] = self._new_table(name, df, layout)
        self.append(name, df)
        return self[name]

    def append(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Append ``df`` to a table, creating it with ``layout`` if it does not exist."""
        table = self._tables.setdefault(name, self._new_table(name, df, layout))
        table["folders"] += self._write(name, df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        extra_partitions: Iterable[int] = (),
    ) -> None:
        """Overwrite the partitions in ``df`` and drop any ``extra_partitions`` absent from it."""
        table = self._tables.setdefault(
            name, self._new_table(name, df, TableLayout(partition_by))
        )
        new_folders = self._write(name, df)
        replaced = {
            *map(basename, new_folders),
            *(f"{partition_by}={value}" for value in extra_partitions),
        }
        table["folders"] = [
            folder for folder in table["folders"] if basename(folder) not in replaced
        ] + new_folders

    def clear(self) -> None:
        """Drop all tables and progress markers without deleting any data files."""
        self._tables.clear()
        self.marks.clear()

    def _new_table(self, name: str, df: DataFrame, layout: TableLayout) -> dict:
        previous_format = self._tables.get(name, {}).get("format", "parquet")
        return {
            "schema": df.schema.jsonValue(),
            "format": self._store.formats.get(name, previous_format),
            "layout": layout,
            "folders": [],
        }

    def _write(self, name: str, df: DataFrame) -> list[str]:
        folder = f"{_WRITE_ID_COLUMN}=v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        file_format = self._tables[name]["format"]
        layout = self.layout(name)
        writer = df.write.format(file_format).options(
            **_FORMAT_OPTIONS.get(file_format, {})
        )
        if layout.partition_by:
            writer = writer.partitionBy(layout.partition_by)
        if layout.buckets:
            save_bucketed(
                df.sparkSession, writer, f"{self._root(name)}/{folder}", layout.buckets
            )
        else:
            writer.save(f"{self._root(name)}/{folder}")
        if not layout.partition_by:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in self._store.folder.names(f"tables/{name}/{folder}")
        ]


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
