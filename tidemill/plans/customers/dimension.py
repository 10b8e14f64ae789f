"""The persisted SCD Type 2 customer dimension."""

import json
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import history
from tidemill.operators.joins import lookup_size_aware
from tidemill.plans.customers import extracts
from tidemill.plans.customers.extracts import DETAIL_COLUMNS, KEY
from tidemill.session import get_shuffle_partitions
from tidemill.sources.csv_files import CORRUPT_RECORD_COLUMN, split_malformed
from tidemill.sources.intake import MIN_AGE, FileIntake
from tidemill.sources.store import Change, Snapshot, TableStore
from tidemill.streaming.batches import cached, store_batches
from tidemill.workspace import materialize, run_concurrently

_DIMENSION = "dimension"
_REJECTED = "rejected_updates"
_MALFORMED = "misshapen_lines"

# The dimension's partition column, and the metadata key for its number of hash buckets.
_KEY_GROUP = "key_group"
_KEY_GROUPS = "key_groups"
# Metadata keys for the high-water marks per load date: highest merged row id and last ingested line.
_MERGED_ROWS = "merged_rows"
_MERGED_LINES = "merged_lines"

# Use an IN filter for up to this many customer ids; above it, use a range filter and a semi join.
_MAX_IN_LIST_KEYS = 1000


class MergeAudit(NamedTuple):
    """Counts of current and expired rows, and the customers with multiple current rows."""

    status_counts: DataFrame
    duplicate_current: DataFrame


class CustomerDimension:
    """SCD Type 2 customer history, stored as an ORC table partitioned by a hash of the id.

    A merge rewrites only the affected partitions. Each merge is one atomic commit: readers see the
    dimension either before or after it, and an interrupted merge loses no data.
    """

    def __init__(self, spark: SparkSession, store_path: str):
        self._spark = spark
        self._store = TableStore(spark, store_path, formats={_DIMENSION: "orc"})

    def load_initial(self, staged: DataFrame, num_buckets: int | None = None) -> None:
        """Initialize the dimension from the staged initial file, unless it already exists.

        ``num_buckets`` fixes the number of hash partitions and defaults to the shuffle partition
        count.
        """
        with self._store.change() as txn:
            if _DIMENSION not in txn:
                txn.marks[_KEY_GROUPS] = num_buckets or get_shuffle_partitions(
                    self._spark
                )
                _overwrite_partitions(
                    extracts.initial_versions(_quarantine_malformed(staged, txn)), txn
                )

    def merge_file(
        self,
        source_path: str,
        load_date: date,
        skip_unchanged: bool = False,
        min_age: timedelta = MIN_AGE,
    ) -> None:
        """Merge an update CSV file effective on ``load_date``. A date may have multiple files.

        No line is merged twice, even if the file has been appended to since the last call.
        """
        ingest_path = self._store.folder.path(f"intake/{load_date}")
        ingestor = FileIntake(self._spark, source_path, ingest_path, min_age=min_age)
        ingestor.collect_patiently()
        with self._store.change() as txn:
            line_watermarks = txn.marks.setdefault(_MERGED_LINES, {})
            last_line_id = line_watermarks.get(str(load_date), 0)
            lines = ingestor.lines().filter(F.col("line_id") > last_line_id)
            line_watermarks[str(load_date)] = (
                lines.agg(F.max("line_id")).first()[0] or last_line_id
            )
            max_stored_id = txn[_DIMENSION].agg(F.max("row_id")).first()[0] or 0
            last_row_id = max(
                [max_stored_id, *txn.marks.get(_MERGED_ROWS, {}).values()]
            )
            staged = extracts.stage_update_lines(
                lines, load_date, last_row_id - last_line_id
            )
            self._merge(staged, skip_unchanged, txn)

    def merge(self, staged: DataFrame, skip_unchanged: bool = False) -> None:
        """Merge staged updates for any number of load dates in one rewrite and audit the result.

        Rows at or below the ``row_id`` high-water mark for their load date are skipped.
        """
        with self._store.change() as txn:
            self._merge(staged, skip_unchanged, txn)

    def _merge(self, staged: DataFrame, skip_unchanged: bool, txn: Change) -> None:
        row_watermarks = txn.marks.get(_MERGED_ROWS, {})
        date_key = F.col("load_date").cast("string")
        max_ids = F.from_json(F.lit(json.dumps(row_watermarks)), "map<string, bigint>")
        pending = staged.filter(
            ~(F.col("row_id") <= F.try_element_at(max_ids, date_key)).eqNullSafe(True)
        )
        new_watermarks = dict(pending.groupBy(date_key).agg(F.max("row_id")).collect())
        if not new_watermarks:
            return
        if skip_unchanged and min(new_watermarks) < max(row_watermarks, default=""):
            raise ValueError(
                f"The file of {min(new_watermarks)} is too late to skip unchanged rows."
            )

        updates, rejected = extracts.validate_updates(
            _quarantine_malformed(pending, txn)
        )
        _merge_into_dimension(updates, skip_unchanged, txn)
        dimension = txn[_DIMENSION]
        run_concurrently(
            self._spark,
            lambda: txn.append(_REJECTED, rejected),
            lambda: txn.replace("status_counts", history.status_counts(dimension)),
            lambda: txn.replace(
                "duplicate_current", history.duplicate_current(dimension, KEY)
            ),
        )
        txn.marks[_MERGED_ROWS] = row_watermarks | new_watermarks

    def follow(self, staged: DataFrame, every: str | None = None) -> StreamingQuery:
        """Merge a stream of staged updates, inserting late-arriving ones in effective-date order."""

        def merge_batch(batch: DataFrame, txn: Change) -> None:
            with cached(batch):
                updates, rejected = extracts.validate_updates(batch)
                run_concurrently(
                    self._spark,
                    lambda: _merge_into_dimension(updates, False, txn),
                    lambda: txn.append(_REJECTED, rejected),
                )

        return store_batches(staged, self._store, merge_batch, every)

    def versions(self) -> DataFrame:
        """Return the dimension as of the latest commit."""
        return self._store.read(_DIMENSION).select("row_id", *extracts.INITIAL_FIELDS)

    def versions_of(self, customers: DataFrame) -> DataFrame:
        """Return all versions for the ids in ``customers``, reading only their partitions."""
        versions = _read_customer_versions(customers, self._store.snapshot())
        return versions.select("row_id", *extracts.INITIAL_FIELDS)

    def misshapen_lines(self) -> DataFrame:
        """Return the CSV lines quarantined for having the wrong field count."""
        return self._store.read(_MALFORMED)

    def rejected_updates(self) -> DataFrame:
        """Return the updates rejected for a missing customer id."""
        return self._store.read(_REJECTED)

    def audit(self) -> MergeAudit:
        """Return the audit results of the latest non-streaming merge."""
        snapshot = self._store.snapshot()
        return MergeAudit(*(snapshot[name] for name in MergeAudit._fields))


def _quarantine_malformed(staged: DataFrame, txn: Change) -> DataFrame:
    """Quarantine malformed rows staged from CSV and return the remaining rows."""
    if CORRUPT_RECORD_COLUMN not in staged.columns:
        return staged
    valid, malformed = split_malformed(staged)
    txn.append(_MALFORMED, malformed.select("row_id", CORRUPT_RECORD_COLUMN))
    return valid


def _key_group(snapshot: Snapshot) -> Column:
    """Return the id's hash bucket. Null ids go to bucket -1, which updates never rewrite."""
    bucket = F.pmod(F.xxhash64(KEY), snapshot.marks[_KEY_GROUPS])
    return F.when(F.isnotnull(KEY), bucket).otherwise(-1).cast("int")


def _read_customer_partitions(customers: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read all versions in the partitions that the given customers hash to."""
    buckets = [
        bucket
        for (bucket,) in customers.select(_key_group(snapshot)).distinct().collect()
    ]
    return snapshot[_DIMENSION].filter(F.col(_KEY_GROUP).isin(buckets)).drop(_KEY_GROUP)


def _overwrite_partitions(versions: DataFrame, txn: Change) -> None:
    bucketed = versions.withColumn(_KEY_GROUP, _key_group(txn)).hint(
        "rebalance", _KEY_GROUP
    )
    txn.replace_partitions(
        _DIMENSION, bucketed.sortWithinPartitions(_KEY_GROUP, KEY), _KEY_GROUP
    )


def _merge_into_dimension(
    updates: DataFrame, skip_unchanged: bool, txn: Change
) -> None:
    existing = _read_customer_partitions(updates, txn)
    _overwrite_partitions(
        history.apply_updates(existing, updates, KEY, DETAIL_COLUMNS, skip_unchanged),
        txn,
    )


def _read_customer_versions(customers: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read the given customers using partition pruning and predicate pushdown on sorted files."""
    keys = materialize(customers.select(KEY).dropna().distinct())
    versions = _read_customer_partitions(keys, snapshot)
    key_values = [key for (key,) in keys.limit(_MAX_IN_LIST_KEYS + 1).collect()]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return versions.filter(F.col(KEY).isin(key_values))
    in_range = F.col(KEY).between(*keys.agg(F.min(KEY), F.max(KEY)).first())
    return lookup_size_aware(versions.filter(in_range), keys, KEY, "left_semi")
