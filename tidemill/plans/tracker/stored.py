"""Persistent storage for the tracker's three tables and its log of request outcomes."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.tracker.changes import accepted, apply_accepted_requests
from tidemill.plans.tracker.model import (
    LAST_IDS,
    REQUEST_LOG,
    RESOURCES,
    SUCCESS_OUTCOMES,
    Resource,
)
from tidemill.plans.tracker.parsing import read_records, read_requests
from tidemill.session import get_shuffle_partitions
from tidemill.sources.served import filter_unprocessed_lines
from tidemill.sources.store import Change, TableStore
from tidemill.workspace import run_concurrently

Operation = Callable[[Mapping[str, DataFrame], DataFrame], DataFrame]

# The partition column of the three tables, and the metadata key that stores the partition count.
_ID_GROUP, _ID_GROUPS = "id_group", "id_groups"
# Ids differing only in these low bits share a partition, colocating rows created close in time.
_ID_RANGE_BITS = 16


class Tracker:
    """Tracker tables and request log, committed atomically to stay consistent after a failure.

    Ranges of consecutive ids are assigned to partitions round-robin. A run reads the constrained
    columns of all rows, but shuffles and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._store = TableStore(spark, target)

    def load(
        self, exports: Mapping[Resource, DataFrame], id_groups: int | None = None
    ) -> None:
        """Initialize tables from their export lines, skipping tables that already exist.

        The first load sets ``id_groups``, the maximum number of partitions per table. It defaults
        to the number of shuffle partitions and cannot be changed by later loads.
        """
        with self._store.change() as change:
            change.marks.setdefault(
                _ID_GROUPS, id_groups or get_shuffle_partitions(self._spark)
            )

            def load_table(resource: Resource) -> None:
                if resource.name not in change:
                    _overwrite_partitions(
                        resource, read_records(exports[resource], resource), [], change
                    )

            run_concurrently(
                self._spark, *(partial(load_table, resource) for resource in exports)
            )

    def apply(
        self, operation: Operation, lines: DataFrame, rising_ids: bool = False
    ) -> DataFrame:
        """Run an operation on the requests that are not in the log yet; return their outcomes.

        Set ``rising_ids`` to skip reading earlier lines. This is safe only if line ids never
        decrease and the operation handles every request type.
        """
        with self._store.change() as change:
            request_lines = filter_unprocessed_lines(
                lines,
                lambda: change[REQUEST_LOG],
                change.marks,
                "last_line",
                rising_ids,
            )
            tables = {
                name: change[name].drop(_ID_GROUP)
                for name in change
                if name != REQUEST_LOG
            }
            outcomes = operation(tables, read_requests(request_lines))
            log = outcomes.select(
                "line_id", "method", "resource", "id", "outcome", "line_text"
            )
            by_table = accepted(log).groupBy("resource")
            affected_partitions = dict(
                by_table.agg(F.collect_set(_compute_id_partition(change))).collect()
            )
            affected_resources = (
                resource
                for resource in RESOURCES
                if resource.name in affected_partitions
            )
            run_concurrently(
                self._spark,
                partial(
                    change.append, REQUEST_LOG, log.withColumnRenamed("id", "target_id")
                ),
                partial(change.replace, LAST_IDS, _compute_last_ids(log, tables)),
                *(
                    partial(
                        _apply_outcomes,
                        resource,
                        outcomes,
                        affected_partitions[resource.name],
                        change,
                    )
                    for resource in affected_resources
                ),
            )
        return outcomes

    def table(self, resource: Resource) -> DataFrame:
        """Return the latest committed version of a table."""
        return self._store.read(resource.name).drop(_ID_GROUP)

    def request_log(self) -> DataFrame:
        """Return every processed request with its ``target_id`` and ``outcome``."""
        return self._store.read(REQUEST_LOG)

    def rejected_requests(self) -> DataFrame:
        """Return the rejected requests, with the rejection reason in ``outcome``."""
        return self.request_log().filter(
            ~F.col("outcome").isin(*SUCCESS_OUTCOMES.values())
        )


def _compute_id_partition(change: Change) -> Column:
    return F.pmod(F.shiftright("id", _ID_RANGE_BITS), change.marks[_ID_GROUPS]).cast(
        "int"
    )


def _apply_outcomes(
    resource: Resource, outcomes: DataFrame, groups: list[int], change: Change
) -> None:
    existing = (
        change[resource.name].filter(F.col(_ID_GROUP).isin(groups)).drop(_ID_GROUP)
    )
    _overwrite_partitions(
        resource, apply_accepted_requests(resource, existing, outcomes), groups, change
    )


def _overwrite_partitions(
    resource: Resource, df: DataFrame, groups: list[int], change: Change
) -> None:
    partitioned = df.withColumn(_ID_GROUP, _compute_id_partition(change)).hint(
        "rebalance", _ID_GROUP
    )
    change.replace_partitions(resource.name, partitioned, _ID_GROUP, groups)


def _compute_last_ids(
    processed_requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the id high-water marks, stored separately so later runs need not scan the log."""
    consumes_id = (F.col("method") == "POST") | (
        F.col("outcome") == SUCCESS_OUTCOMES["DELETE"]
    )
    ids = processed_requests.filter(consumes_id).select("resource", "id")
    if LAST_IDS in tables:
        ids = ids.union(tables[LAST_IDS])
    return ids.groupBy("resource").agg(F.max("id").alias("id"))
