"""Tracker jobs that read the export and ``requests`` folders of the landing table."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.tracker import changes, views
from tidemill.plans.tracker.model import (
    PROJECTS,
    RESOURCES,
    SUCCESS_OUTCOMES,
    TASKS,
    USERS,
    Resource,
)
from tidemill.plans.tracker.parsing import ConcatenatedLog, read_records, read_requests
from tidemill.plans.tracker.stored import Tracker
from tidemill.sources.landing import read_landed_lines
from tidemill.sources.tables import read_table
from tidemill.workspace import new_scratch_path

# Start of each table's id sequence, as expected by the clients that sent the logged requests.
FIRST_NEW_ID = 1_000_000_000_001


def _read_request_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_landed_lines(spark, tables, "requests")


def _read_exported_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {
        resource.name: read_records(
            read_landed_lines(spark, tables, resource.name), resource
        )
        for resource in RESOURCES
    }


def _create_tracker(
    spark: SparkSession, tables: str, resources: Iterable[Resource]
) -> Tracker:
    tracker = Tracker(spark, new_scratch_path(spark, "tracker"))
    tracker.load(
        {
            resource: read_landed_lines(spark, tables, resource.name)
            for resource in resources
        }
    )
    return tracker


def _get_resource_and_parents(resource: Resource) -> list[Resource]:
    return [resource, *(fk.parent for fk in resource.links)]


def _insert(spark: SparkSession, tables: str, resource: Resource) -> DataFrame:
    """Apply inserts and return each outcome with its new row. Rejects show only unique fields."""
    tracker = _create_tracker(spark, tables, _get_resource_and_parents(resource))
    outcomes = tracker.apply(
        partial(changes.insert_rows, resource), _read_request_lines(spark, tables)
    )
    is_inserted = F.col("outcome") == SUCCESS_OUTCOMES["POST"]
    values = (
        F.when(is_inserted | field.unique, F.col(field.name)).alias(field.name)
        for field in resource.fields
    )
    return outcomes.select(
        "line_id", "outcome", F.col("id").alias(f"{resource.noun}_id"), *values
    )


def _apply_patches(spark: SparkSession, tables: str, resource: Resource) -> DataFrame:
    """Apply patches and return the updated table with the number of patches applied per row."""
    tracker = _create_tracker(spark, tables, _get_resource_and_parents(resource))
    tracker.apply(
        partial(changes.patch_rows, resource), _read_request_lines(spark, tables)
    )
    patched = views.with_patch_counts(
        tracker.table(resource), resource, tracker.request_log()
    )
    return patched.withColumnRenamed("id", f"{resource.noun}_id")


def tracker_task_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return all tasks with their project, project owner and assignee names."""
    return views.get_task_labels(_read_exported_tables(spark, tables))


def tracker_project_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return all projects with their owner names."""
    return views.get_project_labels(_read_exported_tables(spark, tables))


def tracker_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the result of each GET request's lookup by id."""
    requests = read_requests(_read_request_lines(spark, tables))
    return views.resolve_get_requests(_read_exported_tables(spark, tables), requests)


def tracker_insert_users(spark: SparkSession, tables: str) -> DataFrame:
    """Insert users, enforcing unique usernames and emails, and return each request's outcome."""
    return _insert(spark, tables, USERS)


def tracker_insert_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Insert projects whose owner exists, and return each request's outcome."""
    return _insert(spark, tables, PROJECTS)


def tracker_insert_tasks(spark: SparkSession, tables: str) -> DataFrame:
    """Insert tasks whose project and assignee exist, and return each request's outcome."""
    return _insert(spark, tables, TASKS)


def tracker_patch_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the users after applying partial updates, enforcing unique usernames and emails."""
    return _apply_patches(spark, tables, USERS)


def tracker_patch_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Return the projects after applying partial updates. ``owner_id`` is immutable."""
    return _apply_patches(spark, tables, PROJECTS)


def tracker_patch_tasks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tasks after applying partial updates. ``project_id`` is immutable."""
    return _apply_patches(spark, tables, TASKS)


def tracker_delete_restricted(spark: SparkSession, tables: str) -> DataFrame:
    """Apply deletes with ON DELETE RESTRICT semantics, and return each request's outcome."""
    tracker = _create_tracker(spark, tables, RESOURCES)
    tracker.apply(changes.delete_rows, _read_request_lines(spark, tables))
    return tracker.request_log().select("line_id", "resource", "target_id", "outcome")


def tracker_request_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the full log in order against all three tables, and return each request's outcome.

    The log is the ``tracker_requests`` table followed by the ``requests`` folder. Each result also
    includes the final state of the request's target row.
    """
    tracker = _create_tracker(spark, tables, RESOURCES)
    log = ConcatenatedLog(
        read_table(spark, tables, "tracker_requests"),
        _read_request_lines(spark, tables),
    )
    tracker.apply(
        partial(changes.replay, first_id=FIRST_NEW_ID), log.lines, rising_ids=True
    )
    final_tables = {resource.name: tracker.table(resource) for resource in RESOURCES}
    outcomes = views.get_request_outcomes(tracker.request_log(), final_tables)
    return log.traced(outcomes, "tracker_requests", "landing_lines")
