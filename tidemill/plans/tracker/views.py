"""Read-only tracker views that resolve ids to display names and look up rows by id."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import union_all
from tidemill.operators.joins import lookup, lookup_by_key
from tidemill.plans.tracker.model import (
    INVALID,
    NOT_FOUND,
    PROJECTS,
    RESOURCES,
    SUCCESS_OUTCOMES,
    TASKS,
    USERS,
    Resource,
)

UNASSIGNED = "-"


def get_project_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each project with its owner's name, or the owner's id if the user does not exist."""
    owners = tables[USERS.name].select(F.col("id").alias("owner_id"), "username")
    return lookup_by_key(tables[PROJECTS.name], owners, "owner_id").select(
        F.col("id").alias("project_id"),
        "title",
        _label_or_fallback("username", F.col("owner_id").cast("string")).alias(
            "owner_label"
        ),
    )


def get_task_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each task with its project, project owner and assignee names."""
    projects = get_project_labels(tables).withColumnRenamed("title", "project_title")
    tasks = lookup_by_key(tables[TASKS.name], projects, "project_id")
    project_label = _label_or_fallback(
        "project_title", F.col("project_id").cast("string")
    )
    tasks = tasks.withColumn("project_label", project_label).drop("found")
    assignees = tables[USERS.name].select(F.col("id").alias("assigned_to"), "username")
    return lookup_by_key(tasks, assignees, "assigned_to").select(
        F.col("id").alias("task_id"),
        "title",
        "status",
        "project_label",
        "owner_label",
        _label_or_fallback("username", F.lit(UNASSIGNED)).alias("assignee_label"),
    )


def _label_or_fallback(label_col: str, fallback: Column) -> Column:
    return F.when(F.col("found"), F.col(label_col)).otherwise(fallback)


def resolve_get_requests(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Resolve GET requests in one join, returning a ``found`` flag and the row's ``label``."""
    join_key = F.concat("resource", F.lit("/"), "id").alias("key")
    records = union_all(
        tables[resource.name].withColumns(
            {"resource": F.lit(resource.name), "label": F.col(resource.label)}
        )
        for resource in RESOURCES
    )
    is_known_resource = F.col("resource").isin(
        *(resource.name for resource in RESOURCES)
    )
    get_requests = requests.filter(
        (F.col("method") == "GET") & is_known_resource
    ).select("*", join_key)
    joined = lookup_by_key(get_requests, records.select(join_key, "label"), "key")
    return joined.select(
        "line_id", "resource", F.col("id").alias("wanted_id"), "found", "label"
    )


def with_patch_counts(
    table: DataFrame, resource: Resource, request_log: DataFrame
) -> DataFrame:
    """Add ``patches_applied``, the number of successful patches per row."""
    is_applied = (F.col("resource") == resource.name) & (
        F.col("outcome") == SUCCESS_OUTCOMES["PUT"]
    )
    patches = request_log.filter(is_applied).select(F.col("target_id").alias("id"))
    counts = count_by_key(patches, ["id"], "patches_applied")
    return table.join(counts, "id", "left").fillna({"patches_applied": 0})


def get_request_outcomes(
    request_log: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each logged request with its ``outcome`` and the ``final_`` fields of its target row.

    Malformed patches are reported as ``invalid``, and those violating a constraint as ``refused``.
    """
    outcome = F.col("outcome")
    normalized_outcome = (
        F.when(
            (F.col("method") != "PUT")
            | outcome.isin(SUCCESS_OUTCOMES["PUT"], NOT_FOUND),
            outcome,
        )
        .when((outcome == INVALID) | outcome.startswith("bad_"), INVALID)
        .otherwise("refused")
    )
    records = union_all(
        tables[resource.name].withColumn("row", F.concat(F.lit(resource.name), "id"))
        for resource in RESOURCES
    )
    field_names = dict.fromkeys(
        field.name for resource in RESOURCES for field in resource.fields
    )
    return lookup(
        request_log.withColumn("row", F.concat("resource", "target_id")), records, "row"
    ).select(
        *("line_id", "method", "resource", "target_id"),
        normalized_outcome.alias("outcome"),
        *(F.col(name).alias(f"final_{name}") for name in field_names),
    )
