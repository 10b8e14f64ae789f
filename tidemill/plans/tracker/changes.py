"""Bulk inserts, patches and deletes, equivalent to applying requests sequentially in line order.

Each operation takes all requests and filters to those it handles. It also takes the tables by
name, including the id high-water marks from earlier requests, if any. It returns the processed
requests with their ``outcome``; :func:`apply_accepted_requests` applies them to any subset of rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match, map_value
from tidemill.operators.frames import route, union_all
from tidemill.operators.joins import lookup, lookup_by_key
from tidemill.operators.ordering import number_rows
from tidemill.plans.tracker.model import (
    LAST_IDS,
    MISSING_FIELD,
    NOT_FOUND,
    RESOURCES,
    STILL_REFERENCED,
    SUCCESS_OUTCOMES,
    Resource,
)
from tidemill.plans.tracker.ordered_checks import (
    validate_all_constraints,
    validate_unique_constraints,
)
from tidemill.plans.tracker.parsing import is_field_set, parse_typed_requests
from tidemill.workspace import materialize

_MAX_SEQ = 2**63 - 1


def insert_rows(
    resource: Resource, tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Resolve a resource's POST requests. New rows get consecutive ids after the maximum id."""
    table = tables[resource.name]
    posts = _validate_foreign_keys(
        parse_typed_requests(requests, resource, "POST"), resource, tables
    )
    posts = _with_new_ids(
        materialize(validate_unique_constraints(posts, resource, table)),
        [resource],
        tables,
    )
    return _with_outcome(posts)


def patch_rows(
    resource: Resource, tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Resolve a resource's PUT requests. Each request is accepted or rejected atomically."""
    table = tables[resource.name]
    puts = _validate_id_exists(
        parse_typed_requests(requests, resource, "PUT"), "id", table, NOT_FOUND
    )
    puts = _validate_foreign_keys(_reject_incomplete(puts), resource, tables)
    return _with_outcome(
        materialize(validate_unique_constraints(puts, resource, table))
    )


def delete_rows(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Resolve all DELETE requests. Referenced rows cannot be deleted (ON DELETE RESTRICT).

    Foreign keys are acyclic, from tasks to projects to users, so each row's deletion time can be
    derived from those of its children in a single pass over the tables.
    """
    deletes = materialize(requests.filter(F.col("method") == "DELETE").drop("body"))
    resolved_tables: dict[Resource, DataFrame] = {}
    outcomes = []
    for resource in reversed(RESOURCES):
        resource_deletes = deletes.filter(F.col("resource") == resource.name)
        delete_times = _resolve_delete_times(
            resource_deletes, resource, resolved_tables
        )
        keys = tables[resource.name].select("id", *(fk.name for fk in resource.links))
        resolved_tables[resource] = materialize(keys.join(delete_times, "id", "left"))
        joined = lookup_by_key(
            resource_deletes, resolved_tables[resource].select("id", "deleted_at"), "id"
        )
        line_id = F.col("line_id")
        deleted_at = F.coalesce("deleted_at", F.lit(_MAX_SEQ))
        fault = first_match(
            [
                (~F.col("found") | (line_id > deleted_at), NOT_FOUND),
                (line_id < deleted_at, STILL_REFERENCED),
            ]
        )
        outcomes.append(joined.select(*deletes.columns, fault.alias("fault")))
    return _with_outcome(materialize(union_all(outcomes)))


def _resolve_delete_times(
    deletes: DataFrame, resource: Resource, child_tables: Mapping[Resource, DataFrame]
) -> DataFrame:
    """Compute ``deleted_at`` per id: the line id of its first delete once it is unreferenced."""
    references = [
        child_df.select(F.col(fk.name).alias("id"), "deleted_at")
        for child, child_df in child_tables.items()
        for fk in child.links
        if fk.parent == resource
    ]
    if references:
        referenced_until = F.max(F.coalesce("deleted_at", F.lit(_MAX_SEQ))).alias(
            "linked_until"
        )
        deletes = lookup(
            deletes, union_all(references).groupBy("id").agg(referenced_until), "id"
        )
        deletes = deletes.filter("linked_until IS NULL OR linked_until < line_id")
    return deletes.groupBy("id").agg(F.min("line_id").alias("deleted_at"))


def replay(
    tables: Mapping[str, DataFrame], requests: DataFrame, first_id: int = 1
) -> DataFrame:
    """Resolve all POST, PUT and DELETE requests across the three tables in log order.

    Ids are allocated like a database sequence starting at ``first_id``, or after the maximum id
    in use: every well-formed insert consumes an id, even if it then violates a constraint, and
    the ids of deleted rows are never reused.
    """
    requests = materialize(requests.filter(F.col("method").isin(*SUCCESS_OUTCOMES)))
    typed = union_all(
        parse_typed_requests(requests, resource, *SUCCESS_OUTCOMES)
        for resource in RESOURCES
    )
    missing_id_fault = F.when((F.col("method") != "POST") & F.isnull("id"), NOT_FOUND)
    typed = materialize(
        typed.withColumn("fault", F.coalesce("fault", missing_id_fault))
    )
    validated = validate_all_constraints(
        _with_new_ids(typed, RESOURCES, tables, first_id), tables
    )
    return _with_outcome(materialize(_reject_incomplete(validated)))


def accepted(outcomes: DataFrame) -> DataFrame:
    """Return the processed requests that succeeded."""
    return outcomes.filter(F.col("outcome").isin(*SUCCESS_OUTCOMES.values()))


def apply_accepted_requests(
    resource: Resource, target_df: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Merge the accepted requests into ``target_df``, which may omit rows that no request targets.

    The merge is a single aggregation with last-write-wins semantics per field, treating each
    existing row as the earliest write.
    """
    set_flags = {f"sets_{field.name}": F.lit(True) for field in resource.fields}
    existing = target_df.withColumns({"line_id": F.lit(-_MAX_SEQ - 1), **set_flags})
    writes = union_all(
        [existing, accepted(outcomes).filter(F.col("resource") == resource.name)]
    )
    latest_values = (
        F.max_by(field.name, F.when(is_field_set(field), F.col("line_id"))).alias(
            field.name
        )
        for field in resource.fields
    )
    delete_count = F.count_if(F.col("method") == "DELETE").alias("deletes")
    merged = writes.groupBy("id").agg(delete_count, *latest_values)
    return merged.filter("deletes = 0").select(*target_df.columns)


def _reject_incomplete(requests: DataFrame) -> DataFrame:
    fault = F.coalesce("fault", F.when(F.col("incomplete"), MISSING_FIELD))
    return requests.withColumn("fault", fault)


def _validate_id_exists(
    requests: DataFrame, column: str, table: DataFrame, fault: Column | str
) -> DataFrame:
    """Set ``fault`` where ``column`` matches no id in ``table``, preserving any existing fault."""
    joined = lookup_by_key(requests, table.select(F.col("id").alias(column)), column)
    unmatched_fault = F.when(~F.col("found"), fault)
    return joined.withColumn("fault", F.coalesce("fault", unmatched_fault)).drop(
        "found"
    )


def _validate_foreign_keys(
    requests: DataFrame, resource: Resource, tables: Mapping[str, DataFrame]
) -> DataFrame:
    for fk in resource.links:
        fault = F.when(F.isnotnull(fk.name), f"unknown_{fk.parent.noun}")
        requests = _validate_id_exists(requests, fk.name, tables[fk.parent.name], fault)
    return requests


def _with_new_ids(
    requests: DataFrame,
    resources: Sequence[Resource],
    tables: Mapping[str, DataFrame],
    first_id: int = -_MAX_SEQ,
) -> DataFrame:
    """Assign ids to valid inserts in line order, starting after each resource's high-water mark."""
    names = sorted(resource.name for resource in resources)
    used_ids = [
        tables[name].select(F.lit(name).alias("resource"), "id") for name in names
    ]
    if LAST_IDS in tables:
        used_ids.append(tables[LAST_IDS])
    inserts, other_requests = route(
        requests, (F.col("method") == "POST") & F.isnull("fault")
    )
    by_resource = union_all([*used_ids, inserts.select("resource", "line_id")]).groupBy(
        "resource"
    )

    # Number all inserts in a single sort, then offset the row numbers into each resource's range.
    offsets, preceding_count = {}, 0
    for name, max_id, count in sorted(
        by_resource.agg(F.max("id"), F.count("line_id")).collect()
    ):
        offsets[name], preceding_count = (
            max((max_id or 0) + 1, first_id) - preceding_count,
            preceding_count + count,
        )
    numbered = number_rows(inserts.drop("id"), ["resource", "line_id"], "id", start=0)
    offset = map_value(
        F.col("resource"), {name: offsets.get(name, 0) for name in names}
    )
    return other_requests.unionByName(numbered.withColumn("id", F.col("id") + offset))


def _with_outcome(requests: DataFrame) -> DataFrame:
    outcome = F.coalesce("fault", map_value(F.col("method"), SUCCESS_OUTCOMES))
    return requests.withColumn("outcome", outcome).drop("fault")
