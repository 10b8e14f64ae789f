"""Constraint checks that depend on earlier requests, expressed as conditional writes.

A cell identifies one field of one row. Its value is encoded as a token, which represents a unique
value, the row's primary key, or a foreign key to a parent row.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.conditional_writes import STORED_SEQ, refused_requests
from tidemill.operators.frames import union_all
from tidemill.plans.tracker.model import (
    NOT_FOUND,
    RESOURCES,
    STILL_REFERENCED,
    Field,
    Resource,
)
from tidemill.plans.tracker.parsing import is_field_set
from tidemill.workspace import materialize

_ID_FIELD = Field("id", "bigint")


def validate_unique_constraints(
    requests: DataFrame, resource: Resource, table: DataFrame
) -> DataFrame:
    """Set ``fault`` on typed requests that violate a unique constraint when applied in order."""
    fields = resource.unique_fields
    if not fields:
        return requests
    requests = materialize(requests)
    valid_requests = requests.filter(F.isnull("fault"))
    writes = _build_writes(resource, fields, table, valid_requests)
    return _with_rejections(
        requests,
        refused_requests(
            writes, _explode_checks(valid_requests, _build_unique_checks(resource))
        ),
    )


def validate_all_constraints(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Set ``fault`` on typed requests that violate any constraint when applied in order.

    Inserts must already have ids assigned so that later requests can reference the new rows. An
    incomplete patch writes nothing and is only checked for the existence of its target row.
    """
    writes, checks = [], []
    for resource in RESOURCES:
        valid_requests = requests.filter(
            (F.col("resource") == resource.name) & F.isnull("fault")
        )
        is_complete = ~F.col("incomplete")
        values = {
            field.name: F.when(is_complete, F.col(field.name))
            for field in resource.fields
        }
        fields = [_ID_FIELD, *resource.unique_fields, *resource.links]
        writes.append(
            _build_writes(
                resource,
                fields,
                tables[resource.name],
                valid_requests.filter(is_complete),
            )
        )
        conditions = [
            *_build_foreign_key_checks(resource),
            *_build_unique_checks(resource),
        ]
        checks.append(_explode_checks(valid_requests.withColumns(values), conditions))
    rejections = refused_requests(union_all(writes), materialize(union_all(checks)))
    return _with_rejections(requests, rejections)


def _with_rejections(requests: DataFrame, rejections: DataFrame) -> DataFrame:
    joined = requests.join(
        rejections.withColumnRenamed("seq", "line_id"), "line_id", "left"
    )
    return joined.withColumn("fault", F.coalesce("fault", "reason")).drop("reason")


def _build_cell_key(resource: Resource, field: Field, row_key: Column) -> Column:
    return F.concat(F.lit(f"{resource.name}.{field.name} of "), row_key)


def _build_request_row_key() -> Column:
    """Build the key of a request's target row, using the line id for inserts with no id yet."""
    return F.coalesce(F.col("id").cast("string"), F.concat(F.lit("line "), "line_id"))


def _build_value_token(resource: Resource, field: Field, value_col: str) -> Column:
    return F.concat(F.lit(f"{resource.name}.{field.name}="), value_col)


def _build_foreign_key_token(parent: Resource, parent_id_col: str) -> Column:
    return F.concat(F.lit(f"link to {parent.name} "), parent_id_col)


def _build_field_token(resource: Resource, field: Field) -> Column:
    if field.parent:
        return _build_foreign_key_token(field.parent, field.name)
    return _build_value_token(resource, field, field.name)


def _build_writes(
    resource: Resource, fields: Sequence[Field], table: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the cell writes for stored rows and requests. A delete sets its row's cells to null."""
    is_delete = F.col("method") == "DELETE"
    stored_writes, request_writes = [], []
    for field in fields:
        token = _build_field_token(resource, field)
        stored_writes.append(
            F.struct(_build_cell_key(resource, field, F.col("id")), token)
        )
        is_written = (
            F.col("method") == "POST" if field is _ID_FIELD else is_field_set(field)
        )
        write = F.struct(
            _build_cell_key(resource, field, _build_request_row_key()),
            F.when(~is_delete, token),
        )
        request_writes.append(F.when(is_written | is_delete, write))
    writes = table.select(F.lit(STORED_SEQ), F.inline(F.array(*stored_writes))).union(
        requests.select("line_id", F.inline(F.array(*request_writes)))
    )
    return writes.toDF("seq", "cell", "token").dropna(subset="cell")


def _build_check(
    token: Column, must_exist: bool, reason: str, cell: Column | None = None
) -> Column:
    """Build a constraint check struct. The check is skipped where the token is null."""
    return F.struct(
        token.alias("token"),
        F.lit(must_exist).alias("held"),
        F.lit(cell).cast("string").alias("cell"),
        F.lit(reason).alias("reason"),
    )


def _explode_checks(requests: DataFrame, checks: Iterable[Column]) -> DataFrame:
    ranked = requests.select(
        F.col("line_id").alias("seq"),
        F.posexplode(F.array(*checks)).alias("rank", "check"),
    )
    return ranked.select("seq", "rank", "check.*").dropna(subset="token")


def _build_unique_checks(resource: Resource) -> Iterable[Column]:
    for field in resource.unique_fields:
        target_cell = _build_cell_key(resource, field, _build_request_row_key())
        yield _build_check(
            _build_field_token(resource, field),
            False,
            f"{field.name}_taken",
            target_cell,
        )


def _build_foreign_key_checks(resource: Resource) -> Iterable[Column]:
    method = F.col("method")
    yield _build_check(
        F.when(method != "POST", _build_field_token(resource, _ID_FIELD)),
        True,
        NOT_FOUND,
    )
    yield _build_check(
        F.when(method == "DELETE", _build_foreign_key_token(resource, "id")),
        False,
        STILL_REFERENCED,
    )
    for fk in resource.links:
        yield _build_check(
            _build_value_token(fk.parent, _ID_FIELD, fk.name),
            True,
            f"unknown_{fk.parent.noun}",
        )
