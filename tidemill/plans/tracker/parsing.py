"""Parse JSON Lines exports and requests into typed rows."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.functions.json_values import has_value, parse_json, typed_value
from tidemill.functions.text import full_match
from tidemill.operators.aggregates import last_per_key
from tidemill.operators.frames import evaluate_once, union_all
from tidemill.plans.tracker.model import INVALID, RESOURCES, Field, Resource


def read_records(lines: DataFrame, resource: Resource) -> DataFrame:
    """Parse an export, keeping the latest record per id and dropping lines with no integer id."""
    parsed = _parse_json_objects(lines, _build_variant_schema(resource.columns))
    column_types = {
        "id": "bigint",
        **{field.name: field.data_type for field in resource.fields},
    }
    typed = parsed.select(
        "line_id",
        *(
            typed_value(F.col(name), data_type).alias(name)
            for name, data_type in column_types.items()
        ),
    )
    records = evaluate_once(typed, "id").dropna(subset="id")
    return last_per_key(records, ["id"], "line_id").drop("line_id")


class ConcatenatedLog:
    """The union of two log segments, with later line ids offset as needed to preserve order."""

    def __init__(self, earlier: DataFrame, later: DataFrame):
        earlier_id, later_id = (
            F.col("line_id").alias(name) for name in ("last", "first")
        )
        ids = union_all([earlier.select(earlier_id), later.select(later_id)])
        offset = F.greatest(F.max("last") + 1 - F.min("first"), F.lit(0))
        self._last_earlier, self._shift = ids.agg(F.max("last"), offset).first()
        shifted = later.select(F.col("line_id") + self._shift, "line_text")
        self.lines = earlier.select("line_id", "line_text").union(shifted)

    def traced(self, df: DataFrame, earlier_name: str, later_name: str) -> DataFrame:
        """Add ``source_table`` to rows derived from this log and restore the original line ids."""
        is_earlier = F.col("line_id") <= self._last_earlier
        source = (
            F.when(is_earlier, earlier_name).otherwise(later_name).alias("source_table")
        )
        line_id = F.col("line_id") - F.when(is_earlier, 0).otherwise(self._shift)
        return df.select(source, "*").withColumn("line_id", line_id)


def read_requests(lines: DataFrame) -> DataFrame:
    """Parse well-formed requests into ``method``, ``resource``, integer ``id`` and raw ``body``.

    The body is null unless it is a JSON object.
    """
    field_names = dict.fromkeys(
        field.name for resource in RESOURCES for field in resource.fields
    )
    schema = f"method string, resource string, id variant, body struct<{_build_variant_schema(field_names)}>"
    return _parse_json_objects(lines, schema).withColumn(
        "id", typed_value(F.col("id"), "bigint")
    )


def _build_variant_schema(field_names: Iterable[str]) -> str:
    return ", ".join(f"{name} variant" for name in field_names)


def _parse_json_objects(lines: DataFrame, schema: str) -> DataFrame:
    parsed = lines.withColumn(
        "object", parse_json(F.col("line_text"), f"struct<{schema}>")
    )
    valid_lines = evaluate_once(parsed, "object").filter(F.isnotnull("object"))
    return valid_lines.select("line_id", "line_text", "object.*")


def is_field_set(field: Field) -> Column:
    """Return whether a row from :func:`parse_typed_requests` sets the field, even to null."""
    return F.col(f"sets_{field.name}")


def parse_typed_requests(
    requests: DataFrame, resource: Resource, *methods: str
) -> DataFrame:
    """Filter requests by resource and method, and parse their bodies into typed columns.

    An insert sets every field, using defaults for omitted ones. A patch sets only the fields
    present in its body. ``fault`` holds errors that do not depend on table state. A well-formed
    patch that sets a text field without a valid string value is flagged as ``incomplete``.
    """
    is_insert = F.col("method") == "POST"
    is_patch = F.col("method") == "PUT"
    columns = {"id": F.when(~is_insert, F.col("id"))}
    missing_checks = []
    type_checks = [F.isnull("body")]
    pattern_checks = []
    for field in resource.fields:
        raw = F.col("body")[field.name]
        is_writable = (is_insert & field.insertable) | (is_patch & field.patchable)
        is_provided = is_writable & raw.isNotNull()
        value = F.col(field.name)
        columns[f"sets_{field.name}"] = is_insert | is_provided
        columns[field.name] = first_match(
            [
                (is_provided, typed_value(raw, field.data_type)),
                (is_insert, field.default),
            ]
        )
        has_type_mismatch = is_provided & has_value(raw) & value.isNull()
        missing_checks.append(
            is_field_set(field) & value.isNull()
            if field.required
            else has_type_mismatch
        )
        if field.pattern or field.data_type != "string":
            type_checks.append(has_type_mismatch)
        if field.pattern:
            pattern_checks.append(
                (~full_match(value, field.pattern), f"bad_{field.name}")
            )
    has_missing_value = reduce(or_, missing_checks).eqNullSafe(True)
    schema_checks = [
        (is_insert & has_missing_value, resource.malformed),
        (is_patch & reduce(or_, type_checks), INVALID),
    ]
    validation_columns = {
        "fault": first_match([*schema_checks, *pattern_checks]),
        "incomplete": is_patch & has_missing_value,
    }
    request_filter = (F.col("resource") == resource.name) & F.col("method").isin(
        *methods
    )
    return (
        requests.filter(request_filter)
        .withColumns(columns)
        .withColumns(validation_columns)
        .drop("body")
    )
