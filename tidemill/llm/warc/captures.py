"""Joins the records of each HTTP transaction, across files, into one nested row."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.components import connected_components
from tidemill.operators.joins import lookup
from tidemill.workspace import materialize, stash, working_folder

RECORDS_PER_ROW = 1000

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = {"request": "requests", "metadata": "metadata"}


def assemble_captures(
    records: DataFrame, records_per_row: float = RECORDS_PER_ROW
) -> DataFrame:
    """Return ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata`` per capture.

    A capture is a response, revisit or resource record. Requests and metadata are matched to it by
    following ``concurrent_to`` transitively in both directions, since crawlers link differently. A
    record matching several captures is assigned to a directly linked one if possible, otherwise to
    the lowest id. An unmatched record gets its own row with a null ``response``.

    All columns of ``records`` are preserved in the three nested columns. Records with an error or
    of another type are dropped, and the rest are deduplicated by id. A capture with more than
    ``records_per_row`` records overflows into extra rows, with ``part`` above 0 and no response.
    Pass ``math.inf`` to keep it in one row, and therefore one task. Empty input gives no rows.
    """
    type_col = F.col("record_type")
    valid = records.filter(
        F.isnull("error") & type_col.isin(*_CAPTURE_TYPES, *_COMPANION_TYPES)
    )
    nested = valid.select(
        "record_id", type_col, "concurrent_to", F.struct("*").alias("record")
    )
    with working_folder(records.sparkSession) as folder:
        nested = stash(
            nested.filter("record_id IS NOT NULL").dropDuplicates(["record_id"]), folder
        )
        return materialize(_assemble_captures(nested, records_per_row, folder))


def with_originals(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the capture a revisit refers to, or null."""
    captures = captures.withColumn("original_id", F.col("response.refers_to"))
    originals = captures.filter("response.record_type != 'revisit'").select(
        F.col("capture_id").alias("original_id"), F.struct(*columns).alias("original")
    )
    return lookup(captures.drop("original"), originals, "original_id").drop(
        "original_id"
    )


def field(head: Column, name: str) -> Column:
    """Extract the first value of an HTTP header or metadata field from ``head``, or null."""
    values = F.regexp_extract_all(
        head, F.lit(rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)")
    )
    return F.get(values, 0)


def _assemble_captures(
    nested: DataFrame, records_per_row: float, folder: str
) -> DataFrame:
    type_col = F.col("record_type")
    is_capture = type_col.isin(*_CAPTURE_TYPES)
    owners = _resolve_owners(
        nested, nested.filter(is_capture).select("record_id"), folder
    )
    n_parts = F.ceil(F.count("*") / records_per_row).cast("int").alias("parts")
    oversized = owners.groupBy("owner").agg(n_parts).filter("parts > 1")
    part = F.pmod(F.hash("record_id"), "parts").alias("part")
    assignments = lookup(owners, oversized, "owner").select("record_id", "owner", part)
    joined = nested.join(assignments, "record_id", "left")

    def collect_records(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.col("record")))

    def compare_by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).otherwise(1)

    return joined.groupBy(
        F.coalesce("owner", "record_id").alias("capture_id"),
        F.zeroifnull("part").alias("part"),
    ).agg(
        F.get(collect_records(is_capture), 0).alias("response"),
        *(
            F.array_sort(collect_records(type_col == record_type), compare_by_id).alias(
                name
            )
            for record_type, name in _COMPANION_TYPES.items()
        ),
    )


def _resolve_owners(
    records: DataFrame, capture_ids: DataFrame, folder: str
) -> DataFrame:
    """Map each non-capture ``record_id`` to its ``owner`` capture, if one is reachable."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    edges = lookup(edges, capture_ids, "record_id", "left_anti")
    captures = capture_ids.select("record_id", "record_id").toDF("other", "owner")
    edges = stash(lookup(edges, captures, "other"), folder)
    direct_owners = stash(
        edges.groupBy("record_id").agg(F.min("owner").alias("owner")), folder
    )
    if (pending := direct_owners.filter(F.isnull("owner")).drop("owner")).isEmpty():
        return direct_owners

    # Each connected component of unresolved records inherits its neighbours' lowest owner id.
    pending_edges = lookup(edges.drop("owner"), pending, "record_id", "left_semi")
    groups = connected_components(
        lookup(pending_edges, pending.toDF("other"), "other", "left_semi")
    )
    grouped = lookup(pending_edges, groups.toDF("record_id", "group"), "record_id")
    grouped = grouped.withColumn("group", F.coalesce("group", "record_id"))
    candidates = lookup(grouped, direct_owners.toDF("other", "owner"), "other", "inner")
    group_owners = candidates.groupBy("group").agg(F.min("owner").alias("owner"))
    members = lookup(
        grouped.select("record_id", "group").distinct(), group_owners, "group"
    )
    return stash(direct_owners.unionByName(members.drop("group")).dropna(), folder)
