"""Slowly changing dimension (SCD) Type 2 tables, which keep every version of a key's attributes.

A version has a unique ``row_id`` that increases in load order, is valid from ``start_date``
(inclusive) to ``end_date`` (exclusive), and has ``is_current`` set to ``'1'`` until superseded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key, last_per_key
from tidemill.operators.frames import union_all
from tidemill.operators.joins import lookup
from tidemill.operators.ordering import number_within

CURRENT, EXPIRED = "1", "0"

# Tracks each version's source so a merge can recompute a key's dates for late-arriving updates.
ORIGIN = "origin"
_UPDATE = "update"
_OPEN_SEED = "open_seed"
_CLOSED_SEED = "closed_seed"


def seed_history(versions: DataFrame) -> DataFrame:
    """Initialize a history table from existing versions, which are accepted as is."""
    origin = F.when(F.col("is_current") == CURRENT, _OPEN_SEED).otherwise(_CLOSED_SEED)
    return versions.withColumn(ORIGIN, origin)


def apply_updates(
    history: DataFrame,
    updates: DataFrame,
    key: str,
    attributes: Sequence[str],
    skip_unchanged: bool = False,
) -> DataFrame:
    """Merge updates, each with a key, a ``row_id`` and an effective ``start_date``.

    An update expires its key's current versions and becomes current itself. Updates with the same
    key and date are deduplicated, keeping the highest ``row_id``. The result is the same as merging
    one date at a time in order, regardless of batching or arrival order.

    With ``skip_unchanged``, an update identical to its key's only current version is discarded, so
    updates must then arrive in date order.
    """
    columns = ["row_id", key, *attributes, "start_date"]
    seeds = history.filter(F.col(ORIGIN) != _UPDATE)
    prior_updates = history.filter(F.col(ORIGIN) == _UPDATE).select(*columns, ORIGIN)
    # Deduplicate by key and date to keep the window partitions below small for hot keys.
    versions = last_per_key(
        union_all([prior_updates, updates.select(*columns)]),
        [key, "start_date"],
        "row_id",
    )
    if skip_unchanged:
        # An update that replaces a stored version with the same date is kept even if unchanged.
        stored_dates = prior_updates.select(key, "start_date", ORIGIN)
        versions = versions.drop(ORIGIN).join(stored_dates, [key, "start_date"], "left")
        versions = _drop_unchanged_versions(versions, seeds, key, attributes)

    next_start = F.lead("start_date").over(
        Window.partitionBy(key).orderBy("start_date")
    )
    updated = versions.withColumn("end_date", next_start).withColumns(
        {
            "is_current": F.when(F.isnull("end_date"), CURRENT).otherwise(EXPIRED),
            ORIGIN: F.lit(_UPDATE),
        }
    )
    return (
        _expire_seed_versions(seeds, versions, key)
        .unionByName(updated)
        .select(*history.columns)
    )


def _expire_seed_versions(seeds: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    first_updates = versions.groupBy(key).agg(F.min("start_date").alias("first_update"))
    should_expire = (F.col(ORIGIN) == _OPEN_SEED) & F.isnotnull("first_update")
    expiry_columns = {
        "end_date": F.when(should_expire, F.col("first_update")).otherwise(
            F.col("end_date")
        ),
        "is_current": F.when(should_expire, EXPIRED).otherwise(F.col("is_current")),
    }
    return (
        lookup(seeds, first_updates, key)
        .withColumns(expiry_columns)
        .drop("first_update")
    )


def _drop_unchanged_versions(
    versions: DataFrame, seeds: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Drop new updates whose attributes match the preceding version.

    An update's attributes are current even if it is skipped, so looking back one row is enough.
    """
    values = F.struct(*attributes)
    open_seeds = seeds.filter(F.col(ORIGIN) == _OPEN_SEED).groupBy(key)
    seed_values = open_seeds.agg(
        F.when(F.count("*") == 1, F.any_value(values)).alias("seeded")
    )
    prev_values = F.lag(values).over(Window.partitionBy(key).orderBy("start_date"))
    is_unchanged = F.isnull(ORIGIN) & values.eqNullSafe(
        F.coalesce(prev_values, "seeded")
    )
    flagged = versions.join(seed_values, key, "left").withColumn(
        "unchanged", is_unchanged
    )
    return flagged.filter("NOT unchanged").select(*versions.columns)


def with_version_numbers(history: DataFrame, key: str) -> DataFrame:
    """Add ``version_no``, numbering each key's versions by start date. Null keys are dropped."""
    versions = history.dropna(subset=key)
    numbered = number_within(versions, [key], ["start_date", "row_id"], "version_no")
    return numbered.withColumn("version_no", F.col("version_no").cast("int"))


def as_of(history: DataFrame, key: str, as_of_date: date) -> DataFrame:
    """Return the latest version valid on ``as_of_date`` for each non-null key."""
    has_started = F.col("start_date") <= as_of_date
    not_expired = F.isnull("end_date") | (F.col("end_date") > as_of_date)
    valid_versions = history.filter(F.isnotnull(key) & has_started & not_expired)
    return last_per_key(valid_versions, [key], F.struct("start_date", "row_id"))


def status_counts(history: DataFrame) -> DataFrame:
    """Count versions by ``is_current`` flag, including invalid and null values."""
    return count_by_key(history, ["is_current"], "row_count")


def duplicate_current(history: DataFrame, key: str) -> DataFrame:
    """Return keys with more than one current version. A valid history table has none."""
    current_versions = history.filter(F.col("is_current") == CURRENT)
    return count_by_key(current_versions, [key], "current_rows").filter(
        "current_rows > 1"
    )
