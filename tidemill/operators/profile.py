"""Profile column data types and null counts for several stages of a job in one pass.

A stage is a struct column that holds a snapshot of the row at that point, or null if the row had
already been dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_SCHEMA = (
    "stage string, column_name string, data_type string, "
    "row_count bigint, null_count bigint, non_null_count bigint"
)


def profile_aggregate(df: DataFrame, stages: Sequence[str]) -> Column:
    """Build an aggregate that returns the full profile as an array, for ``agg`` or ``observe``."""
    entries = []
    for stage in stages:
        stage_name = F.lit(stage)
        row_count = F.count(stage)
        for field in df.schema[stage].dataType:
            non_null_count = F.count(F.col(stage)[field.name])
            labels = stage_name, F.lit(field.name), F.lit(field.dataType.simpleString())
            entries.append(
                F.struct(*labels, row_count, row_count - non_null_count, non_null_count)
            )
    return F.array(*entries).cast(f"array<struct<{PROFILE_SCHEMA}>>")


def profile_stages(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return one row per stage and column, with its data type and row, null and non-null counts."""
    return df.agg(profile_aggregate(df, stages).alias("profile")).select(
        F.inline("profile")
    )
