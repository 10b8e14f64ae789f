"""Filter out redelivered lines that a job has already processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.workspace import materialize


def filter_unprocessed_lines(
    lines_df: DataFrame,
    load_processed: Callable[[], DataFrame],
    marks: dict,
    mark_key: str,
    monotonic_ids: bool,
) -> DataFrame:
    """Return the lines with unprocessed ids, and update the high-water mark ``marks[mark_key]``.

    With ``monotonic_ids``, as produced by file ingestion, the high-water mark is the only filter.
    It is pushed down to the scan, so earlier lines are not read. Otherwise, if any id is at or
    below the mark, the lines are anti-joined with ``load_processed()``, limited to their id range.
    """
    if monotonic_ids and mark_key in marks:
        lines_df = lines_df.filter(F.col("line_id") > marks[mark_key])
    min_id, max_id = lines_df.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is None:
        return lines_df
    high_water_mark = marks.get(mark_key, min_id - 1)
    marks[mark_key] = max(high_water_mark, max_id)
    if min_id > high_water_mark:
        return lines_df
    processed_df = (
        load_processed()
        .select("line_id")
        .filter(F.col("line_id").between(min_id, max_id))
    )
    return materialize(lines_df.join(processed_df, "line_id", "left_anti"))
