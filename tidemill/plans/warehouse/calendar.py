"""The date dimension and the source dates it must cover."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import date_key, date_from_key, parse_date_prefix
from tidemill.operators.frames import union_all

# All source date columns, keyed by table and date role.
DATE_ROLES = {
    "shop_orders": {
        "purchased": "order_purchase_timestamp",
        "approved": "order_approved_at",
        "handed_to_carrier": "order_delivered_carrier_date",
        "delivered": "order_delivered_customer_date",
        "estimated": "order_estimated_delivery_date",
    },
    "order_reviews": {
        "reviews_created": "review_creation_date",
        "reviews_answered": "review_answer_timestamp",
    },
    "order_items": {"items_due": "shipping_limit_date"},
}

# Attribute name -> (function that derives it from a date, default for the unknown date).
_ATTRIBUTES = {
    "full_date": (lambda day: day.cast("string"), "N/A"),
    "day_of_week": (lambda day: F.weekday(day) + 1, 0),
    "day_name": (lambda day: F.date_format(day, "EEEE"), "N/A"),
    "day_of_month": (F.dayofmonth, 0),
    "week_of_year": (F.weekofyear, 0),
    "month": (F.month, 0),
    "month_name": (lambda day: F.date_format(day, "MMMM"), "N/A"),
    "quarter": (F.quarter, 0),
    "year": (F.year, 0),
    "is_weekend": (lambda day: (F.weekday(day) >= 5).cast("int"), 0),
}


def get_calendar_attribute(day: Column, name: str) -> Column:
    """Derive a date dimension attribute, falling back to its default if the date is null."""
    derive, default = _ATTRIBUTES[name]
    return F.coalesce(derive(day), F.lit(default)).alias(name)


def extract_source_dates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all valid source dates into (``role``, ``day``) rows, scanning each table once."""
    date_dfs = []
    for table, roles in DATE_ROLES.items():
        date_structs = (
            F.struct(
                F.lit(role).alias("role"), parse_date_prefix(source_col).alias("day")
            )
            for role, source_col in roles.items()
        )
        date_dfs.append(sources[table].select(F.inline(F.array(*date_structs))))
    return union_all(date_dfs).filter(F.col("day").isNotNull())


def dim_date(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the date dimension with one row per day, plus a row for the unknown date.

    The range covers every month the sources span, through the first day of the following month.
    """
    start_date = F.trunc(F.min("day"), "month")
    end_date = F.add_months(F.trunc(F.max("day"), "month"), 1)
    return _build_calendar(extract_source_dates(sources), start_date, end_date)


def merge_calendars(calendars: DataFrame) -> DataFrame:
    """Build one contiguous calendar from the earliest to the latest date in ``calendars``."""
    day = date_from_key(F.col("date_sk"))
    return _build_calendar(calendars, F.min(day), F.max(day))


def _build_calendar(df: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    date_range = df.agg(F.sequence(start_date, end_date).alias("days"))
    # Null represents the unknown date. explode_outer still emits that row for an empty range.
    days = date_range.select(
        F.explode_outer(F.array_prepend("days", F.lit(None))).alias("day")
    )
    day = F.col("day")
    attributes = (get_calendar_attribute(day, name) for name in _ATTRIBUTES)
    return days.select(date_key(day).alias("date_sk"), *attributes)


def count_daily_activity(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per date role for every date that appears in the sources."""
    counts = (
        F.count_if(F.col("role") == role).alias(role)
        for roles in DATE_ROLES.values()
        for role in roles
    )
    return (
        extract_source_dates(sources)
        .groupBy(F.col("day").alias("activity_date"))
        .agg(*counts)
    )
