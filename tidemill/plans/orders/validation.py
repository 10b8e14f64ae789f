"""Schema and business rule validation for order lines.

Both stages are projections, so they work on batch and streaming input and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import failed_rule_names, first_match
from tidemill.functions.dates import EPOCH_SECONDS, detect_time_format, parse_time
from tidemill.functions.numbers import parse_decimal, parse_integer
from tidemill.operators.fields import csv_fields, with_fields
from tidemill.operators.frames import Routed, evaluate_once, route

# Order fields in CSV column order. The price is the line total.
ORDER_FIELDS = {
    "order_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "product": "string",
    "quantity": "int",
    "price": "double",
    "order_date": "string",
    "shipping_address": "string",
    "status": "string",
}

# Placeholders the feed uses for a missing customer name.
PLACEHOLDER_NAMES = ("N/A", "null", "None")

# Valid order statuses.
STATUSES = ("pending", "shipped", "delivered", "cancelled", "processing", "returned")

# Timestamp formats the feed uses for ``order_date``.
TIMESTAMP_FORMATS = {
    "iso": "yyyy-MM-dd'T'HH:mm:ss",
    "us": "MM/dd/yyyy hh:mm a",
    "eu": "dd-MM-yyyy HH:mm",
    "epoch": EPOCH_SECONDS,
    "words": "MMMM dd yyyy, HH:mm:ss",
    "date": "yyyy-MM-dd",
}


def filter_completed_files(lines: DataFrame) -> DataFrame:
    """Keep lines from completed order files. In-progress files have a different extension."""
    return lines.filter(F.col("file_name").endswith(".csv"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of completed order files, excluding headers."""
    return filter_completed_files(lines).filter(F.col("line_no") > 1)


def validate_schema(lines: DataFrame) -> DataFrame:
    """Add the typed order fields. Malformed lines get null fields and a rejection ``reason``."""
    split = lines.withColumn("fields", csv_fields(F.col("line_text")))
    numeric_columns = {
        "order_id": parse_integer(F.col("order_id"), "bigint"),
        "quantity": parse_integer(F.col("quantity")),
        "price": parse_decimal(F.col("price")),
    }
    typed = with_fields(split, F.col("fields"), ORDER_FIELDS).withColumns(
        numeric_columns
    )
    reason = first_match(
        [
            (F.col("field_count") != len(ORDER_FIELDS), "field_count"),
            (F.array_contains("fields", ""), "missing_field"),
            (
                F.isnull("order_id") | F.isnull("quantity") | F.isnull("price"),
                "bad_number",
            ),
        ]
    )
    validated = evaluate_once(typed.withColumn("reason", reason), "reason")
    order = F.when(F.isnull("reason"), F.struct(*ORDER_FIELDS))
    return validated.withColumn("order", order).select(
        *lines.columns, "reason", "order.*"
    )


def split_by_schema(lines: DataFrame) -> Routed:
    """Split lines into well-formed orders and schema rejects."""
    return route(validate_schema(lines), F.isnull("reason"))


def validate_business_rules(orders: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing every rule an order violates, and a ``passed`` flag."""
    validated = orders.withColumn(
        "failed_rules", failed_rule_names(_build_business_rules())
    )
    return validated.withColumn("passed", F.size("failed_rules") == 0)


def split_by_rules(orders: DataFrame) -> Routed:
    """Split well-formed orders into those that pass all business rules and those that fail any."""
    return route(validate_business_rules(orders), F.col("passed"))


def _build_business_rules() -> dict[str, Column]:
    email = F.col("email")
    has_domain = email.rlike(r"\A[^@]*+@[^.]*+\.")
    return {
        "customer_name": ~F.col("customer_name").isin(*PLACEHOLDER_NAMES),
        "email": has_domain & ~email.contains("@@") & ~email.contains(" "),
        "quantity": F.col("quantity") > 0,
        "price": F.col("price") > 0,
        "status": F.col("status").isin(*STATUSES),
    }


def validate(lines: DataFrame) -> DataFrame:
    """Run both validation stages, adding the failed ``stage`` and its rejection ``reasons``."""
    is_malformed = F.isnotnull("reason")
    stage = first_match([(is_malformed, "schema"), (~F.col("passed"), "rules")])
    reasons = F.when(is_malformed, F.array("reason")).otherwise(F.col("failed_rules"))
    validated = validate_business_rules(validate_schema(lines))
    return validated.select(
        *lines.columns, *ORDER_FIELDS, stage.alias("stage"), reasons.alias("reasons")
    )


def accepted_orders(lines: DataFrame) -> DataFrame:
    """Return the data lines that pass both validation stages, with their typed fields."""
    return split_by_rules(split_by_schema(data_lines(lines)).passed).passed


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add ``order_time`` and its detected format as ``layout`` ("unknown" if parsing fails)."""
    raw_date = F.col("order_date")
    parsed = orders.withColumn(
        "order_time", parse_time(raw_date, TIMESTAMP_FORMATS.values())
    )
    time_format = F.when(F.isnull("order_time"), "unknown").otherwise(
        detect_time_format(raw_date, TIMESTAMP_FORMATS)
    )
    return parsed.withColumn("layout", time_format)
