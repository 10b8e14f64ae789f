"""Parse CSV, JSON and pipe-delimited sales files into one table of raw string records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match, map_value
from tidemill.functions.json_values import parse_text_records
from tidemill.operators.fields import csv_fields, split_unquoted_fields
from tidemill.operators.frames import evaluate_once
from tidemill.operators.repair import nullify_tokens

FILE_FORMATS = ("csv", "json", "txt")

# Maps each field's JSON key to its output column, in the order the fields appear in the files.
FILE_FIELDS = {
    "name": "customer_name",
    "age": "age",
    "city": "city",
    "product": "product",
    "price": "price",
    "quantity": "quantity",
    "timestamp": "event_time",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``file_format`` and the parsed ``records`` array, which is null for malformed lines.

    The file extension determines the format: ``.csv`` has a header and one record per line,
    ``.txt`` has one pipe-delimited record per line, and ``.json`` has an array of records per
    line. Headers and files with other extensions are skipped. All formats share one scan.
    """
    extension_rules = (
        (F.col("file_name").endswith(f".{ext}"), ext) for ext in FILE_FORMATS
    )
    file_format = F.col("file_format")
    line = F.col("line_text")
    is_header = (file_format == "csv") & (F.col("line_no") == 1)
    fields = map_value(
        file_format, {"csv": csv_fields(line), "txt": split_unquoted_fields(line, "|")}
    )
    json_elements = F.when(file_format == "json", parse_text_records(line, FILE_FIELDS))
    parsed = (
        lines.withColumn("file_format", first_match(extension_rules))
        .filter(file_format.isNotNull() & ~is_header)
        .withColumn("fields", fields)
        .withColumn("elements", json_elements)
        .withColumn(
            "records",
            F.coalesce(
                _to_single_record_array("fields"), _null_unless_all_objects("elements")
            ),
        )
    )
    return evaluate_once(parsed.drop("fields", "elements"), "records")


def _to_single_record_array(fields_col: str) -> Column:
    record = F.struct(
        *(F.get(fields_col, index).alias(key) for index, key in enumerate(FILE_FIELDS))
    )
    return F.when(F.size(fields_col) == len(FILE_FIELDS), F.array(record))


def _null_unless_all_objects(elements_col: str) -> Column:
    return F.when(F.forall(elements_col, F.isnotnull), F.col(elements_col))


def file_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed lines into one row per raw record, converting empty strings to null."""
    exploded = parsed.select("*", F.posexplode("records").alias("position", "record"))
    records = exploded.select(
        "line_id",
        (F.col("position") + 1).alias("element_no"),
        "file_name",
        "file_format",
        *(F.col("record")[key].alias(name) for key, name in FILE_FIELDS.items()),
    )
    return nullify_tokens(records, [""], FILE_FIELDS.values())


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse because they are truncated or otherwise malformed."""
    return parsed.filter(F.isnull("records")).drop("records")
