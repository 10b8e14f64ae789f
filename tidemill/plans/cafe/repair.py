"""Clean the point-of-sale export. Casting and imputation are one projection, with no shuffle."""

import json
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_date, season
from tidemill.functions.numbers import parse_decimal
from tidemill.operators.frames import evaluate_once
from tidemill.operators.profile import profile_aggregate
from tidemill.operators.repair import (
    impute_from_lookup,
    impute_product,
    impute_quotient,
    nullify_tokens,
    with_missing_columns,
)
from tidemill.sources.csv_files import CORRUPT_RECORD_COLUMN, split_malformed
from tidemill.sources.store import TableStore

# Unit price of each menu item.
MENU = {
    "Cookie": 1.0,
    "Tea": 1.5,
    "Coffee": 2.0,
    "Juice": 3.0,
    "Cake": 3.0,
    "Sandwich": 4.0,
    "Smoothie": 4.0,
    "Salad": 5.0,
}

# The export's null sentinels, and defaults for columns that cannot be imputed.
MISSING_TOKENS = ("", "ERROR", "UNKNOWN")
DEFAULTS = {"payment_method": "Unknown", "sale_location": "Unknown"}

ITEM = "item"
QUANTITY = "quantity"
PRICE = "price_per_unit"
TOTAL = "total_spent"
DATE = "transaction_date"
COLUMNS = ("transaction_id", ITEM, QUANTITY, PRICE, TOTAL, *DEFAULTS, DATE)
REPAIRABLE = (ITEM, QUANTITY, PRICE, TOTAL)
STAGES = ("raw", "typed", "repaired", "final")


class CleanedExport(NamedTuple):
    """The written sales table and the per-column null counts for each stage."""

    sales: DataFrame
    profile: list[dict]


def repair_stages(raw_sales: DataFrame, menu: Mapping[str, float] = MENU) -> DataFrame:
    """Return one struct per stage in :data:`STAGES` and ``missing_columns`` for each string row.

    ``original`` is the unmodified input row. ``final`` is null if required values are still missing
    after imputation. Spark computes only the stages that are used downstream.
    """
    record = F.struct(*COLUMNS)
    df = nullify_tokens(
        raw_sales.withColumn("original", record), [""], COLUMNS
    ).withColumn("raw", record)
    df = _cast_columns(df).withColumn("typed", record)
    df = _impute_missing_values(df, menu).withColumn("repaired", record)
    df = with_missing_columns(df, (*REPAIRABLE, DATE)).fillna(DEFAULTS)
    df = df.withColumn("final", F.when(F.size("missing_columns") == 0, record))
    return df.select("original", *STAGES, "missing_columns")


def build_conversions() -> dict[str, Column]:
    """Build expressions that parse the numeric and date columns. Invalid values become null."""
    numeric_exprs = {
        name: parse_decimal(F.col(name)) for name in (QUANTITY, PRICE, TOTAL)
    }
    return {**numeric_exprs, DATE: parse_date(F.col(DATE), ["yyyy-MM-dd"])}


def _cast_columns(df: DataFrame) -> DataFrame:
    casts = build_conversions()
    return evaluate_once(
        nullify_tokens(df, MISSING_TOKENS, COLUMNS).withColumns(casts), *casts
    )


def _impute_missing_values(df: DataFrame, menu: Mapping[str, float]) -> DataFrame:
    """Impute nulls, preferring menu prices to derived ones. Non-null values are never changed."""
    price_counts = Counter(menu.values())
    item_by_unique_price = {
        price: item for item, price in menu.items() if price_counts[price] == 1
    }
    df = impute_from_lookup(df, PRICE, ITEM, menu)
    df = impute_product(df, TOTAL, QUANTITY, PRICE)
    df = impute_quotient(df, QUANTITY, TOTAL, PRICE)
    df = impute_quotient(df, PRICE, TOTAL, QUANTITY)
    # Impute the item last, after all recoverable prices are filled. An item inferred from its price
    # adds no new information, so the numeric columns do not need a second pass.
    return impute_from_lookup(df, ITEM, PRICE, item_by_unique_price)


def cleaned_sales(stages: DataFrame) -> DataFrame:
    """Return the rows that are complete after imputation, with a ``season`` column."""
    valid_sales = stages.filter(F.size("missing_columns") == 0).select("final.*")
    return valid_sales.withColumn("season", season(F.col(DATE)))


def dropped_rows(stages: DataFrame) -> DataFrame:
    """Return the original values and ``missing_columns`` of rows incomplete after imputation."""
    return stages.filter(F.size("missing_columns") > 0).select(
        "original.*", "missing_columns"
    )


def season_sales(stages: DataFrame) -> DataFrame:
    """Aggregate sales by season and item, including a count of rows recovered by imputation."""
    was_imputed = F.greatest(*(F.isnull(f"typed.{name}") for name in REPAIRABLE))
    valid = stages.filter(F.size("missing_columns") == 0)
    return valid.groupBy(
        season(F.col(f"final.{DATE}")).alias("season"), f"final.{ITEM}"
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(was_imputed).alias("repaired_transactions"),
        F.sum(f"final.{QUANTITY}").alias("units"),
        F.sum(f"final.{TOTAL}").alias("revenue"),
    )


def clean_export(
    raw_sales: DataFrame, output_path: str, menu: Mapping[str, float] = MENU
) -> CleanedExport:
    """Clean an export and overwrite the ``sales`` table, stored as CSV with a header.

    Profile metrics are collected during the write. CSV lines with the wrong field count are
    quarantined in the ``misshapen_lines`` table in the same commit.
    """
    observation = Observation()
    with TableStore(
        raw_sales.sparkSession, output_path, formats={"sales": "csv"}
    ).change() as txn:
        if CORRUPT_RECORD_COLUMN in raw_sales.columns:
            raw_sales, malformed = split_malformed(raw_sales)
            txn.replace("misshapen_lines", malformed)
        stages = repair_stages(raw_sales, menu)
        profile = F.to_json(profile_aggregate(stages, STAGES)).alias("profile")
        sales = txn.replace(
            "sales", cleaned_sales(stages.observe(observation, profile))
        )
    return CleanedExport(sales, json.loads(observation.get["profile"]))
