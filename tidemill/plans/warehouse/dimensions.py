"""The customer, product, seller, payment type and order status dimensions.

Surrogate keys are assigned in natural key order, so they are deterministic for a given input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import literal_table
from tidemill.operators.joins import lookup
from tidemill.operators.ordering import number_rows
from tidemill.plans.warehouse import members

# Integer product attributes mapped to their source columns. The misspellings match the source.
_PRODUCT_COUNTS = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
    "product_photos_qty": "product_photos_qty",
}
_PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per account. A person's accounts are not merged."""
    return number_rows(customers, ["customer_id"], "customer_sk")


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension with one row per seller."""
    return number_rows(sellers, ["seller_id"], "seller_sk")


def dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with one row per product from :func:`enrich_products`."""
    return number_rows(
        enrich_products(products, translations), ["product_id"], "product_sk"
    )


def enrich_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category name and replace zero counts, which mean unknown, with null."""
    count_cols = (
        F.nullifzero(source).try_cast("int").alias(name)
        for name, source in _PRODUCT_COUNTS.items()
    )
    return lookup(products, translations, "product_category_name").select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        *count_cols,
        *_PRODUCT_SIZES,
    )


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the five payment types."""
    records = (
        {
            "payment_type_sk": key,
            "payment_type": name,
            "payment_type_description": members.PAYMENT_TYPES[name],
        }
        for name, key in members.PAYMENT_TYPE_KEYS.items()
    )
    schema = (
        "payment_type_sk bigint, payment_type string, payment_type_description string"
    )
    return literal_table(spark, records, schema)


def dim_order_status(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the eight order statuses, with completed and canceled flags."""
    records = (
        {
            "order_status_sk": key,
            "order_status": name,
            "status_description": members.ORDER_STATUSES[name],
            "is_completed": int(key == members.COMPLETED_KEY),
            "is_canceled": int(key == members.CANCELED_KEY),
        }
        for name, key in members.STATUS_KEYS.items()
    )
    schema = (
        "order_status_sk bigint, order_status string, status_description string, "
        "is_completed int, is_canceled int"
    )
    return literal_table(spark, records, schema)
