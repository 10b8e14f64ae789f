"""Schemas and readers for the operational source tables.

Explicit schemas avoid a schema inference job and make reads fail loudly when a source changes.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp string, order_approved_at string,
        order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string""",
    "order_items": """
        order_id string, order_item_id int, product_id string, seller_id string,
        shipping_limit_date string, price decimal(18,2), freight_value decimal(18,2)""",
    "order_payments": """
        order_id string, payment_sequential int, payment_type string,
        payment_installments int, payment_value decimal(18,2)""",
    "order_reviews": """
        review_seq bigint, order_id string, review_score int,
        review_creation_date string, review_answer_timestamp string""",
    "shop_customers": """
        customer_id string, customer_unique_id string, customer_city string,
        customer_state string, customer_zip_code_prefix int""",
    "sellers": """
        seller_id string, seller_city string, seller_state string, seller_zip_code_prefix int""",
    "products": """
        product_id string, product_category_name string, product_name_lenght double,
        product_description_lenght double, product_photos_qty double, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
    "category_translations": "product_category_name string, product_category_name_english string",
    "sales_orders": """
        id bigint, customer_name string, city string, product string, quantity int,
        price decimal(10,2), order_status string, created_at timestamp_ntz""",
    "cafe_sales": """
        transaction_id string, item string, quantity string, price_per_unit string,
        total_spent string, payment_method string, sale_location string,
        transaction_date string""",
    "customer_extracts": """
        row_id bigint, file_kind string, load_date date, customer_id string,
        customer_name string, email string, phone_number string, address string,
        join_date string, start_date string, end_date string, is_current string""",
    "landing_lines": """
        line_id bigint, folder string, file_name string, arrived_at timestamp_ntz,
        line_no bigint, line_text string""",
    "tracker_requests": "line_id bigint, line_text string",
    "documents": "doc_id bigint, text string, source string",
    "pages": "page_id bigint, url string, html string",
}

# Default input size limit per micro-batch.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a source table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


class Tables(Mapping[str, DataFrame]):
    """The source tables in a folder, keyed by name and loaded lazily on access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
