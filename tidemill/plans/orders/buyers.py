"""Find the most frequent buyers (heavy hitters) in the order feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m counters over n rows has a count error of at most this * n / m.
_SKETCH_ERROR = 3.5


def frequent_buyers(
    orders: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return the emails that appear on at least ``share`` of all orders, with approximate counts.

    Counts are accurate to within ``error`` times the total order count. There are no false
    negatives, and false positives are at most ``2 * error`` below ``share``. Each task keeps one
    fixed-size sketch, so the long tail of emails that occur only once is never shuffled.
    """
    threshold = share - error
    top_k = math.ceil(1 / (threshold - error))
    num_counters = math.ceil(_SKETCH_ERROR / error)
    aggregated = orders.agg(
        F.call_function(
            "approx_top_k", "email", F.lit(top_k), F.lit(num_counters)
        ).alias("buyers"),
        F.count("*").alias("total_order_lines"),
    )
    buyers = aggregated.select(
        F.inline("buyers").alias("email", "approx_order_lines"), "total_order_lines"
    )
    return buyers.filter(
        F.col("approx_order_lines") >= threshold * F.col("total_order_lines")
    )
