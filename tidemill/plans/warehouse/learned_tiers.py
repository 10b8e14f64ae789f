"""Customer value tiers from k-means clustering on log spend.

Optimal 1-D clusters are intervals. Spark aggregates all customers into a histogram of a few
thousand bins, and dynamic programming finds the optimal breaks between bins. Unlike Lloyd's
algorithm, this usually takes a single pass and cannot converge to a poor local optimum.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.plans.warehouse.reports import spend_per_person
from tidemill.plans.warehouse.star import Star
from tidemill.workspace import materialize

# Log money amounts span a range below 42, so this width yields fewer than _MAX_BINS bins.
_INITIAL_BIN_WIDTH = 1 / 64
_MAX_BINS = 4096
# If within-bin error is at most this fraction of the error, the breaks are within 7% of optimal.
_BINNING_TOLERANCE = 0.001


def cluster_customers(star: Star, num_tiers: int = 3) -> DataFrame:
    """Assign a 1-based ``tier`` and ``tier_center`` to each known customer with positive spend."""
    customer_spend = spend_per_person(star).filter(
        "customer_unique_id IS NOT NULL AND total_spent > 0"
    )
    return with_log_tiers(materialize(customer_spend), "total_spent", num_tiers)


def with_log_tiers(df: DataFrame, amount_col: str, num_tiers: int) -> DataFrame:
    """Cluster positive money amounts on a log scale. Too few distinct values yield fewer tiers."""
    cases = [
        (F.col(amount_col) <= upper_bound, F.struct(F.lit(tier), F.lit(centroid)))
        for tier, (upper_bound, centroid) in enumerate(
            _fit_tiers(df, amount_col, num_tiers), start=1
        )
    ]
    tier_struct = first_match(cases).cast("struct<tier int, tier_center double>")
    return df.withColumn("_tier", tier_struct).select(*df.columns, "_tier.*")


def _fit_tiers(df: DataFrame, amount_col: str, num_tiers: int) -> list[tuple]:
    """Return each tier's maximum amount and mean log amount, refining bins that are too coarse."""
    bin_width = _INITIAL_BIN_WIDTH
    while bins := _collect_histogram(df, amount_col, bin_width):
        counts = np.array([row.size for row in bins], dtype=float)
        means = np.array([row.mean for row in bins])
        breaks, between_bin_sse = _find_optimal_breaks(
            counts, means, min(num_tiers, len(bins))
        )
        within_bin_sse = sum(
            row.size * row.variance for row in bins if row.lowest < row.highest
        )
        refinement_factor = _MAX_BINS // len(bins)
        if (
            within_bin_sse <= _BINNING_TOLERANCE * between_bin_sse
            or refinement_factor < 2
        ):
            tier_spans = map(slice, [0, *breaks], breaks)
            return [
                (
                    bins[span][-1].highest,
                    float(np.average(means[span], weights=counts[span])),
                )
                for span in tier_spans
            ]
        bin_width /= refinement_factor
    return []


def _collect_histogram(df: DataFrame, amount_col: str, bin_width: float) -> list[Row]:
    log_amount = F.log(amount_col)
    bins = df.groupBy(F.floor(log_amount / bin_width)).agg(
        F.count("*").alias("size"),
        F.avg(log_amount).alias("mean"),
        F.var_pop(log_amount).alias("variance"),
        F.min(amount_col).alias("lowest"),
        F.max(amount_col).alias("highest"),
    )
    return sorted(bins.collect())


def _find_optimal_breaks(
    counts: np.ndarray, means: np.ndarray, num_clusters: int
) -> tuple[list[int], float]:
    """Return the exclusive cluster end indices that minimize squared error (SSE), and that SSE."""
    centered = means - np.average(means, weights=counts)
    cum_count, cum_sum, cum_sum_sq = (
        np.r_[0, np.cumsum(counts * centered**power)] for power in range(3)
    )
    min_sse = np.full((num_clusters + 1, len(counts) + 1), np.inf)
    min_sse[0, 0] = 0
    best_starts = np.zeros(min_sse.shape, dtype=int)
    for end in range(1, len(counts) + 1):
        mean_correction = (cum_sum[end] - cum_sum[:end]) ** 2 / (
            cum_count[end] - cum_count[:end]
        )
        sse = min_sse[:-1, :end] + cum_sum_sq[end] - cum_sum_sq[:end] - mean_correction
        best_starts[1:, end], min_sse[1:, end] = sse.argmin(axis=1), sse.min(axis=1)
    breaks = [len(counts)]
    for cluster in range(num_clusters, 1, -1):
        breaks.insert(0, int(best_starts[cluster, breaks[0]]))
    return breaks, max(float(min_sse[-1, -1]), 0.0)
