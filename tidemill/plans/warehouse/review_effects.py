"""Regression of review scores on late delivery and shipping time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.warehouse.reports import select_completed_orders
from tidemill.plans.warehouse.star import Star


def review_score_regression(star: Star) -> DataFrame:
    """Fit an OLS regression of review score on an intercept, late delivery and shipping days.

    Late delivery is binary, so the fit is two parallel lines through the means of the late and
    on-time groups, with a pooled slope. The closed-form solution needs one pass over the data.
    Coefficients are null unless both groups exist and shipping days vary within at least one.
    """
    days_column = "shipping_days"
    score_column = "review_score"
    orders = select_completed_orders(
        star, "is_late_delivery", days_column, score_column
    ).dropna()
    group_stats = orders.groupBy("is_late_delivery").agg(
        F.count("*").alias("orders"),
        F.avg(days_column).alias("mean_days"),
        F.avg(score_column).alias("mean_score"),
        F.regr_sxx(score_column, days_column).alias("days_spread"),
        F.regr_sxy(score_column, days_column).alias("joint_spread"),
        (F.min(days_column) < F.max(days_column)).alias("days_vary"),
    )
    has_unique_solution = (F.count("*") == 2) & F.bool_or("days_vary")
    slope = F.when(
        has_unique_solution, F.try_divide(F.sum("joint_spread"), F.sum("days_spread"))
    )

    def compute_intercept(is_late: int) -> Column:
        in_group = F.col("is_late_delivery") == is_late
        mean_days = F.max(F.when(in_group, F.col("mean_days")))
        return F.max(F.when(in_group, F.col("mean_score"))) - slope * mean_days

    coefficients = group_stats.agg(
        F.zeroifnull(F.sum("orders")).alias("orders_used"),
        compute_intercept(0).alias("intercept"),
        (compute_intercept(1) - compute_intercept(0)).alias("is_late_delivery"),
        slope.alias(days_column),
    )
    terms = coefficients.unpivot("orders_used", None, "term", "coefficient")
    return terms.select("term", "coefficient", "orders_used")
