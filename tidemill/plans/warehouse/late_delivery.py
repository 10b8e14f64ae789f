"""Predict at purchase time whether an order will be delivered late."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_date_prefix
from tidemill.operators.frames import evaluate_once
from tidemill.operators.joins import lookup
from tidemill.workspace import materialize

_FEATURES = (
    "state_risk",
    "month_risk",
    "seller_risk",
    "promised_days",
    "same_state",
    "log_weight",
)

# Target encoding smoothing: a state, month or seller with this many orders gets half weight.
_SMOOTHING_WEIGHT = 30
# Probabilities that round to the same value at this precision are ties when computing AUC.
_HISTOGRAM_DECIMALS = 4


class PredictionMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities. Undefined metrics are None."""

    orders: int
    late_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def score_later_orders(sources: Mapping[str, DataFrame], cutoff: date) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict ``late_probability`` for the rest.

    Uses only delivered orders with valid purchase, delivery and estimated dates. If the training
    orders are all late or all on time, no model is fitted and the base rate is predicted.
    """
    customers = sources["shop_customers"].select("customer_id", "customer_state")
    orders = _label_deliveries(sources["shop_orders"], cutoff)
    orders = materialize(lookup(orders, customers, "customer_id"))
    base_rate = orders.agg(F.avg("label")).first()[0] or 0.0
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        orders = materialize(_with_features(orders, sources, base_rate))
        probability = _fit_logistic_regression(orders.dropna(subset="label"))
    holdout_df = orders.filter(F.isnull("label"))
    return holdout_df.select(
        "order_id", "is_late_delivery", probability.alias("late_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> PredictionMetrics:
    """Compute evaluation metrics in one pass from a probability histogram of up to 10,001 bins."""
    histogram = predictions.groupBy(
        F.round("late_probability", _HISTOGRAM_DECIMALS)
    ).agg(F.count("*"), F.sum("is_late_delivery"), F.sum("late_probability"))
    num_orders = num_late = prob_sum = concordant_pairs = 0
    for _, bin_orders, bin_late, bin_prob_sum in sorted(histogram.collect()):
        concordant_pairs += bin_late * (
            num_orders - num_late + (bin_orders - bin_late) / 2
        )
        num_orders = num_orders + bin_orders
        num_late = num_late + bin_late
        prob_sum = prob_sum + bin_prob_sum
    if not num_orders:
        return PredictionMetrics(0, None, None, None)
    total_pairs = num_late * (num_orders - num_late)
    auc = concordant_pairs / total_pairs if total_pairs else None
    return PredictionMetrics(
        num_orders, num_late / num_orders, prob_sum / num_orders, auc
    )


def _label_deliveries(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return delivered orders, setting ``label`` only on training rows to avoid target leakage."""
    date_cols = {
        "purchased": "order_purchase_timestamp",
        "delivered": "order_delivered_customer_date",
        "estimated": "order_estimated_delivery_date",
    }
    delivered_orders = orders.filter(F.col("order_status") == "delivered").withColumns(
        {name: parse_date_prefix(source_col) for name, source_col in date_cols.items()}
    )
    is_late = (F.col("delivered") > F.col("estimated")).cast("int")
    # Clip outliers so that one mistyped year cannot dominate the fit.
    promised_days = F.least(
        F.greatest(F.datediff("estimated", "purchased"), F.lit(0)), F.lit(90)
    )
    valid_orders = evaluate_once(delivered_orders, *date_cols).dropna(
        subset=list(date_cols)
    )
    return valid_orders.select(
        "order_id",
        "customer_id",
        is_late.alias("is_late_delivery"),
        F.when(F.col("purchased") < cutoff, is_late).alias("label"),
        F.month("purchased").alias("purchase_month"),
        promised_days.alias("promised_days"),
    )


def _with_features(
    orders: DataFrame, sources: Mapping[str, DataFrame], base_rate: float
) -> DataFrame:
    weight = F.col("product_weight_g")
    weights = sources["products"].select("product_id", weight)
    max_weight = F.max(F.when((weight > 0) & (weight < float("inf")), weight))
    shipments = lookup(sources["order_items"], weights, "product_id").groupBy(
        "order_id", "seller_id"
    )
    shipments = shipments.agg(F.log1p(max_weight).alias("log_weight"))
    shipments = materialize(lookup(shipments, orders, "order_id", "inner"))

    shipments = _with_target_encoding(shipments, "seller_id", "seller_risk", base_rate)
    same_state = (F.col("seller_state") == F.col("customer_state")).cast("int")
    shipments = lookup(shipments, sources["sellers"], "seller_id")
    shipment_features = shipments.groupBy("order_id").agg(
        F.avg(same_state).alias("same_state"),
        F.max("log_weight").alias("log_weight"),
        F.avg("seller_risk").alias("seller_risk"),
    )
    orders = _with_target_encoding(orders, "customer_state", "state_risk", base_rate)
    orders = _with_target_encoding(orders, "purchase_month", "month_risk", base_rate)
    return orders.join(shipment_features, "order_id", "left").fillna(
        0, subset=list(_FEATURES)
    )


def _with_target_encoding(
    df: DataFrame, key: str, output_col: str, base_rate: float
) -> DataFrame:
    """Add a smoothed leave-one-out target encoding: the key's late rate minus ``base_rate``.

    Excluding each training order from its own encoding prevents target leakage.
    """
    residual = F.col("label") - base_rate
    key_stats = df.groupBy(key).agg(
        F.sum(residual).alias("excess"), F.count(residual).alias("orders")
    )
    other_count = F.col("orders") - residual.isNotNull().cast("int")
    encoding = (F.col("excess") - F.zeroifnull(residual)) / (
        other_count + _SMOOTHING_WEIGHT
    )
    return lookup(df, key_stats, key).select(*df.columns, encoding.alias(output_col))


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        assembler.transform(train_df)
    )
    terms = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
