"""Tests for approximate aggregates and models against exact, brute-force results."""

import bisect
import itertools
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, run_sql, collect_tuples
from tidemill.plans.statements import load_sql_statement
from tidemill.plans.warehouse import queries
from tidemill.plans.warehouse.late_delivery import (
    evaluate_predictions,
    score_later_orders,
)
from tidemill.plans.warehouse.learned_tiers import with_log_tiers
from tidemill.plans.warehouse.review_effects import review_score_regression
from tidemill.plans.warehouse.star import StoredStar
from tidemill.sources.tables import Tables

LIVE_ORDERS_SQL = f"({load_sql_statement('warehouse', 'live_orders')})"
CUSTOMERS_SQL = f"({load_sql_statement('warehouse', 'dim_customer')})"


def test_approx_monthly_buyers_are_close_to_exact_counts(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT purchase_date_sk // 10000, purchase_date_sk // 100 % 100, customer_state,
                count(*), count(DISTINCT customer_unique_id)
            FROM {LIVE_ORDERS_SQL} JOIN {CUSTOMERS_SQL} USING (customer_sk)
            WHERE purchase_date_sk > 0 GROUP BY ALL""",
    )
    exact_counts = {row[:4]: row[4] for row in collect_tuples(exact)}
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(queries.approx_monthly_buyers(spark, tables))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_percentiles_are_within_rank_tolerance(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT customer_state, list(paid ORDER BY paid)
            FROM {LIVE_ORDERS_SQL} JOIN {CUSTOMERS_SQL} USING (customer_sk)
            WHERE paid IS NOT NULL GROUP BY ALL""",
    )
    revenues = dict(collect_tuples(exact))
    actual = collect_tuples(queries.approx_order_value_percentiles(spark, tables))
    assert {row[:2] for row in actual} == {
        (state, len(paid)) for state, paid in revenues.items()
    }
    for state, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect.bisect_left(revenues[state], value) + 1
            max_rank = bisect.bisect_right(revenues[state], value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.fixture(scope="module")
def scored(spark, tables):
    return queries.late_delivery_model(spark, tables)


def test_late_delivery_model_generalizes_to_holdout_orders(tables, scored):
    expected = run_sql(
        tables,
        f"""SELECT order_id, is_late_delivery FROM {LIVE_ORDERS_SQL}
            WHERE order_status_sk = 1 AND purchase_date_sk >= 20240701
                AND delivered_customer_date_sk > 0 AND estimated_delivery_date_sk > 0""",
    )
    rows = collect_tuples(scored)
    assert sorted(row[:2] for row in rows) == sorted(collect_tuples(expected))

    late, on_time = (
        np.array([row[2] for row in rows if row[1] == label]) for label in (1, 0)
    )
    metrics = evaluate_predictions(scored)
    assert metrics.area_under_roc == pytest.approx(
        (late[:, None] > on_time).mean(), abs=1e-3
    )
    assert metrics.area_under_roc > 0.7
    assert metrics.mean_probability == pytest.approx(metrics.late_share, abs=0.03)


def test_holdout_delivery_dates_do_not_leak_into_predictions(spark, tables, scored):
    sources = {
        name: Tables(spark, tables)[name] for name in ("shop_customers", "order_items")
    }
    sources |= {name: Tables(spark, tables)[name] for name in ("sellers", "products")}
    before = {
        order_id: probability for order_id, _, probability in collect_tuples(scored)
    }
    date_column = "order_delivered_customer_date"
    shifted_date = F.when(F.col("order_id").isin(*before), "2030-01-01").otherwise(
        F.col(date_column)
    )
    sources["shop_orders"] = Tables(spark, tables)["shop_orders"].withColumn(
        date_column, shifted_date
    )
    after = collect_tuples(score_later_orders(sources, queries.TRAINING_CUTOFF))
    assert {row[0]: row[2] for row in after} == pytest.approx(before)


def test_probabilities_are_zero_without_training_data(spark, small_tables):
    predictions_df = score_later_orders(Tables(spark, small_tables), date(2000, 1, 1))
    assert {row[2] for row in collect_tuples(predictions_df)} == {0.0}


def test_regression_returns_nulls_for_collinear_features(spark):
    schema = "order_status_sk bigint, is_late_delivery int, shipping_days int, review_score int"
    orders_df = create_df(
        spark, schema, [(1, 0, 3, 5), (1, 0, 3, 4), (1, 1, 20, 1), (1, 1, None, 1)]
    )
    actual = collect_tuples(
        review_score_regression(StoredStar({"fact_orders": orders_df}))
    )
    assert [row[1:] for row in actual] == [(None, 3)] * 3


def min_squared_error(amounts, num_tiers=3):
    log_amounts = np.log(sorted(map(float, amounts)))
    return min(
        sum(cluster.var() * len(cluster) for cluster in np.split(log_amounts, splits))
        for splits in itertools.combinations(
            range(1, len(log_amounts)), min(num_tiers, len(log_amounts)) - 1
        )
    )


@pytest.mark.parametrize(
    "amounts",
    [
        [f"{value:.2f}" for value in np.random.default_rng(1).lognormal(5, 1, 120)],
        ["1.00", "1000000.00", "1000000.01", "1000000.02", "1000000.50"],
        ["5.00", "5.00", "7.00"],
        ["0.01"],
    ],
    ids=["spread out", "nearly equal", "two values", "one value"],
)
def test_tier_clustering_is_near_optimal(spark, amounts):
    df = create_df(
        spark, "spend decimal(18,2)", [(Decimal(amount),) for amount in amounts]
    )
    actual = sorted(collect_tuples(with_log_tiers(df, "spend", 3)))
    tiers = [tier for _, tier, _ in actual]
    assert tiers == sorted(tiers) and set(tiers) == set(
        range(1, min(3, len(set(amounts))) + 1)
    )
    squared_error = sum(
        (math.log(spend) - centroid) ** 2 for spend, _, centroid in actual
    )
    assert squared_error <= 1.07 * min_squared_error(amounts) + 1e-24


def test_tiers_cover_paying_customers_and_centroids_equal_mean_log_spend(spark, tables):
    spends = run_sql(tables, load_sql_statement("warehouse", "spend_per_person"))
    actual = collect_tuples(queries.learned_customer_tiers(spark, tables))
    assert {row[:2] for row in actual} == {
        row for row in collect_tuples(spends) if row[0] and row[1]
    }
    for tier, centroid in {row[2:] for row in actual}:
        assert centroid == pytest.approx(
            np.mean([math.log(r[1]) for r in actual if r[2] == tier])
        )
