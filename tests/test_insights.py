"""Validate approximations and models against exact results, brute-force solutions and held-out orders."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from marketlake.insights import customers, delivery, revenue
from marketlake.operators.frames import with_columns, from_rows
from marketlake.operators.reuse import checkpoint
from marketlake.plans.marts import customer_lifetime_value
from marketlake.queries import (
    cleaning_sql,
    facts_sql,
    insights,
    insights_sql,
    marts_sql,
)
from marketlake.queries.facts import load_facts
from tests.support import (
    assert_same_rows,
    customer,
    make_facts,
    item,
    find_min_mean_distance,
    order,
    payment,
    run_sql,
    sample_dir,
    values,
)


def test_approx_unique_customers_is_close_to_exact_counts(spark, rough_dir):
    exact = run_sql(rough_dir, insights_sql.EXACT_CUSTOMERS_BY_PERIOD).to_pandas()
    merged = exact.merge(
        insights.approx_unique_customers(spark, rough_dir).toArrow().to_pandas(),
        how="outer",
    )
    assert len(merged) == len(exact)
    assert (
        (merged.approx_customers - merged.customers).abs()
        <= np.maximum(2, 0.05 * merged.customers)
    ).all()


def test_customer_count_is_zero_when_no_order_matches_a_customer(spark):
    sketches = customers.daily_customer_sketches(make_facts(spark, orders=[order("a")]))
    assert (
        values(
            customers.customers_by_period(sketches), "total_orders", "approx_customers"
        )
        == [(1, 0)] * 4
    )


def test_approx_quantile_rank_error_is_within_half_a_percentile(spark, rough_dir):
    clv = run_sql(rough_dir, marts_sql.CUSTOMER_LIFETIME_VALUE).to_pandas()
    groups = dict(
        list(clv.total_payment_value.groupby(clv.customer_state.fillna("unknown")))
    )
    groups["all"] = clv.total_payment_value
    actual = values(insights.approx_clv_quantiles(spark, rough_dir))
    assert len(actual) == 5 * len(groups)
    for state, percentile, size, value in actual:
        assert size == len(groups[state]) and (groups[state] == value).any()
        assert (
            100 * (groups[state] < value).mean() - 0.5
            <= percentile
            <= 100 * (groups[state] <= value).mean() + 0.5
        )


def test_segments_converge_and_are_ordered_by_mean_clv(spark, rough_dir):
    clv = run_sql(rough_dir, marts_sql.CUSTOMER_LIFETIME_VALUE).to_pandas()
    clv["recency_days"] = [
        (clv.last_order_date.max() - day).days for day in clv.last_order_date
    ]
    actual = clv.merge(
        insights.customer_segments(spark, rough_dir).toArrow().to_pandas()
    )
    assert len(actual) == len(clv)
    points = np.column_stack(
        [
            actual.recency_days,
            np.log1p(actual.total_orders),
            np.log1p(actual.total_payment_value),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
        == actual.segment
    ).mean() >= 0.99
    assert actual.groupby("segment").total_payment_value.mean().is_monotonic_increasing


def test_customers_with_identical_features_share_a_segment(spark):
    amounts = {"a": "90", "b": "10", "c": "10"}
    facts = make_facts(
        spark,
        orders=[order(name) for name in amounts],
        customers=[customer(name, name) for name in amounts],
        payments=[payment(*entry) for entry in amounts.items()],
    )
    segments_df = customers.customer_segments(customer_lifetime_value(facts))
    assert values(segments_df, "customer_unique_id", "segment") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_zip_medians_approximately_minimize_mean_distance(spark):
    data_dir = sample_dir("sf0.001")
    valid = run_sql(
        data_dir, cleaning_sql.filter_passed(cleaning_sql.CLEAN_GEO_POINTS)
    ).to_pandas()
    groups = dict(
        list(
            valid.groupby("geolocation_zip_code_prefix")[
                ["geolocation_lat", "geolocation_lng"]
            ]
        )
    )
    actual = values(insights.zip_median_points(spark, data_dir))
    assert [(prefix, size) for prefix, size, *_ in actual] == [
        (prefix, len(rows)) for prefix, rows in groups.items()
    ]
    for prefix, *_, distance in actual:
        assert (
            distance <= 1.01 * find_min_mean_distance(groups[prefix].to_numpy()) + 1e-6
        )


def test_review_score_coefficients_match_numpy(spark, rough_dir):
    orders = run_sql(rough_dir, facts_sql.ORDERS_ENRICHED).to_pandas()
    orders = orders.dropna(subset=["avg_review_score", "delivery_days"]).assign(
        intercept=1
    )
    terms = ["intercept", *delivery.REVIEW_FEATURES]
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(
        orders[terms].astype(float), orders.avg_review_score
    )
    r_squared = 1 - ss_residual / orders.avg_review_score.var(ddof=0) / len(orders)
    expected = [
        (term, coefficient, len(orders), r_squared)
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_same_rows(
        insights.review_score_drivers(spark, rough_dir).collect(), expected
    )


def test_coefficients_are_null_with_too_few_reviews(spark):
    facts = make_facts(
        spark,
        orders=[order("a", order_delivered_customer_date="2024-01-20")],
        reviews=[{"review_id": "r", "order_id": "a", "review_score": "4"}],
    )
    actual = values(
        delivery.review_score_drivers(facts.orders_enriched),
        "coefficient",
        "training_rows",
        "r_squared",
    )
    assert actual == [(None, 1, None)] * 6


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "rough"])
def test_late_risk_outperforms_state_baseline_on_held_out_orders(
    spark, rough_dir, scale
):
    data_dir = rough_dir if scale == "rough" else sample_dir(scale)
    orders = run_sql(data_dir, facts_sql.ORDER_FACTS).to_pandas()
    orders = orders.sort_values("customer_row").drop_duplicates("order_id")
    is_train = orders.order_purchase_date < insights.RISK_CUTOFF
    train = orders[is_train].dropna(subset="delivery_delay_days")
    scored = orders[~is_train].merge(
        insights.late_delivery_risk(spark, data_dir).toArrow().to_pandas(), how="outer"
    )
    assert (
        len(scored) == (~is_train).sum() and scored.late_probability.between(0, 1).all()
    )
    assert (scored.was_late.isna() == scored.delivery_delay_days.isna()).all()

    test = scored.dropna(subset="was_late")
    state_rates = train.groupby("customer_state").is_late_delivery.mean()
    baseline = test.customer_state.map(state_rates).fillna(
        train.is_late_delivery.mean()
    )
    assert ((test.late_probability - test.was_late) ** 2).mean() < (
        (baseline - test.is_late_delivery) ** 2
    ).mean()


def test_late_risk_has_no_target_leakage(spark):
    orders = checkpoint(load_facts(spark, sample_dir("sf0.001")).orders_enriched)
    outcomes = (
        "order_status",
        "order_delivered_customer_date",
        "delivery_days",
        "delivery_delay_days",
    )
    masked = with_columns(
        orders,
        **{
            name: f"if(order_purchase_date < '2024-05-01', {name}, NULL)"
            for name in outcomes
        },
    )
    scores_df, masked_scores_df = (
        delivery.late_delivery_risk(df, date(2024, 5, 1)).drop("was_late")
        for df in (orders, masked)
    )
    assert_same_rows(scores_df.collect(), masked_scores_df.collect())


def test_late_risk_is_zero_without_training_data(spark):
    orders = make_facts(spark, orders=[order("a")]).orders_enriched
    assert values(delivery.late_delivery_risk(orders, date(2020, 1, 1))) == [
        ("a", 0, None)
    ]


@pytest.mark.parametrize("length", [13, 14, 45])
def test_seasonality_matches_numpy_and_requires_two_weeks_of_data(spark, length):
    amounts = np.random.default_rng(length).uniform(10, 99, length)
    amounts[3:6] = 0
    daily_rows = [
        (date(2024, 1, 1) + timedelta(day), amount)
        for day, amount in enumerate(amounts)
        if amount
    ]
    daily_sales_df = from_rows(
        spark, daily_rows, "order_purchase_date DATE, total_payment_value DOUBLE"
    )
    actual = values(revenue.revenue_seasonality(daily_sales_df))
    day_index = np.arange(length + 28)
    design_matrix = np.column_stack([day_index, np.eye(7)[day_index % 7]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:length], amounts)[0]
    assert [row[2] for row in actual] == [*amounts, *[None] * 28]
    assert [row[3] for row in actual] == pytest.approx(
        list(fitted) if length >= 14 else [None] * len(day_index)
    )


def test_order_value_decomposition_isolates_each_effect(spark):
    """Each month has one order, and consecutive months differ in exactly one driver."""
    baskets = {
        "2024-01": ([("lamp", 10), ("sofa", 50)], 0, 0),
        "2024-02": ([("lamp", 10), ("sofa", 50)] * 2, 0, 0),
        "2024-03": ([("lamp", 10), *[("sofa", 50)] * 3], 0, 0),
        "2024-04": ([("lamp", 17), *[("sofa", 50)] * 3], 0, 0),
        "2024-05": ([("lamp", 17), *[("sofa", 50)] * 3], 2, 0),
        "2024-06": ([("lamp", 17), *[("sofa", 50)] * 3], 2, -5),
        "2024-08": ([], 0, 1),
    }
    facts = make_facts(
        spark,
        products=[
            {"product_id": name, "product_category_name": f"{name}s"}
            for name in ("lamp", "sofa")
        ],
        orders=[order(month, f"{month}-15") for month in baskets],
        order_items=[
            item(
                month,
                str(price),
                order_item_id=str(index),
                product_id=name,
                freight_value=str(freight),
            )
            for month, (line_items, freight, _) in baskets.items()
            for index, (name, price) in enumerate(line_items)
        ],
        payments=[
            payment(
                month,
                str(sum(price + freight for _, price in line_items) + payment_gap),
            )
            for month, (line_items, freight, payment_gap) in baskets.items()
        ],
    )
    effect_columns = [f"{name}_effect" for name in revenue.ORDER_VALUE_EFFECTS]
    columns = (
        "order_purchase_month",
        "order_value_change",
        *effect_columns,
        "main_effect",
        "top_category",
    )
    assert_same_rows(
        values(revenue.order_value_change_drivers(facts), *columns),
        [
            ("2024-01", *[None] * 8),
            ("2024-02", 60.0, 60.0, 0.0, 0.0, 0.0, 0.0, "basket_size", "sofas"),
            ("2024-03", 40.0, 0.0, 40.0, 0.0, 0.0, 0.0, "category_mix", "sofas"),
            ("2024-04", 7.0, 0.0, 0.0, 7.0, 0.0, 0.0, "item_price", "lamps"),
            ("2024-05", 8.0, 0.0, 0.0, 0.0, 8.0, 0.0, "freight", None),
            ("2024-06", -5.0, 0.0, 0.0, 0.0, 0.0, -5.0, "payment_gap", None),
            ("2024-08", *[None] * 8),
        ],
    )


def test_effects_sum_to_monthly_order_value_change(spark, rough_dir):
    actual = insights.order_value_change_drivers(spark, rough_dir).toArrow().to_pandas()
    expected = run_sql(rough_dir, marts_sql.MONTHLY_REVENUE).to_pandas()
    columns = ["order_purchase_month", "avg_order_value"]
    assert_same_rows(
        actual[columns].itertuples(index=False),
        expected[columns].itertuples(index=False),
    )
    total_effect = actual[
        [f"{name}_effect" for name in revenue.ORDER_VALUE_EFFECTS]
    ].sum(axis=1, skipna=False)
    assert total_effect.notna().any()
    np.testing.assert_allclose(
        total_effect,
        actual.avg_order_value - actual.previous_avg_order_value,
        atol=1e-9,
    )
