"""Test edge cases in marts, analyses and measures against hand-computed results."""

from __future__ import annotations

import pytest

from marketlake.operators.frames import from_rows
from marketlake.plans import analyses, marts, measures, reports
from marketlake.plans.slicers import Slicer
from tests.support import customer, make_facts, item, order, payment, values

LATE_DELIVERY = {
    "order_estimated_delivery_date": "2024-01-15",
    "order_delivered_customer_date": "2024-01-16",
}


def test_duplicate_customer_counts_order_once_but_payment_twice(spark):
    facts = make_facts(
        spark,
        orders=[order("twice"), order("unpaid and unknown", order_status="canceled")],
        customers=[
            customer("twice", "ana", city="Rio"),
            customer("twice", "ana", city="rio"),
        ],
        payments=[payment("twice", "30"), payment("orphan", "99")],
    )
    columns = (
        "total_orders",
        "delivered_orders",
        "unique_customers",
        "total_payment_value",
        "avg_order_value",
    )
    assert values(marts.daily_sales(facts), *columns) == [(2, 2, 1, 60, 20)]
    assert values(marts.regional_sales(facts), *columns) == [(1, 2, 1, 60, 30)]


def test_state_and_city_each_use_first_non_null_value_in_file_order(spark):
    facts = make_facts(
        spark,
        orders=[
            order("a", "2024-03-01"),
            order("b", "2024-02-01"),
            order("c", "2024-01-01"),
        ],
        customers=[
            customer("c", "ana", "SP"),
            customer("b", "ana", "RJ", "rio"),
            customer("a", "ana", None, "natal"),
        ],
    )
    actual = values(
        marts.customer_lifetime_value(facts),
        "customer_state",
        "customer_city",
        "repeat_customer_flag",
    )
    assert actual == [("RJ", "natal", True)]


def test_product_performance_keeps_null_categories_and_fans_out_on_duplicate_translations(
    spark,
):
    translations = [
        ("luz", "light"),
        ("LUZ", "light"),
        (None, "other"),
        ("som", "sound"),
        ("som", "audio"),
    ]
    products = {"lamp": " Luz", "thing": None, "radio": "som", "rug": "casa"}
    facts = make_facts(
        spark,
        product_category_translation=[
            {
                "product_category_name": category,
                "product_category_name_english": english,
            }
            for category, english in translations
        ],
        products=[
            {"product_id": name, "product_category_name": category}
            for name, category in products.items()
        ],
        order_items=[
            *(item("a", "0.1", product_id=name) for name in products),
            item("a", None, product_id="ghost"),
        ],
    )
    columns = (
        "product_id",
        "product_category_name_english",
        "total_orders",
        "product_revenue",
        "avg_item_price",
    )
    assert values(marts.product_performance(facts), *columns) == [
        ("ghost", "unknown", 1, 0, None),
        ("lamp", "light", 1, 0.2, 0.1),
        ("radio", "audio", 1, 0.1, 0.1),
        ("radio", "sound", 1, 0.1, 0.1),
        ("rug", "casa", 1, 0.1, 0.1),
        ("thing", "other", 1, 0.1, 0.1),
    ]


def test_late_order_rate_can_exceed_100_percent_or_be_null(spark):
    facts = make_facts(
        spark,
        orders=[order("a", order_status="canceled", **LATE_DELIVERY)],
        customers=[customer("a", "ana")],
        reviews=[
            {
                "review_id": name,
                "order_id": "a",
                "review_score": "1",
                "review_comment_message": "\t",
            }
            for name in "xy"
        ],
    )
    assert values(
        marts.review_score_analysis(facts), "has_comment", "late_order_rate_pct"
    ) == [(True, 200)]
    assert values(
        marts.regional_sales(facts), "late_orders", "late_order_rate_pct"
    ) == [(1, None)]


def test_sales_by_state_uses_unweighted_average_of_cities(spark):
    sales = {
        "a": ("rio", "10"),
        "b": ("santos", "20"),
        "c": ("santos", "20"),
        "d": ("santos", "20.03"),
    }
    facts = make_facts(
        spark,
        orders=[order(order_id) for order_id in sales],
        customers=[
            customer(order_id, "ana", city=city)
            for order_id, (city, _) in sales.items()
        ],
        payments=[payment(order_id, amount) for order_id, (_, amount) in sales.items()],
    )
    state_sales_df = analyses.sales_by_state(marts.regional_sales(facts))
    assert values(state_sales_df, "unique_customers", "avg_order_value") == [(2, 15.01)]


def test_equal_decimal_revenues_share_a_rank(spark):
    sales = [
        ("a", "0.1"),
        ("a", "0.2"),
        ("b", "0.3"),
        ("c", "0.105"),
        ("c", "0.195"),
        ("d", "0.29"),
    ]
    facts = make_facts(
        spark,
        order_items=[item("x", price, seller_id=seller) for seller, price in sales],
        sellers=[
            {"seller_id": name, "seller_city": " ", "seller_state": state}
            for name, state in zip("abcd", "PPPQ")
        ],
    )
    actual = values(
        reports.rank_sellers(marts.seller_performance(facts)),
        "seller_id",
        "revenue_rank",
        "rank_in_state",
    )
    assert actual == [("a", 1, 1), ("b", 1, 1), ("c", 1, 1), ("d", 2, 1)]


def test_slicers_apply_before_ranking_except_on_ranked_column(spark):
    city_rows = [
        ("SP", "santos", 9.0),
        ("SP", "itu", 1.0),
        ("RJ", "rio", 5.0),
        ("BA", "salvador", 3.0),
    ]
    regional_df = from_rows(
        spark,
        city_rows,
        "customer_state STRING, customer_city STRING, total_payment_value DOUBLE",
    )
    slicers = [
        Slicer.other_than("regional_sales", "customer_city", "santos"),
        Slicer.among("regional_sales", "customer_state", "SP"),
        Slicer.among("customer_lifetime_value", "customer_state", "RJ"),
    ]
    assert values(reports.rank_states(regional_df, slicers)) == [("SP", 1, 3)]
    with pytest.raises(ValueError, match="no mart"):
        Slicer.among("regions", "customer_state", "SP")


def test_growth_is_null_when_previous_month_is_missing_or_zero(spark):
    revenues = {"2023-11": 0.0, "2023-12": 10.0, "2024-01": 15.0, "2024-03": 15.0}
    monthly_df = from_rows(
        spark,
        [(month, revenue, 1, revenue) for month, revenue in revenues.items()],
        "order_purchase_month STRING, total_payment_value DOUBLE, unique_customers BIGINT, avg_order_value DOUBLE",
    )
    actual = values(
        reports.monthly_growth(monthly_df),
        "order_purchase_month",
        "revenue_growth",
        "is_strongest_month",
    )
    assert actual == [
        ("2023-11", None, False),
        ("2023-12", None, False),
        ("2024-01", 0.5, True),
        ("2024-03", None, True),
    ]


@pytest.fixture
def stored_marts(spark):
    clv_rows = [
        ("a", "SP", True, 50.0),
        ("b", "SP", True, 70.0),
        ("c", "SP", False, 9.0),
        ("d", None, False, 4.0),
    ]
    schema = "customer_unique_id STRING, customer_state STRING, repeat_customer_flag BOOLEAN, total_payment_value DOUBLE"
    daily_sales_df = from_rows(spark, [(200.0,)], "total_payment_value DOUBLE")
    return {
        "customer_lifetime_value": from_rows(spark, clv_rows, schema),
        "daily_sales": daily_sales_df,
    }.get


def test_slicer_filters_its_own_mart_unless_overridden_by_measure(stored_marts):
    slicers = [
        Slicer.other_than("customer_lifetime_value", "customer_state", None, "RJ"),
        Slicer.among("customer_lifetime_value", "repeat_customer_flag", False),
    ]
    assert dict(
        values(
            measures.unpivot_measures(
                measures.evaluate_measures(stored_marts, measures.CUSTOMERS, slicers)
            )
        )
    ) == {
        "unique_customers": 1,
        "revenue_per_customer": 200,
        "repeat_customers": 2,
        "repeat_customer_rate": 2,
        "top_customer_clv": 9,
        "median_customer_clv": 9,
    }


def test_measures_are_null_when_no_rows_match(stored_marts):
    no_match_slicers = [Slicer.among("customer_lifetime_value", "customer_state", "AC")]
    assert values(
        measures.evaluate_measures(stored_marts, measures.CUSTOMERS, no_match_slicers)
    ) == [(None,) * 6]


def test_measures_can_be_grouped_by_mart_columns(stored_marts):
    names = ["repeat_customer_rate", "median_customer_clv"]
    assert values(
        measures.evaluate_measures(stored_marts, names, by=["customer_state"])
    ) == [(None, None, 4), ("SP", 2 / 3, 50)]


def test_grouping_does_not_propagate_to_other_marts(stored_marts):
    by_state_df = measures.evaluate_measures(
        stored_marts, ["total_revenue", "revenue_per_customer"], by=["customer_state"]
    )
    assert values(by_state_df) == [(None, 200, 200), ("SP", 200, 200 / 3)]
    with pytest.raises(ValueError, match="none of these measures"):
        measures.evaluate_measures(
            stored_marts, ["total_revenue"], by=["customer_state"]
        )
    with pytest.raises(ValueError, match="cannot be grouped by payment_type"):
        measures.evaluate_measures(
            stored_marts, ["unique_customers"], by=["customer_state", "payment_type"]
        )


def test_clv_histogram_raises_when_value_exceeds_last_bin(spark):
    clv_df = from_rows(
        spark, [("ana", 1e20)], "customer_unique_id STRING, total_payment_value DOUBLE"
    )
    with pytest.raises(Exception, match="value of ana is too large"):
        reports.clv_histogram(clv_df).collect()
