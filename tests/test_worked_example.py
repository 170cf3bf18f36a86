"""Test marts, analyses, measures and reports against hand-calculated results for a synthetic five-order dataset.

The data covers ties at top-N cutoffs, averages that end in an exact half cent, and values on bucket and bin boundaries.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

import pytest

from marketlake.cleaning import history, quality
from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.tables import ORDERS, PAYMENTS
from marketlake.insights.customers import cohort_retention
from marketlake.insights.delivery import late_delivery_causes
from marketlake.insights.geography import delivery_by_distance
from marketlake.operators.reuse import checkpoint
from marketlake.plans import analyses, measures, reconciliation, reports
from marketlake.plans.facts import Facts
from marketlake.plans.marts import MARTS, category_monthly_sales
from marketlake.plans.slicers import Slicer
from tests.support import (
    assert_same_rows,
    customer,
    make_facts,
    item,
    order,
    order_extracts,
    payment,
    make_raw_rows,
    values,
)

JANUARY_10 = date(2024, 1, 10)
MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def delivered_order(
    order_id, purchase_date, shipped_date, delivered_date, estimated_date
):
    timestamps = {
        "order_delivered_carrier_date": shipped_date,
        "order_delivered_customer_date": delivered_date,
    }
    return order(
        order_id,
        purchase_date,
        **timestamps,
        order_estimated_delivery_date=estimated_date,
    )


def order_item(
    order_id, item_id, product_id, seller_id, price, freight, shipping_limit_date=None
):
    fields = {
        "order_item_id": item_id,
        "product_id": product_id,
        "seller_id": seller_id,
        "freight_value": freight,
    }
    return item(order_id, price, **fields, shipping_limit_date=shipping_limit_date)


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


MARKETPLACE = {
    "orders": [
        delivered_order("a", "2024-01-10", None, "2024-01-15", "2024-01-20"),
        delivered_order("b", "2024-03-01", "2024-03-05", "2024-03-11", "2024-03-08"),
        delivered_order("c", "2024-01-10", "2024-01-11", "2024-01-24", "2024-01-20"),
        order("d", "2024-03-02", order_status="shipped"),
        order("e", "2024-03-02", order_status="canceled"),
    ],
    "customers": [
        customer("a", "ana") | {"customer_zip_code_prefix": "11111"},
        customer("b", "ana") | {"customer_zip_code_prefix": "11111"},
        customer("c", "bia", "RJ", "rio") | {"customer_zip_code_prefix": "22222"},
        customer("d", "caio", "SP", "campinas"),
    ],
    "order_items": [
        order_item("a", "1", "lamp", "north", "30", "5"),
        order_item("a", "2", "lamp", "north", "30.25", "5"),
        order_item("b", "1", "desk", "south", "20", "9.75", "2024-03-03"),
        order_item("c", "1", "desk", "south", "40.25", "9.75", "2024-01-11"),
        order_item("d", "1", "mug", "east", "10", "0"),
    ],
    "payments": [
        payment("a", "50.25", payment_type="credit_card", payment_installments="3"),
        payment("a", "20", payment_type="voucher", payment_sequential="2"),
        payment("b", "29.75", payment_type="credit_card", payment_installments="4"),
        payment("c", "49.99"),
        payment("d", "50", payment_type="credit_card", payment_installments="2"),
        payment("orphan", "7"),
    ],
    "reviews": records(
        "review_id order_id review_score review_comment_message",
        ("1", "a", "5", "great"),
        ("2", "a", "4"),
        ("3", "b", "2", "late"),
        ("4", "c", "2", " "),
        ("5", "orphan", "5"),
    ),
    "products": records(
        "product_id product_category_name",
        ("lamp", "luz"),
        ("desk", "mesa"),
        ("mug", None),
    ),
    "product_category_translation": records(
        "product_category_name product_category_name_english",
        ("luz", "light"),
        ("mesa", "furniture"),
    ),
    "sellers": records(
        "seller_id seller_state seller_city seller_zip_code_prefix",
        ("north", "SP", "santos", "11111"),
        ("south", "RJ", "rio", "22222"),
        ("east", "SP", "itu"),
    ),
    "geolocation": records(
        "geolocation_zip_code_prefix geolocation_lat geolocation_lng",
        ("11111", "0", "0"),
        ("22222", "0", "3"),
    ),
}

EXPECTED_MART_ROWS = {
    "monthly_revenue": [
        ("2024-01", 2, 2, 2, 3, 100.5, 19.75, 120.24, 60.12, 3.25, 60.12),
        ("2024-03", 3, 1, 2, 2, 30, 9.75, 79.75, 79.75 / 3, 2, 39.88),
    ],
    "delivery_delay_analysis": [
        ("RJ", "late_4_7_days", 1, 1, 14, 10, 4, 2, 49.99, 100),
        ("SP", "late_1_3_days", 1, 1, 10, 7, 3, 2, 29.75, 100),
        ("SP", "on_time_or_early", 1, 0, 5, 10, -5, 4.5, 70.25, 0),
    ],
    "payment_behavior": [
        ("boleto", "1", 2, 2, 56.99, 28.495, 1, 2),
        ("credit_card", "2-3", 2, 2, 100.25, 50.125, 2.5, 4.5),
        ("credit_card", "4-6", 1, 1, 29.75, 29.75, 4, 2),
        ("voucher", "1", 1, 1, 20, 20, 1, 4.5),
    ],
}

# Maps each query function to (source mart, optional limit argument, expected rows).
EXPECTED_ANALYSES = {
    analyses.monthly_trend: (
        "monthly_revenue",
        [],
        [
            (1, "2024-01", 2, 2, 120.24, 100.5, 19.75, 60.12, 60.12, 3.25),
            (2, "2024-03", 3, 1, 79.75, 30, 9.75, 26.58, 39.88, 2),
        ],
    ),
    analyses.top_days: (
        "daily_sales",
        [2],
        [(1, JANUARY_10, 2, 2, 120.24, 60.12), (2, MARCH_2, 2, 1, 50, 25)],
    ),
    analyses.top_customers: (
        "customer_lifetime_value",
        [2],
        [
            (
                1,
                "ana",
                "SP",
                "santos",
                JANUARY_10,
                MARCH_1,
                2,
                2,
                3,
                100,
                50,
                3.25,
                True,
            ),
            (
                2,
                "caio",
                "SP",
                "campinas",
                MARCH_2,
                MARCH_2,
                1,
                0,
                1,
                50,
                50,
                None,
                False,
            ),
        ],
    ),
    analyses.clv_by_state: (
        "customer_lifetime_value",
        [],
        [
            (1, "SP", 2, 1, 150, 75, 1.5),
            (2, "RJ", 1, 0, 49.99, 49.99, 1),
        ],
    ),
    analyses.top_sellers: (
        "seller_performance",
        [1],
        [
            (1, "north", "SP", "santos", 1, 2, 1, 1, 60.25, 10, 70.25, 30.13),
        ],
    ),
    analyses.sellers_by_state: (
        "seller_performance",
        [],
        [(1, "SP", 2, 2, 70.25, 1), (2, "RJ", 1, 2, 60.25, 2)],
    ),
    analyses.top_categories: (
        "product_performance",
        [1],
        [(1, "furniture", 1, 2, 2, 60.25, 19.5, 30.13)],
    ),
    analyses.top_products: (
        "product_performance",
        [9],
        [
            (1, "desk", "furniture", 2, 2, 1, 60.25, 30.13),
            (2, "lamp", "light", 1, 2, 1, 60.25, 30.13),
            (3, "mug", "unknown", 1, 1, 1, 10, 10),
        ],
    ),
    analyses.review_patterns: (
        "review_score_analysis",
        [],
        [
            (1, 2, True, 2, 2, 39.87, 12, 3.5, 2, 100),
            (2, 4, False, 1, 1, 70.25, 5, -5, 0, 0),
            (3, 5, False, 1, 1, None, None, None, 0, 0),
            (4, 5, True, 1, 1, 70.25, 5, -5, 0, 0),
        ],
    ),
    analyses.worst_delays: (
        "delivery_delay_analysis",
        [1],
        [(1, "RJ", "late_4_7_days", 1, 1, 100, 14, 4, 2)],
    ),
    analyses.installment_mix: (
        "payment_behavior",
        [],
        [
            (1, "credit_card", "2-3", 2, 2, 100.25, 50.13, 2.5, 4.5),
            (2, "boleto", "1", 2, 2, 56.99, 28.5, 1, 2),
            (3, "credit_card", "4-6", 1, 1, 29.75, 29.75, 4, 2),
            (4, "voucher", "1", 1, 1, 20, 20, 1, 4.5),
        ],
    ),
    analyses.payment_mix: (
        "payment_behavior",
        [],
        [
            (1, "credit_card", 3, 130, 39.94),
            (2, "boleto", 2, 56.99, 28.5),
            (3, "voucher", 1, 20, 20),
        ],
    ),
    analyses.top_cities: (
        "regional_sales",
        [2],
        [
            (1, "SP", "santos", 2, 1, 100, 50, 50),
            (2, "SP", "campinas", 1, 1, 50, 50, None),
        ],
    ),
    reports.customer_measures_by_slice: (
        "customer_lifetime_value",
        [],
        [
            ("RJ", "all", 1, None, None, 49.99, 49.99),
            ("RJ", "false", 1, None, None, 49.99, 49.99),
            ("SP", "all", 2, 1, 0.5, 100, 75),
            ("SP", "false", 1, 1, 1, 50, 50),
            ("SP", "true", 1, 1, 1, 100, 100),
            ("all", "all", 3, 1, 1 / 3, 100, 50),
            ("all", "false", 2, 1, 0.5, 50, 49.995),
            ("all", "true", 1, 1, 1, 100, 100),
        ],
    ),
    reports.rank_categories: (
        "product_performance",
        [],
        [
            ("furniture", 60.25, 1),
            ("light", 60.25, 1),
            ("unknown", 10, 2),
        ],
    ),
    reports.clv_histogram: (
        "customer_lifetime_value",
        [],
        [(0, 50, 1, 49.99), (50, 100, 1, 50), (100, 150, 1, 100)],
    ),
    reports.delay_crosstab: (
        "delivery_delay_analysis",
        [],
        [("RJ", 0, 0, 1, 0, 1), ("SP", 1, 1, 0, 0, 2)],
    ),
    reports.regional_drilldown: (
        "regional_sales",
        [],
        [
            ("city", "RJ", "rio", 1, 1, 1, 1, 49.99, 49.99, 2, 100),
            ("city", "SP", "campinas", 1, 0, 0, 1, 50, 50, None, None),
            ("city", "SP", "santos", 2, 2, 1, 1, 100, 50, 3.25, 50),
            ("state", "RJ", None, 1, 1, 1, 1, 49.99, 49.99, 2, 100),
            ("state", "SP", None, 3, 2, 1, 2, 150, 50, 3.25, 50),
            ("total", None, None, 4, 3, 2, 3, 199.99, 199.99 / 4, 2.625, 200 / 3),
        ],
    ),
}

EXPECTED_MEASURES = {
    "sales": (measures.SALES, (199.99, 130.5, 29.5, 5, 3, 5, 39.998, 0.6, 29.5 / 160)),
    "customers": (measures.CUSTOMERS, (3, 199.99 / 3, 1, 1 / 3, 100, 50)),
    "delivery": (measures.DELIVERY, (2, 3, 2 / 3, 10.75)),
    "catalog": (measures.CATALOG, (3, 3, 43.5, 70.25 / 3)),
    "payments": (measures.PAYMENTS, (6, 6, 32.0925)),
    "reviews": (measures.REVIEWS, (2.625, 2, 5, 0.4)),
}


@pytest.fixture(scope="module")
def facts(spark):
    source_facts = make_facts(spark, **MARKETPLACE)
    return Facts(lambda name: checkpoint(source_facts.silver(name)))


@pytest.fixture(scope="module")
def mart(facts):
    return cache(lambda name: checkpoint(MARTS[name].build(facts)))


@pytest.mark.parametrize("name", EXPECTED_MART_ROWS)
def test_marts(mart, name):
    assert_same_rows(mart(name).collect(), EXPECTED_MART_ROWS[name])


@pytest.mark.parametrize(
    "question", EXPECTED_ANALYSES, ids=lambda question: question.__name__
)
def test_queries_on_populated_and_empty_marts(mart, question):
    mart_name, limit_args, expected = EXPECTED_ANALYSES[question]
    assert_same_rows(question(mart(mart_name), *limit_args).collect(), expected)
    assert question(mart(mart_name).limit(0), *limit_args).isEmpty()


@pytest.mark.parametrize("topic", EXPECTED_MEASURES)
def test_measures_on_populated_and_empty_marts(mart, topic):
    names, expected = EXPECTED_MEASURES[topic]
    assert_same_rows(measures.evaluate_measures(mart, names).collect(), [expected])
    assert values(
        measures.evaluate_measures(lambda name: mart(name).limit(0), names)
    ) == [(None,) * len(names)]


def test_revenue_share(mart):
    category_revenue = {"furniture": 60.25, "light": 60.25, "unknown": 10}
    payment_type_revenue = {"boleto": 56.99, "credit_card": 130, "voucher": 20}
    assert_same_rows(
        reports.revenue_share(
            mart("product_performance"), mart("payment_behavior")
        ).collect(),
        [
            ("category", name, amount, amount / 130.5)
            for name, amount in category_revenue.items()
        ]
        + [
            ("payment_type", name, amount, amount / 206.99)
            for name, amount in payment_type_revenue.items()
        ],
    )


def test_installment_crosstab(mart):
    columns = [
        "bucket_order",
        "installment_bucket",
        "boleto",
        "credit_card",
        "debit_card",
        "voucher",
        "total_orders",
    ]
    assert values(reports.installment_crosstab(mart("payment_behavior")), *columns) == [
        (1, "1", 2, 0, 0, 1, 3),
        (2, "2-3", 0, 2, 0, 0, 2),
        (3, "4-6", 0, 1, 0, 0, 1),
    ]


def test_reports_apply_only_slicers_for_their_source_marts(mart):
    slicers = [
        Slicer.among("delivery_delay_analysis", "delay_status", "late_1_3_days"),
        Slicer.among("customer_lifetime_value", "repeat_customer_flag", True),
        Slicer.among("payment_behavior", "payment_type", "voucher"),
        Slicer.other_than(
            "product_performance", "product_category_name_english", "unknown"
        ),
        Slicer.among("regional_sales", "customer_state", "RJ"),
    ]
    assert values(reports.delay_crosstab(mart("delivery_delay_analysis"), slicers)) == [
        ("SP", 0, 1, 0, 0, 1)
    ]
    assert values(reports.clv_histogram(mart("customer_lifetime_value"), slicers)) == [
        (100, 150, 1, 100)
    ]
    assert values(
        reports.installment_crosstab(mart("payment_behavior"), slicers), "total_orders"
    ) == [(1,)]
    assert (
        values(
            reports.regional_drilldown(mart("regional_sales"), slicers), "total_orders"
        )
        == [(1,)] * 3
    )
    shares_df = reports.revenue_share(
        mart("product_performance"), mart("payment_behavior"), slicers
    )
    assert values(shares_df, "member", "revenue_share") == [
        ("furniture", 0.5),
        ("light", 0.5),
        ("voucher", 1),
    ]


def test_category_monthly_sales(facts):
    assert values(category_monthly_sales(facts)) == [
        ("2024-01", "furniture", 1, 1, 1, 1, 40.25, 9.75),
        ("2024-01", "light", 1, 1, 1, 2, 60.25, 10),
        ("2024-03", "furniture", 1, 1, 1, 1, 20, 9.75),
        ("2024-03", "unknown", 1, 1, 1, 1, 10, 0),
    ]


def test_cohort_retention(facts):
    assert values(cohort_retention(facts.orders_enriched)) == [
        ("2024-01", 0, 2, 2, 1, 120.24),
        ("2024-01", 2, 1, 2, 0.5, 29.75),
        ("2024-03", 0, 1, 1, 1, 50),
    ]


def test_delivery_by_distance(facts):
    """The two zip code prefixes are three degrees of longitude apart on the equator, about 334 km."""
    bands_df = delivery_by_distance(
        facts.order_items_enriched, facts.silver("geolocation")
    )
    assert_same_rows(
        bands_df.collect(), [(0, 3, 1, 8, 19.75 / 3), (250, 1, 1, 10, 9.75)]
    )
    no_geolocation_df = delivery_by_distance(
        facts.order_items_enriched, facts.silver("geolocation").limit(0)
    )
    assert values(no_geolocation_df) == [(-1, 4, 2, 8.5, 7.375)]


def test_late_delivery_causes(facts):
    assert values(late_delivery_causes(facts)) == [
        ("2024-01", 2, 1, 0, 1, 0),
        ("2024-03", 1, 1, 1, 0, 0),
    ]


def test_retains_orphan_payments_and_reports_payment_gaps(facts):
    columns = [
        "order_id",
        "payment_value",
        "order_purchase_month",
        "customer_state",
        "avg_review_score",
    ]
    assert values(facts.payments_with_order, *columns) == [
        ("a", 20, "2024-01", "SP", 4.5),
        ("a", 50.25, "2024-01", "SP", 4.5),
        ("b", 29.75, "2024-03", "SP", 2),
        ("c", 49.99, "2024-01", "RJ", 2),
        ("d", 50, "2024-03", "SP", None),
        ("orphan", 7, None, None, None),
    ]
    assert values(reconciliation.find_payment_gaps(facts)) == [
        ("c", "delivered", JANUARY_10, 50, 49.99, -0.01),
        ("d", "shipped", MARCH_2, 10, 50, 40),
    ]


def test_reconciliation(facts, mart):
    totals = {
        "daily_sales": (199.99, 206.99),
        "monthly_revenue": (199.99, 206.99),
        "customer_lifetime_value": (199.99, 206.99),
        "product_performance": (130.5, 130.5),
        "seller_performance": (130.5, 130.5),
        "delivery_delay_analysis": (149.99, 206.99),
        "payment_behavior": (206.99, 206.99),
        "review_score_analysis": (5, 5),
        "regional_sales": (199.99, 206.99),
    }
    actual = reconciliation.reconcile(mart, facts.silver).drop("measure").collect()
    assert_same_rows(
        actual,
        [
            (name, gold, silver, gold / silver)
            for name, (gold, silver) in totals.items()
        ],
    )


def test_cell_profile(spark):
    rows = [
        payment("a", value, payment_installments="1.5")
        for value in (" -1 ", "NA", None, "1,5", " ")
    ]
    assert values(
        quality.profile_cells(PAYMENTS, make_raw_rows(spark, PAYMENTS, rows))
    ) == [
        ("payments", "payment_installments", "whole_number", 5, 0, 0, 5),
        ("payments", "payment_sequential", "whole_number", 5, 0, 5, 0),
        ("payments", "payment_value", "number", 5, 2, 1, 2),
    ]


def test_duplicate_keys(spark):
    rows = [
        payment("same", "1"),
        payment("same", "1.0"),
        payment("spelled", "1", payment_type="BOLETO"),
    ]
    rows += [
        payment("spelled", "1"),
        *(payment("differs", value, payment_sequential=None) for value in "123"),
    ]
    candidates_df = quality.find_duplicate_key_candidates(
        PAYMENTS, make_raw_rows(spark, PAYMENTS, rows)
    )
    assert values(
        quality.find_duplicate_keys(PAYMENTS, get_valid_rows(PAYMENTS, candidates_df))
    ) == [
        ("payments", "differs", None, 3, 3),
        ("payments", "spelled", 1, 2, 1),
    ]


def test_batch_profile(spark):
    first_ts = datetime(2024, 9, 2)
    second_ts = datetime(2024, 9, 3)
    batches = {
        first_ts: [order("a", order_approved_at="2024-09-01"), order("b")],
        second_ts: [order("a")],
    }
    profile_df = history.profile_batches(ORDERS, order_extracts(spark, batches)).filter(
        "column_name = 'order_approved_at'"
    )
    assert values(profile_df.drop("batch_id", "column_name")) == [
        (first_ts, 2, 1, 0.5, None, False),
        (second_ts, 1, 0, 0, 0.5, True),
    ]
