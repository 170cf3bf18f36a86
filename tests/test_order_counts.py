"""Test that marts count distinct orders without shuffling order IDs."""

from __future__ import annotations

from marketlake.jobs.gold import sharing, load_facts
from marketlake.plans import marts
from tests.shop import NO_BROADCAST, ORDER_COUNT, write_shop_tables
from tests.support import customer, make_facts, order, values, work_done


def test_small_marts_do_not_reshuffle_shared_orders(spark, lake, configure):
    configure(NO_BROADCAST)
    write_shop_tables(spark, lake)
    shuffle_budgets = {
        marts.delivery_delay_analysis: 0,
        marts.product_performance: 0,
        marts.payment_behavior: ORDER_COUNT,
        marts.review_score_analysis: ORDER_COUNT,
    }
    with sharing(spark, facts := load_facts(spark, lake)):
        for build_mart, row_budget in shuffle_budgets.items():
            with work_done(spark) as metrics:
                assert (
                    sum(row.total_orders for row in build_mart(facts).collect())
                    == ORDER_COUNT
                )
            assert metrics["shuffled_records"] < row_budget + 100, build_mart.__name__


def test_order_counts_once_per_group_with_multiple_customer_records(spark):
    dates = {
        "order_delivered_customer_date": "2024-01-20",
        "order_estimated_delivery_date": "2024-01-15",
    }
    customers = [
        customer("1", "ana"),
        customer("1", "bia"),
        customer("1", "ana", city="itu"),
        customer("1", "ana", "RJ"),
    ]
    facts = make_facts(
        spark,
        orders=[order("1", **dates), order("2", customer_id="c-1", **dates)],
        customers=customers,
    )
    assert values(marts.customer_lifetime_value(facts), "total_orders") == [(2,)] * 2
    assert values(marts.delivery_delay_analysis(facts), "total_orders") == [(2,)] * 2
    assert values(marts.regional_sales(facts), "total_orders") == [(2,)] * 3
