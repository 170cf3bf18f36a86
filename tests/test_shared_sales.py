"""Test that the product and seller marts share one aggregation by seller and product."""

from __future__ import annotations

from marketlake.jobs.gold import load_mart, run_gold
from marketlake.plans.marts import MARTS
from tests.shop import NO_BROADCAST, ORDER_COUNT, write_shop_tables
from tests.support import make_facts, item, order, values, work_done

ITEM_MARTS = MARTS.only("product_performance", "seller_performance")


def test_seller_product_aggregates_are_shuffled_once(spark, lake, configure):
    configure(NO_BROADCAST)

    def count_shuffled_records(num_products):
        write_shop_tables(
            spark,
            lake,
            order_items={"product_id": f"md5('product' || id % {num_products})"},
        )
        with work_done(spark) as metrics:
            assert [mart.rows for mart in run_gold(spark, lake, ITEM_MARTS)] == [
                num_products,
                2,
            ]
        return metrics["shuffled_records"]

    # Each product's totals are shuffled for the shared aggregation, the product rollup,
    # the merge with its repeat counts and the final sort.
    num_products = 2 * ORDER_COUNT
    assert (
        count_shuffled_records(num_products) - count_shuffled_records(1)
        < 4.5 * num_products
    )


def test_order_counts_once_per_product_with_multiple_sellers(spark, lake):
    items = [
        item("1", "0.1", freight_value="1"),
        item("1", "0.2", order_item_id="2"),
        item("1", "0.9", order_item_id="3", seller_id="stall"),
        item("2", None, seller_id="kiosk", freight_value="2"),
        item("2", None, order_item_id="2", product_id="desk"),
    ]
    run_gold(
        spark,
        lake,
        ITEM_MARTS,
        facts=make_facts(spark, orders=[order("1")], order_items=items),
    )
    products_df = load_mart(spark, lake, "product_performance")
    counts = values(
        products_df, "product_id", "total_orders", "total_items_sold", "unique_sellers"
    )
    assert counts == [("desk", 1, 1, 1), ("lamp", 2, 4, 3)]
    amounts = values(
        products_df,
        "product_revenue",
        "freight_revenue",
        "total_value",
        "avg_item_price",
    )
    assert amounts == [(0, 0, 0, None), (1.2, 3, 2.2, 1.2 / 3)]
