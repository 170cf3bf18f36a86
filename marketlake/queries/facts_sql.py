"""DuckDB SQL for the dimension tables, order-level aggregates and fact tables."""

from __future__ import annotations

from marketlake.queries.cleaning_sql import SILVER, with_silver_ctes
from marketlake.queries.common_sql import money_sum

_DATE_PARTS = """
    order_purchase_timestamp::DATE AS order_purchase_date,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
    year(order_purchase_timestamp) AS order_purchase_year"""


def days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


PRODUCT_DIM = with_silver_ctes(
    """
    SELECT p.* EXCLUDE file_row,
        coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_english
    FROM silver_products p
    LEFT JOIN silver_product_category_translation t
        ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
""",
    "products",
    "product_category_translation",
)

PAYMENTS_BY_ORDER = with_silver_ctes(
    f"""
    SELECT order_id, {money_sum("payment_value")} AS payment_value, count(payment_sequential) AS payment_count,
        max(payment_installments) AS max_installments,
        string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_types
    FROM silver_payments GROUP BY order_id
""",
    "payments",
)

ITEMS_BY_ORDER = with_silver_ctes(
    f"""
    SELECT order_id, count(order_item_id) AS items_sold, {money_sum("price")} AS product_revenue,
        {money_sum("freight_value")} AS freight_revenue, product_revenue + freight_revenue AS item_total_value
    FROM silver_order_items GROUP BY order_id
""",
    "order_items",
)

REVIEWS_BY_ORDER = with_silver_ctes(
    """
    SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS review_count,
        count(review_comment_message) > 0 AS has_review_comment
    FROM silver_reviews GROUP BY order_id
""",
    "reviews",
)


def enrich_orders(orders_sql: str) -> str:
    """Build the order facts query over `orders_sql`, with source row positions in `file_row` and `customer_row`."""
    return with_silver_ctes(
        f"""
        SELECT o.*, {_DATE_PARTS}, c.* EXCLUDE (file_row, customer_id), c.file_row AS customer_row,
            coalesce(payment_value, 0) AS payment_value, coalesce(payment_count, 0) AS payment_count,
            max_installments, payment_types, coalesce(items_sold, 0) AS items_sold,
            coalesce(product_revenue, 0) AS product_revenue, coalesce(freight_revenue, 0) AS freight_revenue,
            coalesce(item_total_value, 0) AS item_total_value, avg_review_score,
            coalesce(review_count, 0) AS review_count, has_review_comment, order_status = 'delivered' AS is_delivered,
            {days_between("order_purchase_timestamp", "order_delivered_customer_date")} AS delivery_days,
            {days_between("order_purchase_timestamp", "order_estimated_delivery_date")} AS estimated_delivery_days,
            {days_between("order_estimated_delivery_date", "order_delivered_customer_date")} AS delivery_delay_days,
            coalesce(delivery_delay_days > 0, false) AS is_late_delivery
        FROM o
        LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
        LEFT JOIN paid ON paid.order_id = o.order_id
        LEFT JOIN sold ON sold.order_id = o.order_id
        LEFT JOIN rated ON rated.order_id = o.order_id
    """,
        "customers",
        o=orders_sql,
        paid=PAYMENTS_BY_ORDER,
        sold=ITEMS_BY_ORDER,
        rated=REVIEWS_BY_ORDER,
    )


ORDER_FACTS = enrich_orders(SILVER["orders"])

ORDERS_ENRICHED = f"SELECT * EXCLUDE (file_row, customer_row) FROM ({ORDER_FACTS})"

ORDER_ITEMS_ENRICHED = with_silver_ctes(
    f"""
    SELECT i.*, o.customer_id, order_status, order_purchase_timestamp, {_DATE_PARTS},
        order_delivered_customer_date, order_estimated_delivery_date, c.* EXCLUDE (file_row, customer_id),
        product_category_name, product_category_name_english, product_weight_g, product_photos_qty,
        s.* EXCLUDE (file_row, seller_id), price + freight_value AS item_total_value
    FROM silver_order_items i
    LEFT JOIN silver_orders o ON o.order_id = i.order_id
    LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
    LEFT JOIN p ON p.product_id = i.product_id
    LEFT JOIN silver_sellers s ON s.seller_id = i.seller_id
""",
    "order_items",
    "orders",
    "customers",
    "sellers",
    p=PRODUCT_DIM,
)

PAYMENTS_WITH_ORDER = with_silver_ctes(
    """
    SELECT p.*, order_purchase_month, customer_state, avg_review_score
    FROM silver_payments p LEFT JOIN facts USING (order_id)
""",
    "payments",
    facts=ORDER_FACTS,
)

REVIEWS_WITH_ORDER = with_silver_ctes(
    """
    SELECT r.* EXCLUDE file_row, review_comment_message IS NOT NULL AS has_comment, order_purchase_month,
        customer_state, payment_value, delivery_days, delivery_delay_days, is_late_delivery
    FROM silver_reviews r LEFT JOIN facts USING (order_id)
""",
    "reviews",
    facts=ORDER_FACTS,
)
