"""DuckDB reference SQL for the standard analytical queries."""

from __future__ import annotations

from marketlake.queries import marts_sql as marts
from marketlake.queries.common_sql import round_half_up, money_sum


def _round_columns(*columns: str) -> str:
    return ", ".join(f"{round_half_up(column)} AS {column}" for column in columns)


def _with_sort_position(query: str, order_by: str, limit: int | None = None) -> str:
    numbered = f"SELECT row_number() OVER (ORDER BY {order_by}) AS sort_position, * FROM ({query})"
    return f"{numbered} QUALIFY sort_position <= {limit}" if limit else numbered


MONTHLY_TREND = _with_sort_position(
    f"""
    SELECT order_purchase_month, total_orders, delivered_orders, {round_half_up("total_payment_value")} AS total_revenue,
        {_round_columns("product_revenue", "freight_revenue", "avg_order_value", "revenue_per_customer", "avg_review_score")}
    FROM ({marts.MONTHLY_REVENUE})
""",
    "order_purchase_month",
)

TOP_DAYS = _with_sort_position(
    f"""
    SELECT order_purchase_date, total_orders, unique_customers, {round_half_up("total_payment_value")} AS total_revenue,
        {_round_columns("avg_order_value")}
    FROM ({marts.DAILY_SALES})
""",
    "total_revenue DESC, order_purchase_date",
    20,
)

TOP_CUSTOMERS = _with_sort_position(
    f"""
    SELECT customer_unique_id, customer_state, customer_city, first_order_date, last_order_date, total_orders,
        delivered_orders, total_items, {round_half_up("total_payment_value")} AS lifetime_value,
        {_round_columns("avg_order_value", "avg_review_score")}, repeat_customer_flag
    FROM ({marts.CUSTOMER_LIFETIME_VALUE})
""",
    "lifetime_value DESC, customer_unique_id",
    50,
)

CLV_BY_STATE = _with_sort_position(
    f"""
    SELECT customer_state, count(*) AS customers, count(*) FILTER (repeat_customer_flag) AS repeat_customers,
        {round_half_up(money_sum("total_payment_value"))} AS total_lifetime_value,
        {round_half_up("avg(total_payment_value)")} AS avg_lifetime_value,
        {round_half_up("avg(total_orders)")} AS avg_orders_per_customer
    FROM ({marts.CUSTOMER_LIFETIME_VALUE}) GROUP BY 1
""",
    "total_lifetime_value DESC, customer_state NULLS LAST",
)

TOP_SELLERS = _with_sort_position(
    f"""
    SELECT seller_id, seller_state, seller_city, total_orders, total_items_sold, unique_products, unique_customers,
        {_round_columns("product_revenue", "freight_revenue", "total_value", "avg_item_price")}
    FROM ({marts.SELLER_PERFORMANCE})
""",
    "product_revenue DESC, seller_id",
    50,
)

SELLERS_BY_STATE = _with_sort_position(
    f"""
    SELECT seller_state, count(*) AS sellers, sum(total_orders)::BIGINT AS total_orders,
        {round_half_up(money_sum("product_revenue"))} AS product_revenue, {round_half_up("avg(total_orders)")} AS avg_orders_per_seller
    FROM ({marts.SELLER_PERFORMANCE}) GROUP BY 1
""",
    "product_revenue DESC, seller_state",
)

TOP_CATEGORIES = _with_sort_position(
    f"""
    SELECT product_category_name_english, count(DISTINCT product_id) AS products,
        sum(total_orders)::BIGINT AS total_orders, sum(total_items_sold)::BIGINT AS total_items_sold,
        {round_half_up(money_sum("product_revenue"))} AS product_revenue, {round_half_up(money_sum("freight_revenue"))} AS freight_revenue,
        {round_half_up("avg(avg_item_price)")} AS avg_item_price
    FROM ({marts.PRODUCT_PERFORMANCE}) GROUP BY 1
""",
    "product_revenue DESC, product_category_name_english",
    30,
)

TOP_PRODUCTS = _with_sort_position(
    f"""
    SELECT product_id, product_category_name_english, total_orders, total_items_sold, unique_sellers,
        {_round_columns("product_revenue", "avg_item_price")}
    FROM ({marts.PRODUCT_PERFORMANCE})
""",
    "product_revenue DESC, product_id, product_category_name_english",
    50,
)

REVIEW_PATTERNS = _with_sort_position(
    f"""
    SELECT * REPLACE ({_round_columns("avg_payment_value", "avg_delivery_days", "avg_delay_days")})
    FROM ({marts.REVIEW_SCORE_ANALYSIS})
""",
    "review_score, has_comment",
)

WORST_DELAYS = _with_sort_position(
    f"""
    SELECT customer_state, delay_status, total_orders, late_orders, late_order_rate_pct,
        {_round_columns("avg_delivery_days", "avg_delay_days", "avg_review_score")}
    FROM ({marts.DELIVERY_DELAY_ANALYSIS})
""",
    "late_order_rate_pct DESC, total_orders DESC, customer_state, avg_delay_days",
    50,
)

INSTALLMENT_MIX = _with_sort_position(
    f"""
    SELECT * REPLACE ({_round_columns("total_payment_value", "avg_payment_value", "avg_installments", "avg_review_score")})
    FROM ({marts.PAYMENT_BEHAVIOR})
""",
    "total_payment_value DESC, payment_type, avg_installments",
)

PAYMENT_MIX = _with_sort_position(
    f"""
    SELECT payment_type, sum(total_orders)::BIGINT AS total_orders,
        {round_half_up(money_sum("total_payment_value"))} AS total_payment_value,
        {round_half_up("avg(avg_payment_value)")} AS avg_payment_value
    FROM ({marts.PAYMENT_BEHAVIOR}) GROUP BY 1
""",
    "total_payment_value DESC, payment_type",
)

SALES_BY_STATE = _with_sort_position(
    f"""
    SELECT customer_state, count(DISTINCT customer_city) AS cities, sum(total_orders)::BIGINT AS total_orders,
        sum(delivered_orders)::BIGINT AS delivered_orders, sum(unique_customers)::BIGINT AS unique_customers,
        {round_half_up(money_sum("total_payment_value"))} AS total_payment_value,
        {round_half_up("avg(avg_order_value)")} AS avg_order_value, {round_half_up("avg(avg_review_score)")} AS avg_review_score,
        {round_half_up("avg(avg_delivery_days)")} AS avg_delivery_days
    FROM ({marts.REGIONAL_SALES}) GROUP BY 1
""",
    "total_payment_value DESC, customer_state",
)

TOP_CITIES = _with_sort_position(
    f"""
    SELECT customer_state, customer_city, total_orders, unique_customers,
        {_round_columns("total_payment_value", "avg_order_value")}, late_order_rate_pct
    FROM ({marts.REGIONAL_SALES})
""",
    "total_payment_value DESC, customer_state, customer_city",
    50,
)
