"""DuckDB SQL for the data marts."""

from __future__ import annotations

from marketlake.queries.common_sql import round_half_even, money_sum
from marketlake.queries.facts_sql import (
    ORDER_FACTS,
    ORDER_ITEMS_ENRICHED,
    PAYMENTS_WITH_ORDER,
    REVIEWS_WITH_ORDER,
)

_ORDER_COUNTS = "count(DISTINCT order_id) AS total_orders, count(*) FILTER (is_delivered) AS delivered_orders"
_ORDER_VALUES = f"{money_sum('payment_value')} AS total_payment_value, avg(payment_value) AS avg_order_value"
_LATE_ORDERS = "count(*) FILTER (is_late_delivery) AS late_orders"
_CATEGORY = "coalesce(product_category_name_english, 'unknown') AS product_category_name_english"

PERIOD_SALES = f"""
    {_ORDER_COUNTS}, count(DISTINCT customer_unique_id) AS unique_customers, sum(items_sold)::BIGINT AS items_sold,
    {money_sum("product_revenue")} AS product_revenue, {money_sum("freight_revenue")} AS freight_revenue, {_ORDER_VALUES}"""

_ITEM_SALES = f"""
    count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_items_sold,
    {money_sum("price")} AS product_revenue, {money_sum("freight_value")} AS freight_revenue,
    {money_sum("item_total_value")} AS total_value, avg(price) AS avg_item_price"""

DAILY_SALES = (
    f"SELECT order_purchase_date, {PERIOD_SALES} FROM ({ORDER_FACTS}) GROUP BY 1"
)

MONTHLY_REVENUE = f"""
    SELECT order_purchase_month, {PERIOD_SALES}, avg(avg_review_score) AS avg_review_score,
        {round_half_even("total_payment_value / nullif(unique_customers, 0)")} AS revenue_per_customer
    FROM ({ORDER_FACTS}) GROUP BY 1"""

CUSTOMER_LIFETIME_VALUE = f"""
    SELECT customer_unique_id,
        first(customer_state ORDER BY file_row, customer_row) FILTER (customer_state IS NOT NULL) AS customer_state,
        first(customer_city ORDER BY file_row, customer_row) FILTER (customer_city IS NOT NULL) AS customer_city,
        min(order_purchase_date) AS first_order_date, max(order_purchase_date) AS last_order_date,
        {_ORDER_COUNTS}, sum(items_sold)::BIGINT AS total_items, {_ORDER_VALUES},
        avg(avg_review_score) AS avg_review_score, total_orders > 1 AS repeat_customer_flag
    FROM ({ORDER_FACTS}) WHERE customer_unique_id IS NOT NULL GROUP BY 1"""

PRODUCT_PERFORMANCE = f"""
    SELECT product_id, product_category_name, {_CATEGORY}, {_ITEM_SALES}, count(DISTINCT seller_id) AS unique_sellers
    FROM ({ORDER_ITEMS_ENRICHED}) GROUP BY 1, 2, 3"""

SELLER_PERFORMANCE = f"""
    SELECT seller_id, seller_city, seller_state, {_ITEM_SALES}, count(DISTINCT product_id) AS unique_products,
        count(DISTINCT customer_unique_id) AS unique_customers
    FROM ({ORDER_ITEMS_ENRICHED}) WHERE seller_city IS NOT NULL AND seller_state IS NOT NULL GROUP BY 1, 2, 3"""

DELIVERY_DELAY_ANALYSIS = f"""
    SELECT customer_state,
        CASE WHEN delivery_delay_days >= 8 THEN 'late_8_plus_days' WHEN delivery_delay_days >= 4 THEN 'late_4_7_days'
            WHEN delivery_delay_days >= 1 THEN 'late_1_3_days' ELSE 'on_time_or_early' END AS delay_status,
        count(DISTINCT order_id) AS total_orders, {_LATE_ORDERS}, avg(delivery_days) AS avg_delivery_days,
        avg(estimated_delivery_days) AS avg_estimated_delivery_days, avg(delivery_delay_days) AS avg_delay_days,
        avg(avg_review_score) AS avg_review_score, {money_sum("payment_value")} AS total_payment_value,
        {round_half_even("100 * late_orders / total_orders")} AS late_order_rate_pct
    FROM ({ORDER_FACTS})
    WHERE customer_state IS NOT NULL AND delivery_delay_days BETWEEN -9999 AND 10000 GROUP BY 1, 2"""

PAYMENT_BEHAVIOR = f"""
    SELECT payment_type,
        CASE WHEN payment_installments >= 13 THEN '13+' WHEN payment_installments >= 7 THEN '7-12'
            WHEN payment_installments >= 4 THEN '4-6' WHEN payment_installments >= 2 THEN '2-3'
            ELSE '1' END AS installment_bucket,
        count(*) AS payment_records, count(DISTINCT order_id) AS total_orders,
        {money_sum("payment_value")} AS total_payment_value, avg(payment_value) AS avg_payment_value,
        avg(payment_installments) AS avg_installments, avg(avg_review_score) AS avg_review_score
    FROM ({PAYMENTS_WITH_ORDER}) WHERE payment_installments <= 10000 GROUP BY 1, 2"""

REVIEW_SCORE_ANALYSIS = f"""
    SELECT review_score, has_comment, count(*) AS review_count, count(DISTINCT order_id) AS total_orders,
        avg(payment_value) AS avg_payment_value, avg(delivery_days) AS avg_delivery_days,
        avg(delivery_delay_days) AS avg_delay_days, {_LATE_ORDERS},
        {round_half_even("100 * late_orders / total_orders")} AS late_order_rate_pct
    FROM ({REVIEWS_WITH_ORDER}) GROUP BY 1, 2"""

REGIONAL_SALES = f"""
    SELECT customer_state, customer_city, {_ORDER_COUNTS}, count(DISTINCT customer_unique_id) AS unique_customers,
        sum(items_sold)::BIGINT AS total_items, {_ORDER_VALUES}, avg(avg_review_score) AS avg_review_score,
        avg(delivery_days) AS avg_delivery_days, {_LATE_ORDERS},
        {round_half_even("100 * late_orders / nullif(delivered_orders, 0)")} AS late_order_rate_pct
    FROM ({ORDER_FACTS}) WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL GROUP BY 1, 2"""

CATEGORY_MONTHLY_SALES = f"""
    SELECT order_purchase_month, {_CATEGORY}, count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS unique_customers, count(DISTINCT seller_id) AS unique_sellers,
        count(order_item_id) AS total_items_sold, {money_sum("price")} AS product_revenue,
        {money_sum("freight_value")} AS freight_revenue
    FROM ({ORDER_ITEMS_ENRICHED}) WHERE order_purchase_month IS NOT NULL GROUP BY 1, 2"""

MARTS = {
    "daily_sales": DAILY_SALES,
    "monthly_revenue": MONTHLY_REVENUE,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "product_performance": PRODUCT_PERFORMANCE,
    "seller_performance": SELLER_PERFORMANCE,
    "delivery_delay_analysis": DELIVERY_DELAY_ANALYSIS,
    "payment_behavior": PAYMENT_BEHAVIOR,
    "review_score_analysis": REVIEW_SCORE_ANALYSIS,
    "regional_sales": REGIONAL_SALES,
}
