"""DuckDB SQL for the deterministic insights, plus exact baselines for the approximate ones."""

from __future__ import annotations

from marketlake.queries.cleaning_sql import with_silver_ctes
from marketlake.queries.common_sql import money_sum, with_ctes
from marketlake.queries.facts_sql import ORDER_FACTS, ORDER_ITEMS_ENRICHED, days_between
from marketlake.queries.marts_sql import DAILY_SALES

COHORT_RETENTION = with_ctes(
    f"""
    WITH persons AS (
        SELECT customer_unique_id, min(order_purchase_month) AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM facts WHERE customer_unique_id IS NOT NULL GROUP BY 1)
    SELECT cohort_month, date_diff('month', (cohort_month || '-01')::DATE, order_purchase_date) AS months_since,
        count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
        active_customers / cohort_size AS retention_rate, {money_sum("payment_value")} AS total_payment_value
    FROM facts JOIN persons USING (customer_unique_id) GROUP BY 1, 2, 4
""",
    facts=ORDER_FACTS,
)

DELIVERY_BY_DISTANCE = with_silver_ctes(
    f"""
    WITH points AS (
        SELECT geolocation_zip_code_prefix AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
        FROM silver_geolocation WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180),
    trips AS (
        SELECT items.*, sin(s.lat) * sin(c.lat) + cos(s.lat) * cos(c.lat) * cos(s.lng - c.lng) AS cosine
        FROM items
        LEFT JOIN points s ON s.prefix = seller_zip_code_prefix
        LEFT JOIN points c ON c.prefix = customer_zip_code_prefix
        WHERE order_delivered_customer_date IS NOT NULL)
    SELECT if(cosine IS NULL, -1, floor(6371 * acos(greatest(least(cosine, 1), -1)) / 250) * 250)::BIGINT
            AS band_start_km,
        count(*) AS item_rows,
        count(*) FILTER ({days_between("order_estimated_delivery_date", "order_delivered_customer_date")} > 0)
            AS late_item_rows,
        avg({days_between("order_purchase_timestamp", "order_delivered_customer_date")}) AS avg_delivery_days,
        avg(freight_value) AS avg_freight_value
    FROM trips GROUP BY 1
""",
    "geolocation",
    items=ORDER_ITEMS_ENRICHED,
)

LATE_DELIVERY_CAUSES = with_silver_ctes(
    """
    WITH arrived AS (
        SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
            order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 1 DAY AS is_late,
            bool_and(order_delivered_carrier_date > shipping_limit_date) AS shipped_late
        FROM silver_orders LEFT JOIN silver_order_items USING (order_id) GROUP BY order_id, 1, 2)
    SELECT order_purchase_month, count(*) AS arrived_orders, count(*) FILTER (is_late) AS late_orders,
        count(*) FILTER (is_late AND shipped_late) AS late_by_seller,
        count(*) FILTER (is_late AND NOT shipped_late) AS late_by_carrier,
        late_orders - late_by_seller - late_by_carrier AS late_by_unknown
    FROM arrived WHERE is_late IS NOT NULL GROUP BY 1
""",
    "orders",
    "order_items",
)

REVENUE_SEASONALITY = with_ctes(
    """
    WITH calendar AS (
        SELECT unnest(generate_series(min(order_purchase_date), max(order_purchase_date) + 28, INTERVAL 1 DAY))::DATE
                AS calendar_date,
            max(order_purchase_date) AS last_date
        FROM sales),
    days AS (
        SELECT calendar_date, calendar_date > last_date AS is_forecast,
            if(is_forecast, NULL, coalesce(total_payment_value, 0)) AS actual_revenue,
            dayofweek(calendar_date) AS weekday, calendar_date - last_date AS t
        FROM calendar LEFT JOIN sales ON calendar_date = order_purchase_date),
    weekdays AS (
        SELECT weekday, avg(t) AS mean_t, avg(actual_revenue) AS mean_revenue, sum(count(*)) OVER () AS history,
            sum(regr_sxy(actual_revenue, t)) OVER () / sum(regr_sxx(actual_revenue, t)) OVER () AS slope
        FROM days WHERE NOT is_forecast GROUP BY 1)
    SELECT calendar_date, is_forecast, actual_revenue,
        if(history >= 14, mean_revenue + slope * (t - mean_t), NULL) AS expected_revenue
    FROM days LEFT JOIN weekdays USING (weekday)
""",
    sales=DAILY_SALES,
)

EXACT_CUSTOMERS_BY_PERIOD = f"""
    SELECT grain, period, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS customers
    FROM (
        SELECT order_id, customer_unique_id, unnest(['day', 'month', 'year', 'all']) AS grain,
            unnest([order_purchase_date::VARCHAR, order_purchase_month, order_purchase_month[:4], 'all']) AS period
        FROM ({ORDER_FACTS}))
    GROUP BY 1, 2"""
