"""The report's measures, rankings and tables in DuckDB SQL."""

from __future__ import annotations

from marketlake.queries import marts_sql as marts
from marketlake.queries.cleaning_sql import SILVER
from marketlake.queries.common_sql import round_half_up, money_sum, union, with_ctes
from marketlake.queries.facts_sql import ORDER_FACTS


def _build_sales_kpis(date_filter: str = "true") -> str:
    return f"""
        SELECT sum(total_payment_value) AS total_revenue, sum(product_revenue) AS product_revenue,
            sum(freight_revenue) AS freight_revenue, sum(total_orders)::BIGINT AS total_orders,
            sum(delivered_orders)::BIGINT AS delivered_orders, sum(items_sold)::BIGINT AS total_items_sold,
            total_revenue / sum(total_orders) AS average_order_value,
            sum(delivered_orders) / sum(total_orders) AS delivery_completion_rate,
            sum(freight_revenue) / nullif(sum(product_revenue + freight_revenue), 0) AS freight_share
        FROM ({marts.DAILY_SALES}) WHERE {date_filter}"""


def _build_customer_kpis(
    date_filter: str = "true", state_filter: str = "true", repeat_filter: str = "true"
) -> str:
    return f"""
        SELECT unique_customers,
            (SELECT total_revenue FROM ({_build_sales_kpis(date_filter)})) / unique_customers AS revenue_per_customer,
            repeat_customers, repeat_customers / unique_customers AS repeat_customer_rate,
            top_customer_clv, median_customer_clv
        FROM (
            SELECT nullif(count(*) FILTER ({repeat_filter}), 0) AS unique_customers,
                nullif(count(*) FILTER (repeat_customer_flag), 0) AS repeat_customers,
                max(total_payment_value) FILTER ({repeat_filter}) AS top_customer_clv,
                median(total_payment_value) FILTER ({repeat_filter}) AS median_customer_clv
            FROM ({marts.CUSTOMER_LIFETIME_VALUE}) WHERE {state_filter})"""


def _build_delivery_kpis(state_filter: str = "true") -> str:
    return f"""
        SELECT sum(late_orders)::BIGINT AS late_orders, sum(delivered_orders)::BIGINT AS regional_delivered_orders,
            sum(late_orders) / nullif(sum(delivered_orders), 0) AS late_delivery_rate,
            avg(avg_delivery_days) AS average_delivery_days
        FROM ({marts.REGIONAL_SALES}) WHERE {state_filter}"""


def _build_catalog_kpis(
    product_filter: str = "true", seller_filter: str = "true"
) -> str:
    return f"""
        SELECT product_count, seller_count, average_seller_revenue, average_product_price
        FROM (
            SELECT nullif(count(DISTINCT product_id), 0) AS product_count, avg(avg_item_price) AS average_product_price
            FROM ({marts.PRODUCT_PERFORMANCE}) WHERE {product_filter})
        POSITIONAL JOIN (
            SELECT nullif(count(DISTINCT seller_id), 0) AS seller_count, avg(product_revenue) AS average_seller_revenue
            FROM ({marts.SELLER_PERFORMANCE}) WHERE {seller_filter})"""


def _build_payment_kpis(payment_filter: str = "true") -> str:
    return f"""
        SELECT sum(payment_records)::BIGINT AS payment_records, sum(total_orders)::BIGINT AS payment_orders,
            avg(avg_payment_value) AS average_payment_value
        FROM ({marts.PAYMENT_BEHAVIOR}) WHERE {payment_filter}"""


def _build_review_kpis(score_filter: str = "true") -> str:
    return f"""
        SELECT (SELECT avg(avg_review_score) FROM ({marts.MONTHLY_REVENUE})) AS average_review_score,
            (sum(review_count) FILTER (review_score = 5))::BIGINT AS five_star_reviews,
            (sum(review_count) FILTER ({score_filter}))::BIGINT AS total_reviews,
            five_star_reviews / total_reviews AS five_star_review_rate
        FROM ({marts.REVIEW_SCORE_ANALYSIS})"""


KPI_SALES = _build_sales_kpis()
KPI_CUSTOMERS = _build_customer_kpis()
KPI_DELIVERY = _build_delivery_kpis()
KPI_CATALOG = _build_catalog_kpis()
KPI_PAYMENTS = _build_payment_kpis()
KPI_REVIEWS = _build_review_kpis()

_DATE_FILTER = "order_purchase_date BETWEEN '2024-01-01' AND '2024-06-30'"
_STATE_FILTER = "customer_state IN ('SP', 'RJ', 'MG')"

SLICED_MEASURES = union(
    *(
        f"FROM (SELECT COLUMNS(*)::DOUBLE FROM ({query})) UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(*)))"
        for query in (
            _build_sales_kpis(_DATE_FILTER),
            _build_customer_kpis(
                _DATE_FILTER, _STATE_FILTER, "NOT repeat_customer_flag"
            ),
            _build_delivery_kpis(_STATE_FILTER),
            _build_catalog_kpis(
                "product_category_name_english != 'unknown'", "seller_state = 'SP'"
            ),
            _build_payment_kpis(
                "payment_type = 'credit_card' AND installment_bucket IN ('2-3', '4-6')"
            ),
            _build_review_kpis("review_score <= 3"),
        )
    )
)

CUSTOMER_MEASURES_BY_SLICE = with_ctes(
    """
    WITH slices AS (
        SELECT coalesce(state, 'all') AS state_slice, coalesce(repeat_customer_flag::VARCHAR, 'all') AS repeat_slice,
            count(*) AS unique_customers, max(total_payment_value) AS top_customer_clv,
            median(total_payment_value) AS median_customer_clv
        FROM (SELECT *, coalesce(customer_state, 'unknown') AS state FROM persons)
        GROUP BY CUBE (state, repeat_customer_flag) HAVING count(*) > 0)
    SELECT s.state_slice, s.repeat_slice, s.unique_customers, r.unique_customers AS repeat_customers,
        r.unique_customers / s.unique_customers AS repeat_customer_rate, s.top_customer_clv, s.median_customer_clv
    FROM slices s LEFT JOIN slices r ON r.state_slice = s.state_slice AND r.repeat_slice = 'true'
""",
    persons=marts.CUSTOMER_LIFETIME_VALUE,
)

RANK_STATES = f"""
    SELECT customer_state, {money_sum("total_payment_value")} AS revenue,
        dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
    FROM ({marts.REGIONAL_SALES}) GROUP BY 1"""

RANK_SELLERS = f"""
    SELECT seller_id, seller_state, product_revenue AS revenue,
        dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
        dense_rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS rank_in_state
    FROM ({marts.SELLER_PERFORMANCE})"""

RANK_CATEGORIES = f"""
    SELECT product_category_name_english, {money_sum("product_revenue")} AS revenue,
        dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
    FROM ({marts.PRODUCT_PERFORMANCE}) GROUP BY 1"""

MONTHLY_GROWTH = with_ctes(
    """
    SELECT m.order_purchase_month, m.total_payment_value, m.unique_customers, m.avg_order_value,
        m.total_payment_value / nullif(p.total_payment_value, 0) - 1 AS revenue_growth,
        m.unique_customers / nullif(p.unique_customers, 0) - 1 AS customer_growth,
        m.avg_order_value / nullif(p.avg_order_value, 0) - 1 AS order_value_growth,
        m.total_payment_value = (SELECT max(total_payment_value) FROM months) AS is_strongest_month
    FROM months m
    LEFT JOIN months p ON p.order_purchase_month = strftime((m.order_purchase_month || '-01')::DATE - 1, '%Y-%m')
""",
    months=marts.MONTHLY_REVENUE,
)

CLV_HISTOGRAM = f"""
    SELECT floor(total_payment_value)::BIGINT // 50 * 50 AS bin_start, bin_start + 50 AS bin_end, count(*) AS customers,
        {money_sum("total_payment_value")} AS total_payment_value
    FROM ({marts.CUSTOMER_LIFETIME_VALUE}) GROUP BY 1"""

REVENUE_SHARE = f"""
    SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY dimension), 0) AS revenue_share
    FROM (
        SELECT 'category' AS dimension, product_category_name_english AS member, {money_sum("product_revenue")} AS revenue
        FROM ({marts.PRODUCT_PERFORMANCE}) GROUP BY 2
        UNION ALL
        SELECT 'payment_type', payment_type, {money_sum("total_payment_value")}
        FROM ({marts.PAYMENT_BEHAVIOR}) GROUP BY 2)"""


def _pivot_order_counts(column: str, values: str) -> str:
    return ", ".join(
        f"coalesce(sum(total_orders) FILTER ({column} = '{value}'), 0)::BIGINT AS {value}"
        for value in values.split()
    )


DELAY_CROSSTAB = f"""
    SELECT customer_state,
        {_pivot_order_counts("delay_status", "on_time_or_early late_1_3_days late_4_7_days late_8_plus_days")},
        sum(total_orders)::BIGINT AS total_orders
    FROM ({marts.DELIVERY_DELAY_ANALYSIS}) GROUP BY 1"""

INSTALLMENT_CROSSTAB = f"""
    SELECT installment_bucket,
        list_position(['1', '2-3', '4-6', '7-12', '13+'], installment_bucket)::BIGINT AS bucket_order,
        {_pivot_order_counts("payment_type", "boleto credit_card debit_card not_defined voucher")},
        sum(total_orders)::BIGINT AS total_orders
    FROM ({marts.PAYMENT_BEHAVIOR}) GROUP BY 1"""

REGIONAL_DRILLDOWN = f"""
    SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
            AS drill_level,
        customer_state, customer_city, sum(total_orders)::BIGINT AS total_orders,
        sum(delivered_orders)::BIGINT AS delivered_orders, sum(late_orders)::BIGINT AS late_orders,
        sum(unique_customers)::BIGINT AS unique_customers, {money_sum("total_payment_value")} AS total_payment_value,
        sum(total_payment_value) / sum(total_orders) AS avg_order_value, avg(avg_review_score) AS avg_review_score,
        100 * sum(late_orders) / nullif(sum(delivered_orders), 0) AS late_order_rate_pct
    FROM ({marts.REGIONAL_SALES}) GROUP BY ROLLUP (customer_state, customer_city) HAVING count(*) > 0"""

_SILVER_TOTALS = {
    "total_payment_value": f"SELECT {money_sum('payment_value')} FROM ({SILVER['payments']})",
    "product_revenue": f"SELECT {money_sum('price')} FROM ({SILVER['order_items']})",
    "review_count": f"SELECT count(*)::DOUBLE FROM ({SILVER['reviews']})",
}
_RECONCILED_COLUMNS = {
    **dict.fromkeys(marts.MARTS, "total_payment_value"),
    "product_performance": "product_revenue",
    "seller_performance": "product_revenue",
    "review_score_analysis": "review_count",
}

MART_RECONCILIATION = with_ctes(
    "SELECT *, mart_total / nullif(silver_total, 0) AS coverage FROM totals",
    totals=union(
        *(
            f"""SELECT '{mart}' AS mart, '{column}' AS measure, {money_sum(column)} AS mart_total,
            ({_SILVER_TOTALS[column]}) AS silver_total
        FROM ({marts.MARTS[mart]})"""
            for mart, column in _RECONCILED_COLUMNS.items()
        )
    ),
)

PAYMENT_GAPS = f"""
    SELECT DISTINCT order_id, order_status, order_purchase_date, item_total_value, payment_value,
        {round_half_up("payment_value - item_total_value")} AS gap
    FROM ({ORDER_FACTS}) WHERE gap != 0"""
