"""DuckDB SQL for the expected results of ingesting the daily order extracts."""

from __future__ import annotations

from marketlake.queries.cleaning_sql import (
    ORDER_COLUMNS,
    with_dq_results,
    with_silver_ctes,
    filter_passed,
)
from marketlake.queries.common_sql import cells, with_ctes
from marketlake.queries.facts_sql import enrich_orders
from marketlake.queries.marts_sql import PERIOD_SALES

ORDER_SNAPSHOTS = filter_passed(
    with_dq_results(
        "orders",
        f"""
    SELECT DISTINCT ON (ingestion_date, order_id) ingestion_date, {ORDER_COLUMNS}
    FROM {cells("order_extracts")} ORDER BY ingestion_timestamp, file_row""",
    )
)

_DIFFERENCES = ", ".join(
    f"CASE WHEN n.{column} IS DISTINCT FROM o.{column} THEN '{column}' END"
    for column in (
        "customer_id",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_purchase_timestamp",
        "order_status",
    )
)

SNAPSHOT_CHANGES = with_ctes(
    f"""
    WITH steps AS (
        SELECT ingestion_date AS newer, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS older
        FROM (SELECT DISTINCT ingestion_date FROM order_extracts) QUALIFY older IS NOT NULL),
    n AS (FROM snapshots JOIN steps ON ingestion_date = newer),
    o AS (FROM snapshots JOIN steps ON ingestion_date = older)
    SELECT newer AS ingestion_date, order_id,
        CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        o.order_status AS old_status, n.order_status AS new_status,
        CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERENCES}) END AS changed_columns
    FROM n FULL JOIN o USING (newer, order_id)
    WHERE changed_columns IS DISTINCT FROM ''
""",
    snapshots=ORDER_SNAPSHOTS,
)

BATCH_PROFILE = f"""
    SELECT ingestion_timestamp, batch_id, column_name, total_rows, filled_rows, filled_rows / total_rows AS fill_rate,
        lag(fill_rate) OVER (PARTITION BY column_name ORDER BY ingestion_timestamp, batch_id) AS previous_fill_rate,
        filled_rows = 0 AND coalesce(previous_fill_rate, 0) > 0 AS went_missing
    FROM (
        SELECT ingestion_timestamp, batch_id, count(*) AS total_rows, count(COLUMNS('^(order|customer)_'))
        FROM {cells("order_extracts")} GROUP BY 1, 2)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS('^(order|customer)_')))"""

MERGED_ORDERS = with_silver_ctes(
    """
    SELECT DISTINCT ON (order_id) * EXCLUDE (file_row, ingestion_date), ingestion_date AS last_ingestion_date
    FROM (FROM silver_orders UNION ALL BY NAME FROM snapshots) ORDER BY ingestion_date DESC NULLS LAST
""",
    "orders",
    snapshots=ORDER_SNAPSHOTS,
)

REFRESHED_DAILY_SALES = with_silver_ctes(
    f"""
    WITH touched AS (
        SELECT order_purchase_timestamp::DATE
        FROM (FROM silver_orders UNION ALL BY NAME FROM merged) SEMI JOIN snapshots USING (order_id))
    SELECT order_purchase_date, {PERIOD_SALES}, order_purchase_date IN (FROM touched) AS refreshed
    FROM ({enrich_orders("FROM merged")}) GROUP BY 1
""",
    "orders",
    snapshots=ORDER_SNAPSHOTS,
    merged=MERGED_ORDERS,
)

RECHECKED_ORPHANS = with_silver_ctes(
    """
    WITH early AS (SELECT order_id FROM silver_orders SEMI JOIN silver_customers USING (customer_id)),
    late AS (FROM early UNION SELECT order_id FROM snapshots SEMI JOIN silver_customers USING (customer_id)),
    children(table_name, order_id, order_rule, other_rule) AS (
        SELECT 'order_items', order_id, 'DQ-ITM-006',
            CASE WHEN product_id NOT IN (SELECT product_id FROM silver_products) THEN 'DQ-ITM-007'
                WHEN seller_id NOT IN (SELECT seller_id FROM silver_sellers) THEN 'DQ-ITM-008' END
        FROM silver_order_items
        UNION ALL SELECT 'payments', order_id, 'DQ-PAY-005', NULL FROM silver_payments
        UNION ALL SELECT 'reviews', order_id, 'DQ-REV-004', NULL FROM silver_reviews),
    judged AS (
        SELECT table_name, order_id, if(order_id IN (FROM early), other_rule, order_rule) AS old_rule_id,
            if(order_id IN (FROM late), coalesce(other_rule, 'released'), order_rule) AS outcome
        FROM children)
    SELECT *, count(*) AS row_count FROM judged WHERE old_rule_id IS NOT NULL GROUP BY ALL
""",
    "customers",
    "orders",
    "order_items",
    "products",
    "sellers",
    "payments",
    "reviews",
    snapshots=ORDER_SNAPSHOTS,
)
