"""DuckDB SQL for the expected output of the Gold job, published views and report."""

from __future__ import annotations

from marketlake.queries import analyses_sql, reports_sql
from marketlake.queries.common_sql import union
from marketlake.queries.marts_sql import MARTS

MART_SIZES = union(
    *(
        f"""SELECT '{name}' AS table_name, count(*) AS rows_written, coalesce(sum(total_orders), 0)::BIGINT AS orders_total,
        'SUCCESS' AS status
    FROM ({query})"""
        for name, query in MARTS.items()
    )
)

FILLED_MART_COLUMNS = union(
    *(
        f"""SELECT '{name}' AS view_name, column_name, row_count, filled_rows
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE row_count)))"""
        for name, query in MARTS.items()
    )
)

REPORT_DATASETS = {
    "kpi_sales": reports_sql.KPI_SALES,
    "kpi_customers": reports_sql.KPI_CUSTOMERS,
    "kpi_delivery": reports_sql.KPI_DELIVERY,
    "kpi_catalog": reports_sql.KPI_CATALOG,
    "kpi_payments": reports_sql.KPI_PAYMENTS,
    "kpi_reviews": reports_sql.KPI_REVIEWS,
    "rank_states": reports_sql.RANK_STATES,
    "rank_sellers": reports_sql.RANK_SELLERS,
    "rank_categories": reports_sql.RANK_CATEGORIES,
    "monthly_growth": reports_sql.MONTHLY_GROWTH,
    "clv_histogram": reports_sql.CLV_HISTOGRAM,
    "revenue_share": reports_sql.REVENUE_SHARE,
    "delay_crosstab": reports_sql.DELAY_CROSSTAB,
    "installment_crosstab": reports_sql.INSTALLMENT_CROSSTAB,
    "regional_drilldown": reports_sql.REGIONAL_DRILLDOWN,
    "top_customers": analyses_sql.TOP_CUSTOMERS,
    "top_sellers": analyses_sql.TOP_SELLERS,
    "top_cities": analyses_sql.TOP_CITIES,
}

REPORT_DATASET_SIZES = union(
    *(
        f"SELECT '{name}' AS dataset, count(*) AS rows_written FROM ({query})"
        for name, query in REPORT_DATASETS.items()
    )
)

_SAVED_FILTERS = {
    "customer_lifetime_value": "customer_state IN ('SP', 'RJ', 'MG') AND NOT repeat_customer_flag",
    "product_performance": "product_category_name_english != 'unknown'",
    "seller_performance": "seller_state = 'SP'",
    "delivery_delay_analysis": "delay_status IN ('late_4_7_days', 'late_8_plus_days')",
    "payment_behavior": "payment_type = 'credit_card' AND installment_bucket IN ('2-3', '4-6')",
    "regional_sales": "customer_state IN ('SP', 'RJ', 'MG')",
}


def _unpivot_sliced_report(
    dataset: str, key_columns: str, label_columns: str = ""
) -> str:
    query = REPORT_DATASETS[dataset]
    for mart, predicate in _SAVED_FILTERS.items():
        query = query.replace(MARTS[mart], f"FROM ({MARTS[mart]}) WHERE {predicate}")
    row_key = " || '|' || ".join(f"concat({key})" for key in key_columns.split())
    numeric_columns = f"COLUMNS(* EXCLUDE ({', '.join([*key_columns.split(), *label_columns.split()])}))::DOUBLE"
    return f"""
        FROM (SELECT '{dataset}' AS dataset, {row_key} AS row_key, {numeric_columns} FROM ({query}))
        UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_key))))"""


SLICED_REPORT_CELLS = union(
    _unpivot_sliced_report("clv_histogram", "bin_start"),
    _unpivot_sliced_report("revenue_share", "dimension member"),
    _unpivot_sliced_report("delay_crosstab", "customer_state"),
    _unpivot_sliced_report("installment_crosstab", "installment_bucket"),
    _unpivot_sliced_report(
        "regional_drilldown", "drill_level customer_state customer_city"
    ),
    _unpivot_sliced_report(
        "top_customers",
        "customer_unique_id",
        "customer_state customer_city first_order_date last_order_date repeat_customer_flag",
    ),
    _unpivot_sliced_report("top_sellers", "seller_id", "seller_state seller_city"),
    _unpivot_sliced_report("top_cities", "customer_state customer_city"),
)
