"""Reconciliation checks: mart totals against Silver, and order payments against item totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.functions.money import safe_divide, round_half_up, total
from marketlake.functions.sql import literal
from marketlake.operators.frames import aggregate, project, union_all
from marketlake.plans.facts import Facts

# Maps each checked mart column to the Silver table and aggregate that its sum should match.
SILVER_TOTALS = {
    "total_payment_value": ("payments", total("payment_value")),
    "product_revenue": ("order_items", total("price")),
    "review_count": ("reviews", "double(count(*))"),
}
CHECKED_COLUMNS = {
    "daily_sales": "total_payment_value",
    "monthly_revenue": "total_payment_value",
    "customer_lifetime_value": "total_payment_value",
    "product_performance": "product_revenue",
    "seller_performance": "product_revenue",
    "delivery_delay_analysis": "total_payment_value",
    "payment_behavior": "total_payment_value",
    "review_score_analysis": "review_count",
    "regional_sales": "total_payment_value",
}


def reconcile(
    load_mart: Callable[[str], DataFrame], load_silver: Callable[[str], DataFrame]
) -> DataFrame:
    """Compare mart totals with Silver. Dropped keys push `coverage` below 1; duplicate keys push it above 1."""
    mart_totals = union_all(
        aggregate(
            load_mart(mart),
            mart=literal(mart),
            measure=literal(column),
            mart_total=total(column),
        )
        for mart, column in CHECKED_COLUMNS.items()
    )
    silver_totals = union_all(
        aggregate(load_silver(table), measure=literal(column), silver_total=agg_expr)
        for column, (table, agg_expr) in SILVER_TOTALS.items()
    )
    joined = mart_totals.join(silver_totals, "measure")
    return project(
        joined,
        "mart",
        "measure",
        "mart_total",
        "silver_total",
        coverage=safe_divide("mart_total", "silver_total"),
    )


def find_payment_gaps(facts: Facts) -> DataFrame:
    """Return one row per order whose payments differ from its items plus freight by at least a cent."""
    gaps = project(
        facts.order_totals,
        "order_id",
        "order_status",
        "order_purchase_date",
        "item_total_value",
        "payment_value",
        gap=round_half_up("payment_value - item_total_value"),
    )
    return gaps.filter("gap != 0")
