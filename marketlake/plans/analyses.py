"""Standard analytical queries over the marts.

Amounts are rounded to two decimal places before sorting, and every sort uses the result's key as a deterministic
tiebreaker. Rollups sum the mart's counts and take unweighted means of its averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions.money import mean, round_half_up, total
from marketlake.operators.frames import aggregate, project
from marketlake.operators.ordering import with_sort_position, with_running_total, top_k
from marketlake.plans.marts import DELAY_BUCKETS, INSTALLMENT_BUCKETS


def _round_columns(*columns: str, **derived: str) -> dict[str, str]:
    return {
        name: round_half_up(expr)
        for name, expr in {**dict(zip(columns, columns)), **derived}.items()
    }


def monthly_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Return monthly revenue, orders, order value and review score in chronological order."""
    months = project(
        monthly_revenue,
        "order_purchase_month",
        "total_orders",
        "delivered_orders",
        **_round_columns(total_revenue="total_payment_value"),
        **_round_columns(
            "product_revenue",
            "freight_revenue",
            "avg_order_value",
            "revenue_per_customer",
            "avg_review_score",
        ),
    )
    return with_sort_position(months, ["order_purchase_month"])


def top_days(daily_sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top days by revenue."""
    days = project(
        daily_sales,
        "order_purchase_date",
        "total_orders",
        "unique_customers",
        **_round_columns(
            total_revenue="total_payment_value", avg_order_value="avg_order_value"
        ),
    )
    return top_k(days, ["total_revenue DESC", "order_purchase_date"], limit)


def top_customers(customer_lifetime_value: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top customers by lifetime value."""
    customers = project(
        customer_lifetime_value,
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "delivered_orders",
        "total_items",
        **_round_columns(lifetime_value="total_payment_value"),
        **_round_columns("avg_order_value", "avg_review_score"),
        repeat_customer_flag="repeat_customer_flag",
    )
    return top_k(customers, ["lifetime_value DESC", "customer_unique_id"], limit)


def clv_by_state(customer_lifetime_value: DataFrame) -> DataFrame:
    """Aggregate customers, repeat customers and lifetime value by state. Null states form their own group."""
    states = aggregate(
        customer_lifetime_value,
        ["customer_state"],
        customers="count(*)",
        repeat_customers="count_if(repeat_customer_flag)",
        **_round_columns(
            total_lifetime_value=total("total_payment_value"),
            avg_lifetime_value=mean("total_payment_value"),
            avg_orders_per_customer="avg(total_orders)",
        ),
    )
    return with_sort_position(states, ["total_lifetime_value DESC", "customer_state"])


def top_sellers(seller_performance: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top sellers by product revenue."""
    sellers = project(
        seller_performance,
        "seller_id",
        "seller_state",
        "seller_city",
        "total_orders",
        "total_items_sold",
        "unique_products",
        "unique_customers",
        **_round_columns(
            "product_revenue", "freight_revenue", "total_value", "avg_item_price"
        ),
    )
    return top_k(sellers, ["product_revenue DESC", "seller_id"], limit)


def sellers_by_state(seller_performance: DataFrame) -> DataFrame:
    """Aggregate sellers, orders and revenue by seller state.

    No data quality rule limits the cardinality of `seller_state`, so sort positions are computed in parallel.
    """
    states = aggregate(
        seller_performance,
        ["seller_state"],
        sellers="count(*)",
        total_orders="sum(total_orders)",
        **_round_columns(
            product_revenue=total("product_revenue"),
            avg_orders_per_seller="avg(total_orders)",
        ),
    )
    ranked_states = with_running_total(
        states, "sort_position", "1", ["product_revenue DESC", "seller_state"]
    )
    return project(ranked_states, "sort_position", *states.columns)


def top_categories(product_performance: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top categories by revenue. An order is counted once per product it contains."""
    categories = aggregate(
        product_performance,
        ["product_category_name_english"],
        products="count(DISTINCT product_id)",
        total_orders="sum(total_orders)",
        total_items_sold="sum(total_items_sold)",
        **_round_columns(
            product_revenue=total("product_revenue"),
            freight_revenue=total("freight_revenue"),
            avg_item_price="avg(avg_item_price)",
        ),
    )
    return top_k(
        categories, ["product_revenue DESC", "product_category_name_english"], limit
    )


def top_products(product_performance: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top products by revenue. A product with two English category names can appear twice."""
    products = project(
        product_performance,
        "product_id",
        "product_category_name_english",
        "total_orders",
        "total_items_sold",
        "unique_sellers",
        **_round_columns("product_revenue", "avg_item_price"),
    )
    return top_k(
        products,
        ["product_revenue DESC", "product_id", "product_category_name_english"],
        limit,
    )


def review_patterns(review_score_analysis: DataFrame) -> DataFrame:
    """Return order value, delivery time and late delivery metrics by ascending review score."""
    scores = project(
        review_score_analysis,
        "review_score",
        "has_comment",
        "review_count",
        "total_orders",
        **_round_columns("avg_payment_value", "avg_delivery_days", "avg_delay_days"),
        late_orders="late_orders",
        late_order_rate_pct="late_order_rate_pct",
    )
    return with_sort_position(scores, ["review_score", "has_comment"])


def worst_delays(delivery_delay_analysis: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top (state, delay bucket) groups by late order rate, then by order count."""
    groups = project(
        delivery_delay_analysis,
        "customer_state",
        "delay_status",
        "total_orders",
        "late_orders",
        "late_order_rate_pct",
        **_round_columns("avg_delivery_days", "avg_delay_days", "avg_review_score"),
    )
    order_by = [
        "late_order_rate_pct DESC",
        "total_orders DESC",
        "customer_state",
        DELAY_BUCKETS.position("delay_status"),
    ]
    return top_k(groups, order_by, limit)


def installment_mix(payment_behavior: DataFrame) -> DataFrame:
    """Rank (payment type, installment bucket) groups by total payment value."""
    groups = project(
        payment_behavior,
        "payment_type",
        "installment_bucket",
        "payment_records",
        "total_orders",
        **_round_columns(
            "total_payment_value",
            "avg_payment_value",
            "avg_installments",
            "avg_review_score",
        ),
    )
    order_by = [
        "total_payment_value DESC",
        "payment_type",
        INSTALLMENT_BUCKETS.position("installment_bucket"),
    ]
    return with_sort_position(groups, order_by)


def payment_mix(payment_behavior: DataFrame) -> DataFrame:
    """Aggregate orders and payment value by payment type. An order is counted once per installment bucket it uses."""
    payment_types = aggregate(
        payment_behavior,
        ["payment_type"],
        total_orders="sum(total_orders)",
        **_round_columns(
            total_payment_value=total("total_payment_value"),
            avg_payment_value="avg(avg_payment_value)",
        ),
    )
    return with_sort_position(
        payment_types, ["total_payment_value DESC", "payment_type"]
    )


def sales_by_state(regional_sales: DataFrame) -> DataFrame:
    """Roll up city sales by state. A customer with orders in two cities is counted twice."""
    states = aggregate(
        regional_sales,
        ["customer_state"],
        cities="count(customer_city)",
        total_orders="sum(total_orders)",
        delivered_orders="sum(delivered_orders)",
        unique_customers="sum(unique_customers)",
        **_round_columns(
            total_payment_value=total("total_payment_value"),
            avg_order_value="avg(avg_order_value)",
            avg_review_score="avg(avg_review_score)",
            avg_delivery_days="avg(avg_delivery_days)",
        ),
    )
    return with_sort_position(states, ["total_payment_value DESC", "customer_state"])


def top_cities(regional_sales: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top cities by revenue. Cities with the same name in different states are ranked separately."""
    cities = project(
        regional_sales,
        "customer_state",
        "customer_city",
        "total_orders",
        "unique_customers",
        **_round_columns("total_payment_value", "avg_order_value"),
        late_order_rate_pct="late_order_rate_pct",
    )
    return top_k(
        cities, ["total_payment_value DESC", "customer_state", "customer_city"], limit
    )
