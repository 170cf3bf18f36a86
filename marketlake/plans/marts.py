"""The nine Gold marts.

Orders of every status are included, and unpaid orders have a value of 0. Except in `product_performance`, rows with
a null grouping key are dropped, so totals differ between marts; `reconcile` reports the differences.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.buckets import Buckets
from marketlake.functions.money import (
    exact_sum,
    mean,
    percentage,
    safe_divide,
    round_half_even,
    total,
)
from marketlake.operators.dedup import flag_one_row_per_key
from marketlake.operators.frames import aggregate, with_columns, project, merge_on_keys
from marketlake.operators.joins import lookup
from marketlake.plans.facts import CATEGORY, Facts
from marketlake.registry import Registry

# Reporting buckets for delivery delay in days and for installment count.
DELAY_BUCKETS = Buckets(
    above=-10_000,
    up_to={
        "on_time_or_early": 0,
        "late_1_3_days": 3,
        "late_4_7_days": 7,
        "late_8_plus_days": 10_000,
    },
)
INSTALLMENT_BUCKETS = Buckets(
    above=0, up_to={"1": 1, "2-3": 3, "4-6": 6, "7-12": 12, "13+": 10_000}
)

_ORDER_COUNT = "count(DISTINCT order_id)"
_CUSTOMER_COUNT = "count(DISTINCT customer_unique_id)"
_DELIVERED_COUNT = "count_if(is_delivered)"
_LATE_COUNT = "count_if(is_late_delivery)"
_REVIEW_SCORE = "avg(avg_review_score)"

_ORDER_VALUES = {
    "total_payment_value": total("payment_value"),
    "avg_order_value": mean("payment_value"),
}
_PERIOD_SALES = {
    "delivered_orders": _DELIVERED_COUNT,
    "unique_customers": _CUSTOMER_COUNT,
    "items_sold": "sum(items_sold)",
    "product_revenue": total("product_revenue"),
    "freight_revenue": total("freight_revenue"),
    **_ORDER_VALUES,
}
_ITEM_SALES = {
    "total_items_sold": "count(order_item_id)",
    "product_revenue": total("price"),
    "freight_revenue": total("freight_value"),
    "total_value": total("item_total_value"),
    "avg_item_price": mean("price"),
}


@dataclass(frozen=True)
class Mart:
    """A Gold table definition: its build function and output sort order.

    `tables` lists its upstream Silver tables; if omitted, the mart is assumed to depend on all of them.
    `shared_facts` lists the facts it reads from `Facts.SHAREABLE`. A mart with `opaque_ids` can be built from packed
    IDs: it only joins, groups and counts them, returns them unaliased and sorts on them by plain column name.
    """

    name: str
    build: Callable[[Facts], DataFrame]
    order: Sequence[str] = ()
    tables: frozenset[str] | None = None
    shared_facts: Sequence[str] = Facts.SHARED
    opaque_ids: bool = False

    def depends_on(self, table: str) -> bool:
        return self.tables is None or table in self.tables


def _aggregate_non_null_keys(
    df: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    return aggregate(
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys, **measures
    )


def _count_distinct_orders(df: DataFrame, flag_column: str) -> str:
    """Build a distinct order count expression, using `flag_column` if present and `order_id` otherwise."""
    return f"count_if({flag_column})" if flag_column in df.columns else _ORDER_COUNT


def _with_distinct_order_flag(
    facts: Facts, table: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag one row per order and group as `counts_for_group` if `table` is co-located by `order_id`."""
    is_colocated = facts.keeps_together(table, "order_id")
    return (
        with_columns(df, counts_for_group=flag_one_row_per_key(["order_id", *keys]))
        if is_colocated
        else df
    )


def _aggregate_with_unique_customers(
    facts: Facts, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate `order_figures` by `keys`. `measures` must include `unique_customers`.

    With a distinct count in the same aggregation, Spark shuffles all other measures once per customer. If the fact
    is cached, the distinct count runs in a separate pass to avoid this.
    """
    if not facts.is_cached("order_figures"):
        return aggregate(facts.order_figures, keys, **measures)
    other_measures = {
        name: measure
        for name, measure in measures.items()
        if name != "unique_customers"
    }
    customer_counts = aggregate(
        facts.order_figures, keys, unique_customers=measures["unique_customers"]
    )
    return project(
        merge_on_keys(
            [aggregate(facts.order_figures, keys, **other_measures), customer_counts],
            keys,
        ),
        *keys,
        *measures,
    )


def _aggregate_by_period(
    facts: Facts, period_column: str, /, **measures: str
) -> DataFrame:
    """Aggregate the order count and `measures` by period.

    Orders are counted before the customer join can fan out. A second distinct count would triple the shuffled rows.
    """
    order_counts = aggregate(facts.orders, [period_column], total_orders="count(*)")
    sales = _aggregate_with_unique_customers(facts, [period_column], **measures)
    return project(
        sales.join(order_counts, period_column, "left"),
        period_column,
        "total_orders",
        *measures,
    )


def _aggregate_product_sales(facts: Facts) -> DataFrame:
    """Aggregate sales by product.

    Reuses the cached `seller_product_sales` when possible, as a distinct seller count shuffles every partial sum
    once per seller.
    """
    if (
        facts.is_cached("seller_product_sales")
        and "product_orders" in facts.seller_product_sales.columns
    ):
        return aggregate(
            facts.seller_product_sales,
            ["product_id"],
            total_orders="sum(product_orders)",
            total_items_sold="sum(units)",
            product_revenue=total("price"),
            freight_revenue=total("freight"),
            total_value=total("value"),
            avg_item_price=safe_divide(exact_sum("price"), "sum(priced)"),
            unique_sellers="count(seller_id)",
        )
    return aggregate(
        facts.order_lines,
        ["product_id"],
        total_orders=_count_distinct_orders(facts.order_lines, "counts_for_product"),
        **_ITEM_SALES,
        unique_sellers="count(DISTINCT seller_id)",
    )


def daily_sales(facts: Facts) -> DataFrame:
    """Aggregate orders, customers and revenue by purchase date, including orders with no matching customer."""
    return _aggregate_by_period(facts, "order_purchase_date", **_PERIOD_SALES)


def monthly_revenue(facts: Facts) -> DataFrame:
    """Aggregate orders, customers, revenue and review scores by purchase month.

    Built from orders rather than `daily_sales` because distinct customer counts are not additive.
    """
    months = _aggregate_by_period(
        facts, "order_purchase_month", **_PERIOD_SALES, avg_review_score=_REVIEW_SCORE
    )
    return with_columns(
        months,
        revenue_per_customer=round_half_even(
            safe_divide("total_payment_value", "unique_customers")
        ),
    )


def customer_lifetime_value(facts: Facts) -> DataFrame:
    """Aggregate orders and total payment value by unique customer.

    State and city each take the first non-null value in source row order, not date order.
    """

    def build_first_non_null_expr(column: str) -> str:
        return f"min_by({column}, CASE WHEN {column} IS NOT NULL THEN struct(order_row, customer_row) END)"

    customers = _aggregate_non_null_keys(
        facts.order_figures,
        ["customer_unique_id"],
        customer_state=build_first_non_null_expr("customer_state"),
        customer_city=build_first_non_null_expr("customer_city"),
        first_order_date="min(order_purchase_date)",
        last_order_date="max(order_purchase_date)",
        total_orders=_count_distinct_orders(facts.order_figures, "counts_for_person"),
        delivered_orders=_DELIVERED_COUNT,
        total_items="sum(items_sold)",
        **_ORDER_VALUES,
        avg_review_score=_REVIEW_SCORE,
    )
    return with_columns(customers, repeat_customer_flag="total_orders > 1")


def product_performance(facts: Facts) -> DataFrame:
    """Aggregate orders, units and revenue by sold product and category.

    Sales are pre-aggregated so that high-volume products do not skew the category join. If a product's category is
    translated twice to the same name, its units and amounts are double-counted.
    """
    sales = _aggregate_product_sales(facts)
    categorized_sales = with_columns(
        sales.join(facts.product_dim, "product_id", "left"),
        product_category_name_english=CATEGORY,
    )
    return aggregate(
        categorized_sales,
        ["product_id", "product_category_name", "product_category_name_english"],
        total_orders="max(total_orders)",
        total_items_sold="sum(total_items_sold)",
        product_revenue=total("product_revenue"),
        freight_revenue=total("freight_revenue"),
        total_value=total("total_value"),
        avg_item_price="max(avg_item_price)",
        unique_sellers="max(unique_sellers)",
    )


def seller_performance(facts: Facts) -> DataFrame:
    """Aggregate orders, revenue, and distinct products and customers for sellers with a non-null city and state.

    Sales are pre-aggregated before the product and seller joins to avoid shuffling items on a hot key. Duplicate
    category translations multiply a product's units and amounts but do not affect distinct counts.
    """
    duplicate_products = aggregate(
        facts.product_dim, ["product_id"], copies="count(*)"
    ).filter("copies > 1")
    sales = aggregate(
        with_columns(
            lookup(facts.seller_product_sales, duplicate_products, "product_id"),
            copies="coalesce(copies, 1)",
        ),
        ["seller_id"],
        total_items_sold="sum(units * copies)",
        product_revenue=total("price * copies"),
        freight_revenue=total("freight * copies"),
        total_value=total("value * copies"),
        avg_item_price=safe_divide(exact_sum("price * copies"), "sum(priced * copies)"),
        unique_products="count(product_id)",
    )
    order_count_expr = _count_distinct_orders(facts.order_lines, "counts_for_seller")
    distinct_counts = aggregate(
        facts.order_lines,
        ["seller_id"],
        total_orders=order_count_expr,
        unique_customers=_CUSTOMER_COUNT,
    )
    sellers_with_location = facts.sellers.filter(
        "seller_city IS NOT NULL AND seller_state IS NOT NULL"
    )
    columns = [
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        *sales.columns[1:],
        "unique_customers",
    ]
    return project(
        sales.join(distinct_counts, "seller_id", "left").join(
            sellers_with_location, "seller_id"
        ),
        *columns,
    )


def delivery_delay_analysis(facts: Facts) -> DataFrame:
    """Aggregate orders with a delivery date by state and delay bucket, regardless of order status."""
    groups = _aggregate_non_null_keys(
        with_columns(
            facts.order_figures, delay_status=DELAY_BUCKETS.label("delivery_delay_days")
        ),
        ["customer_state", "delay_status"],
        total_orders=_count_distinct_orders(facts.order_figures, "counts_for_state"),
        late_orders=_LATE_COUNT,
        avg_delivery_days="avg(delivery_days)",
        avg_estimated_delivery_days="avg(estimated_delivery_days)",
        avg_delay_days="avg(delivery_delay_days)",
        avg_review_score=_REVIEW_SCORE,
        total_payment_value=total("payment_value"),
    )
    return with_columns(
        groups, late_order_rate_pct=percentage("late_orders", "total_orders")
    )


def payment_behavior(facts: Facts) -> DataFrame:
    """Aggregate payments by type and installment bucket. Averages are per payment, not per order."""
    keys = ["payment_type", "installment_bucket"]
    payments = with_columns(
        facts.payments_with_order,
        installment_bucket=INSTALLMENT_BUCKETS.label("payment_installments"),
    )
    payments = _with_distinct_order_flag(facts, "payments", payments, keys)
    return _aggregate_non_null_keys(
        payments,
        keys,
        payment_records="count(order_id)",
        total_orders=_count_distinct_orders(payments, "counts_for_group"),
        total_payment_value=total("payment_value"),
        avg_payment_value=mean("payment_value"),
        avg_installments="avg(payment_installments)",
        avg_review_score=_REVIEW_SCORE,
    )


def review_score_analysis(facts: Facts) -> DataFrame:
    """Aggregate order value and delivery metrics by review score and comment flag.

    Late deliveries are counted per review but divided by distinct orders, so the late order rate can exceed 100%.
    """
    keys = ["review_score", "has_comment"]
    reviews = _with_distinct_order_flag(
        facts, "reviews", facts.reviews_with_order, keys
    )
    groups = aggregate(
        reviews,
        keys,
        review_count="count(*)",
        total_orders=_count_distinct_orders(reviews, "counts_for_group"),
        avg_payment_value=mean("payment_value"),
        avg_delivery_days="avg(delivery_days)",
        avg_delay_days="avg(delivery_delay_days)",
        late_orders=_LATE_COUNT,
    )
    return with_columns(
        groups, late_order_rate_pct=percentage("late_orders", "total_orders")
    )


def regional_sales(facts: Facts) -> DataFrame:
    """Aggregate sales and delivery metrics by state and city.

    The late order rate uses orders with status `delivered` as its denominator.
    """
    cities = _aggregate_with_unique_customers(
        facts,
        ["customer_state", "customer_city"],
        total_orders=_count_distinct_orders(facts.order_figures, "counts_for_city"),
        delivered_orders=_DELIVERED_COUNT,
        unique_customers=_CUSTOMER_COUNT,
        total_items="sum(items_sold)",
        **_ORDER_VALUES,
        avg_review_score=_REVIEW_SCORE,
        avg_delivery_days="avg(delivery_days)",
        late_orders=_LATE_COUNT,
    ).filter("customer_state IS NOT NULL AND customer_city IS NOT NULL")
    return with_columns(
        cities, late_order_rate_pct=percentage("late_orders", "delivered_orders")
    )


def _define_builtin_mart(
    build: Callable[[Facts], DataFrame],
    order_by: Sequence[str],
    shared_facts: Sequence[str],
    *tables: str,
) -> Mart:
    """Define a built-in mart. All depend on orders and customers, since duplicate customer keys fan out their rows."""
    return Mart(
        build.__name__,
        build,
        order_by,
        frozenset({"orders", "customers", *tables}),
        shared_facts,
        opaque_ids=True,
    )


def _define_order_mart(
    build: Callable[[Facts], DataFrame], order_by: Sequence[str], *tables: str
) -> Mart:
    return _define_builtin_mart(
        build, order_by, ("order_figures",), "payments", *tables
    )


def _define_item_mart(
    build: Callable[[Facts], DataFrame], order_by: Sequence[str], *tables: str
) -> Mart:
    shared_facts = ("order_lines", "seller_product_sales")
    return _define_builtin_mart(
        build,
        order_by,
        shared_facts,
        "order_items",
        "products",
        "product_category_translation",
        *tables,
    )


MARTS = Registry(
    _define_order_mart(daily_sales, ["order_purchase_date"], "order_items"),
    _define_order_mart(
        monthly_revenue, ["order_purchase_month"], "order_items", "reviews"
    ),
    _define_order_mart(
        customer_lifetime_value,
        ["total_payment_value DESC", "customer_unique_id"],
        "order_items",
        "reviews",
    ),
    _define_item_mart(product_performance, ["product_revenue DESC", "product_id"]),
    _define_item_mart(
        seller_performance, ["product_revenue DESC", "seller_id"], "sellers"
    ),
    _define_order_mart(
        delivery_delay_analysis,
        ["customer_state", DELAY_BUCKETS.position("delay_status")],
        "reviews",
    ),
    _define_order_mart(
        payment_behavior, ["total_payment_value DESC", "payment_type"], "reviews"
    ),
    _define_order_mart(
        review_score_analysis, ["review_score", "has_comment"], "reviews"
    ),
    _define_order_mart(
        regional_sales,
        ["total_payment_value DESC", "customer_state", "customer_city"],
        "order_items",
        "reviews",
    ),
)


def build_lazy_marts(facts: Facts) -> Callable[[str], DataFrame]:
    """Return a function that builds a mart's lazy plan by name, so Spark can prune unused columns and joins."""
    return lambda name: MARTS[name].build(facts)


def category_monthly_sales(facts: Facts) -> DataFrame:
    """Aggregate orders, customers, sellers and revenue by month and category, for items with a matching order."""
    return _aggregate_non_null_keys(
        with_columns(
            facts.order_items_enriched, product_category_name_english=CATEGORY
        ),
        ["order_purchase_month", "product_category_name_english"],
        total_orders=_ORDER_COUNT,
        unique_customers=_CUSTOMER_COUNT,
        unique_sellers="count(DISTINCT seller_id)",
        total_items_sold="count(order_item_id)",
        product_revenue=total("price"),
        freight_revenue=total("freight_value"),
    )


# An optional mart that can be registered alongside the built-in marts.
CATEGORY_MONTHLY_SALES = Mart(
    "category_monthly_sales",
    category_monthly_sales,
    ["order_purchase_month", "product_category_name_english"],
)
