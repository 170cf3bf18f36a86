"""Rankings and summary tables for the report pages, built only from marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.cleaning.tables import PAYMENT_TYPES
from marketlake.functions.dates import month_number
from marketlake.functions.money import safe_divide, total
from marketlake.functions.sql import literal
from marketlake.operators.frames import (
    aggregate,
    with_columns,
    project,
    merge_on_keys,
    union_all,
)
from marketlake.operators.joins import lookup
from marketlake.operators.ordering import with_dense_ranks, exact_median, over
from marketlake.operators.reuse import checkpoint
from marketlake.plans.marts import DELAY_BUCKETS, INSTALLMENT_BUCKETS
from marketlake.plans.slicers import Slicer, build_slicer_predicate, apply_slicers

STATE_SLICES = "array(coalesce(customer_state, 'unknown'), 'all')"


def _split_rank_filters(
    slicers: Sequence[Slicer], mart: str, ranked_column: str
) -> tuple[str, str]:
    """Return the pre- and post-ranking predicates. Filtering on `ranked_column` must not change the ranks."""
    mart_slicers = [slicer for slicer in slicers if slicer.mart == mart]
    post_slicers = [slicer for slicer in mart_slicers if slicer.column == ranked_column]
    return build_slicer_predicate(
        slicer for slicer in mart_slicers if slicer not in post_slicers
    ), build_slicer_predicate(post_slicers)


def rank_states(regional_sales: DataFrame, slicers: Sequence[Slicer] = ()) -> DataFrame:
    """Rank customer states by revenue. Silver allows only 27 states, so a single-partition window is safe."""
    pre_filter, post_filter = _split_rank_filters(
        slicers, "regional_sales", "customer_state"
    )
    states = aggregate(
        regional_sales.filter(pre_filter),
        ["customer_state"],
        revenue=total("total_payment_value"),
    )
    return with_columns(
        states, revenue_rank=f"bigint(dense_rank() {over((), ['revenue DESC'])})"
    ).filter(post_filter)


def rank_categories(
    product_performance: DataFrame, slicers: Sequence[Slicer] = ()
) -> DataFrame:
    """Rank categories, grouped by English name, by product revenue."""
    category = "product_category_name_english"
    pre_filter, post_filter = _split_rank_filters(
        slicers, "product_performance", category
    )
    categories = aggregate(
        product_performance.filter(pre_filter),
        [category],
        revenue=total("product_revenue"),
    )
    return with_dense_ranks(categories, "revenue", category, revenue_rank=()).filter(
        post_filter
    )


def rank_sellers(
    seller_performance: DataFrame, slicers: Sequence[Slicer] = ()
) -> DataFrame:
    """Rank sellers by product revenue, both overall and within their state."""
    pre_filter, post_filter = _split_rank_filters(
        slicers, "seller_performance", "seller_id"
    )
    sellers = project(
        seller_performance.filter(pre_filter),
        "seller_id",
        "seller_state",
        revenue="product_revenue",
    )
    return with_dense_ranks(
        sellers, "revenue", "seller_id", revenue_rank=(), rank_in_state=["seller_state"]
    ).filter(post_filter)


def monthly_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Compute month-over-month growth, which is null if the previous calendar month has no orders."""
    previous_month = f"OVER (ORDER BY {month_number('order_purchase_month')} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"

    def build_growth_expr(column: str) -> str:
        previous = f"max({column}) {previous_month}"
        return safe_divide(f"{column} - {previous}", previous)

    return project(
        monthly_revenue,
        "order_purchase_month",
        "total_payment_value",
        "unique_customers",
        "avg_order_value",
        revenue_growth=build_growth_expr("total_payment_value"),
        customer_growth=build_growth_expr("unique_customers"),
        order_value_growth=build_growth_expr("avg_order_value"),
        is_strongest_month="total_payment_value = max(total_payment_value) OVER ()",
    )


def clv_histogram(
    customer_lifetime_value: DataFrame,
    slicers: Sequence[Slicer] = (),
    bin_width: int = 50,
) -> DataFrame:
    """Count customers per lifetime value bin. Lower bounds are inclusive and empty bins are omitted.

    Bin edges are 64-bit integers, so a lifetime value of 9e18 or more raises an error identifying the customer.
    """
    overflow_error = "raise_error('the lifetime value of ' || customer_unique_id || ' is too large for a histogram bin')"
    bin_start = f"if(total_payment_value < 9e18, floor(total_payment_value / {bin_width}) * {bin_width}, {overflow_error})"
    customers = apply_slicers(
        customer_lifetime_value, "customer_lifetime_value", slicers
    )
    return aggregate(
        with_columns(
            with_columns(customers, bin_start=bin_start),
            bin_end=f"bin_start + {bin_width}",
        ),
        ["bin_start", "bin_end"],
        customers="count(*)",
        total_payment_value=total("total_payment_value"),
    )


def revenue_share(
    product_performance: DataFrame,
    payment_behavior: DataFrame,
    slicers: Sequence[Slicer] = (),
) -> DataFrame:
    """Compute each category's share of product revenue and each payment type's share of payment value."""
    products = apply_slicers(product_performance, "product_performance", slicers)
    payments = apply_slicers(payment_behavior, "payment_behavior", slicers)
    amounts = union_all(
        project(mart, dimension=literal(dimension), member=member, amount=amount)
        for dimension, mart, member, amount in (
            ("category", products, "product_category_name_english", "product_revenue"),
            ("payment_type", payments, "payment_type", "total_payment_value"),
        )
    )
    member_totals = checkpoint(
        aggregate(amounts, ["dimension", "member"], revenue=total("amount"))
    )
    joined = lookup(
        member_totals,
        aggregate(member_totals, ["dimension"], whole=total("revenue")),
        "dimension",
    )
    return project(
        joined, *member_totals.columns, revenue_share=safe_divide("revenue", "whole")
    )


def _pivot_order_counts(column: str, values: Sequence[str]) -> dict[str, str]:
    pivot_exprs = {
        value: f"sum(if({column} = {literal(value)}, total_orders, 0))"
        for value in values
    }
    return {**pivot_exprs, "total_orders": "sum(total_orders)"}


def delay_crosstab(
    delivery_delay_analysis: DataFrame, slicers: Sequence[Slicer] = ()
) -> DataFrame:
    """Count orders per state, pivoted by delay bucket."""
    pivot_exprs = _pivot_order_counts("delay_status", DELAY_BUCKETS.labels)
    return aggregate(
        apply_slicers(delivery_delay_analysis, "delivery_delay_analysis", slicers),
        ["customer_state"],
        **pivot_exprs,
    )


def installment_crosstab(
    payment_behavior: DataFrame, slicers: Sequence[Slicer] = ()
) -> DataFrame:
    """Count orders per installment bucket, pivoted by payment type."""
    return aggregate(
        apply_slicers(payment_behavior, "payment_behavior", slicers),
        ["installment_bucket"],
        bucket_order=INSTALLMENT_BUCKETS.position("installment_bucket"),
        **_pivot_order_counts("payment_type", PAYMENT_TYPES),
    )


def regional_drilldown(
    regional_sales: DataFrame, slicers: Sequence[Slicer] = ()
) -> DataFrame:
    """Roll up city sales with state subtotals and a grand total. Ratios are recomputed from the sums at each level."""
    filtered = apply_slicers(regional_sales, "regional_sales", slicers)
    exploded = with_columns(
        filtered, drill_level="explode(array('city', 'state', 'total'))"
    )
    rollup = aggregate(
        with_columns(
            exploded,
            customer_state="CASE WHEN drill_level != 'total' THEN customer_state END",
            customer_city="CASE WHEN drill_level = 'city' THEN customer_city END",
        ),
        ["drill_level", "customer_state", "customer_city"],
        total_orders="sum(total_orders)",
        delivered_orders="sum(delivered_orders)",
        late_orders="sum(late_orders)",
        unique_customers="sum(unique_customers)",
        total_payment_value=total("total_payment_value"),
        avg_order_value=safe_divide(total("total_payment_value"), "sum(total_orders)"),
        avg_review_score="avg(avg_review_score)",
    )
    return with_columns(
        rollup, late_order_rate_pct=safe_divide("100 * late_orders", "delivered_orders")
    )


def customer_measures_by_slice(customer_lifetime_value: DataFrame) -> DataFrame:
    """Compute the customer page measures for every combination of the state and repeat slicers, including `all`.

    `repeat_customers` ignores the repeat slicer, so it uses a window over each state's rows (at most three).
    """
    customers = project(
        customer_lifetime_value,
        "customer_state",
        "repeat_customer_flag",
        "total_payment_value",
    )
    exploded = (
        checkpoint(customers)
        .selectExpr("*", f"explode({STATE_SLICES}) AS state_slice")
        .selectExpr(
            "*", "explode(array(string(repeat_customer_flag), 'all')) AS repeat_slice"
        )
    )
    keys = ["state_slice", "repeat_slice"]
    counts = aggregate(
        exploded,
        keys,
        unique_customers="count(*)",
        flagged="count_if(repeat_customer_flag)",
        top_customer_clv="max(total_payment_value)",
    )
    slices = merge_on_keys(
        [
            counts,
            exact_median(exploded, "median_customer_clv", "total_payment_value", keys),
        ],
        keys,
    )
    repeat_customers = "nullif(max(flagged) OVER (PARTITION BY state_slice), 0)"
    return project(
        slices,
        *keys,
        "unique_customers",
        repeat_customers=repeat_customers,
        repeat_customer_rate=safe_divide(repeat_customers, "unique_customers"),
        top_customer_clv="top_customer_clv",
        median_customer_clv="median_customer_clv",
    )
