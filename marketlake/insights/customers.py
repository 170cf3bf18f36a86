"""Customer analytics: distinct counts, lifetime value, retention and segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.dates import month_number, month_of
from marketlake.functions.money import total
from marketlake.functions.sql import literal
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.kmeans import nearest_centre, fit_centres
from marketlake.operators.reuse import checkpoint
from marketlake.plans.facts import Facts
from marketlake.plans.reports import STATE_SLICES

# A sketch has 2**14 registers: 16 kB at most, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000


def cohort_retention(orders_enriched: DataFrame) -> DataFrame:
    """Compute retention and payment totals per monthly cohort, by months since the first purchase.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per calendar month.
    """
    customer_months_df = aggregate(
        orders_enriched.filter("customer_unique_id IS NOT NULL"),
        ["customer_unique_id", "order_purchase_month"],
        paid=total("payment_value"),
    )
    cohorts_df = with_columns(
        customer_months_df,
        cohort_month="min(order_purchase_month) OVER (PARTITION BY customer_unique_id)",
    )
    tenure_df = with_columns(
        cohorts_df,
        months_since=f"{month_number('order_purchase_month')} - {month_number('cohort_month')}",
    )
    activity_df = aggregate(
        tenure_df,
        ["cohort_month", "months_since"],
        active_customers="count(*)",
        paid=total("paid"),
    )
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return project(
        activity_df,
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size=cohort_size,
        retention_rate=f"active_customers / {cohort_size}",
        total_payment_value="paid",
    )


def daily_customer_sketches(facts: Facts) -> DataFrame:
    """Compute daily order counts and HyperLogLog customer sketches. Unlike distinct counts, sketches can be merged."""
    date_key = ["order_purchase_date"]
    sketch_expr = f"hll_sketch_agg(customer_unique_id, {HLL_LG_CONFIG_K})"
    sketches_df = aggregate(
        facts.with_customers(facts.orders), date_key, buyers=sketch_expr
    )
    return aggregate(facts.orders, date_key, total_orders="count(*)").join(
        sketches_df, date_key
    )


def customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to exact order counts and approximate customer counts by day, month, year and overall."""
    day_expr = "string(order_purchase_date)"
    period_map = f"map('day', {day_expr}, 'month', {month_of('order_purchase_date')}, 'year', left({day_expr}, 4), 'all', 'all')"
    return aggregate(
        daily_sketches.selectExpr("*", f"explode({period_map}) AS (grain, period)"),
        ["grain", "period"],
        total_orders="sum(total_orders)",
        approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def lifetime_value_quantiles(
    customer_lifetime_value: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate lifetime value quantiles per state and overall, using mergeable summaries with a 0.01% rank error."""
    probabilities = ", ".join(literal(percent / 100) for percent in percents)
    state_quantiles_df = aggregate(
        customer_lifetime_value.selectExpr(
            "total_payment_value", f"explode({STATE_SLICES}) AS state_slice"
        ),
        ["state_slice"],
        customers="count(*)",
        values=f"percentile_approx(total_payment_value, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    quantile_map = f"map_from_arrays(array({', '.join(f'{percent}L' for percent in percents)}), values)"
    exploded_df = state_quantiles_df.selectExpr(
        "*", f"explode({quantile_map}) AS (quantile_pct, lifetime_value)"
    )
    return project(
        exploded_df, "state_slice", "quantile_pct", "customers", "lifetime_value"
    )


def customer_segments(
    customer_lifetime_value: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Segment customers with k-means on standardized recency, frequency and monetary value (RFM).

    Segments are numbered in ascending order of mean value. Frequency and value are log-transformed so that a few
    high-volume resellers do not dominate the clusters.
    """
    customers_df = checkpoint(
        project(
            customer_lifetime_value,
            "customer_unique_id",
            "last_order_date",
            "total_orders",
            "total_payment_value",
        )
    )
    features = {
        "recency": "-double(unix_date(last_order_date))",
        "frequency": "log1p(total_orders)",
        "value": "log1p(total_payment_value)",
    }
    scaling_exprs = {
        name: f"struct(avg({expr}) AS mean, if(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0) AS factor)"
        for name, expr in features.items()
    }
    stats = aggregate(
        customers_df, latest="max(last_order_date)", **scaling_exprs
    ).first()
    scaled_df = with_columns(
        customers_df,
        recency_days=f"bigint(datediff({literal(stats.latest)}, last_order_date))",
        **{
            name: f"({expr} - {literal(stats[name].mean)}) * {literal(stats[name].factor)}"
            for name, expr in features.items()
        },
    )

    centroids = fit_centres(scaled_df, list(features), num_segments)
    clustered_df = with_columns(
        scaled_df,
        cluster=nearest_centre(list(features), centroids) if centroids else "1L",
    )
    cluster_means = (
        aggregate(clustered_df, ["cluster"], paid="avg(total_payment_value)")
        .select("paid", "cluster")
        .collect()
    )
    ranked_clusters = ", ".join(str(row.cluster) for row in sorted(cluster_means))
    return project(
        clustered_df,
        "customer_unique_id",
        "recency_days",
        "total_orders",
        "total_payment_value",
        segment=f"array_position(array({ranked_clusters}), cluster)",
    )
