"""Delivery analytics: late delivery attribution, risk scoring and impact on review scores."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import literal
from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import aggregate, with_columns, from_rows, project
from marketlake.operators.least_squares import fit_linear
from marketlake.operators.reuse import checkpoint
from marketlake.plans.facts import DELIVERY_METRICS, Facts

REVIEW_FEATURES = (
    "delivery_days",
    "is_late_delivery",
    "items_sold",
    "payment_value",
    "freight_revenue",
)

_RISK_FEATURES = {
    "has_items": "double(items_sold > 0)",
    "basket": "log1p(least(items_sold, 8))",
    "freight_per_item": "log1p(freight_revenue / greatest(items_sold, 1))",
    "promised_days": "double(least(greatest(coalesce(estimated_delivery_days, 20), 0), 60))",
}

# Surge detection: the multiple of baseline order volume to exceed, and the baseline's trailing window in days.
_SURGE_FACTOR = 2
_BASELINE_VOLUME_DAYS = 28

# Shrinkage of a state's delivery time toward the overall mean, and the weight of its raw late rate in the score.
_PRIOR_ORDERS = 5
_RATE_WEIGHT = 0.25


def late_delivery_causes(facts: Facts) -> DataFrame:
    """Count late orders per purchase month, attributed to the seller or the carrier.

    The seller is responsible if the order reached the carrier after its items' latest shipping limit, and the
    carrier otherwise. The cause is unknown if either timestamp is null.
    """
    shipping_limits_df = aggregate(
        facts.silver("order_items"),
        ["order_id"],
        shipping_limit="max(shipping_limit_date)",
    )
    delivered_df = with_columns(facts.orders, **DELIVERY_METRICS).filter(
        "delivery_delay_days IS NOT NULL"
    )
    shipped_late = "(order_delivered_carrier_date > shipping_limit)"
    return aggregate(
        delivered_df.join(shipping_limits_df, "order_id", "left"),
        ["order_purchase_month"],
        arrived_orders="count(*)",
        late_orders="count_if(is_late_delivery)",
        late_by_seller=f"count_if(is_late_delivery AND {shipped_late})",
        late_by_carrier=f"count_if(is_late_delivery AND NOT {shipped_late})",
        late_by_unknown=f"count_if(is_late_delivery AND {shipped_late} IS NULL)",
    )


def review_score_drivers(orders_enriched: DataFrame) -> DataFrame:
    """Return the OLS coefficients of review score on delivery time, lateness, basket size, payment and freight."""
    reviewed_df = orders_enriched.filter(
        "avg_review_score IS NOT NULL AND delivery_days IS NOT NULL"
    )
    model = fit_linear(reviewed_df, "avg_review_score", REVIEW_FEATURES)
    coefficients = {"intercept": model.levels.get(None), **model.slopes}
    return from_rows(
        orders_enriched.sparkSession,
        [
            (term, coef if model.unique else None, model.rows, model.r_squared)
            for term, coef in coefficients.items()
        ],
        "term STRING, coefficient DOUBLE, training_rows BIGINT, r_squared DOUBLE",
    )


def late_delivery_risk(orders_enriched: DataFrame, cutoff: date) -> DataFrame:
    """Train on delivered orders placed before `cutoff`, and score late delivery risk for orders on or after it.

    Late orders are rare, so the model uses a target that every delivery provides: log delivery time, regressed on
    state, basket size, freight, promised delivery time and a purchase-day surge flag. The risk is the probability
    that the residual exceeds the margin between the prediction and the deadline. It is blended with the state's
    raw late rate, which is also the fallback for orders without an estimated delivery date.
    """
    orders_df = checkpoint(_build_risk_features(orders_enriched))
    features_df = orders_df.join(
        F.broadcast(_detect_daily_surges(orders_df)), "order_purchase_date"
    )
    is_before_cutoff = f"order_purchase_date < {literal(cutoff)}"
    is_training = f"{is_before_cutoff} AND was_late IS NOT NULL"
    duration_model = fit_linear(
        features_df.filter(is_training),
        "log_days_taken",
        [*_RISK_FEATURES, "rush"],
        "customer_state",
    )
    late_rate_model = fit_linear(
        orders_df.filter(is_training), "was_late", [], "customer_state"
    )

    # Model the error as a logistic distribution whose variance matches the residuals.
    scale = max(
        math.sqrt(3 * duration_model.residual_squares / max(duration_model.rows, 1))
        / math.pi,
        1e-9,
    )
    margin = f"log_days_allowed - ({duration_model.prediction('customer_state', _PRIOR_ORDERS)})"
    risk = (
        f"1 / (1 + exp(({margin}) / {literal(scale)}))"
        if late_rate_model.total_squares
        else "NULL"
    )
    state_rate = f"({late_rate_model.prediction('customer_state')})"
    return project(
        features_df.filter(f"NOT {is_before_cutoff}"),
        "order_id",
        late_probability=f"coalesce({1 - _RATE_WEIGHT} * {risk} + {_RATE_WEIGHT} * {state_rate}, {state_rate})",
        was_late="was_late",
    )


def _build_risk_features(orders_enriched: DataFrame) -> DataFrame:
    """Build one feature row per order. An order is late if delivered at least a full day after its estimated date."""

    def log_days_until(timestamp_col: str, grace_days: int = 0) -> str:
        return f"ln(1 + greatest(bigint({timestamp_col} - order_purchase_timestamp) / 86400 + {grace_days}, -0.99D))"

    estimate_col = "order_estimated_delivery_date"
    return project(
        keep_first(orders_enriched, ["order_id"], ["customer_row"]),
        "order_id",
        "order_purchase_date",
        "customer_state",
        was_late="delivery_delay_days > 0",
        log_days_taken=log_days_until("order_delivered_customer_date"),
        log_days_allowed=f"CASE WHEN {estimate_col} IS NOT NULL THEN {log_days_until(estimate_col, 1)} END",
        **_RISK_FEATURES,
    )


def _detect_daily_surges(orders_df: DataFrame) -> DataFrame:
    """Flag, for each purchase date, whether volume exceeds a multiple of its trailing average plus a noise margin."""
    daily_counts_df = aggregate(orders_df, ["order_purchase_date"], orders="count(*)")
    trailing_window = f"OVER (ORDER BY order_purchase_date ROWS BETWEEN {_BASELINE_VOLUME_DAYS} PRECEDING AND 1 PRECEDING)"
    baseline_df = with_columns(daily_counts_df, usual=f"avg(orders) {trailing_window}")
    return project(
        baseline_df,
        "order_purchase_date",
        rush=f"(orders > {_SURGE_FACTOR} * usual + 3 * sqrt(usual)) IS TRUE",
    )
