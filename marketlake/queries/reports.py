"""Report measures, rankings and tables, computed directly from the raw extracts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.gold import sharing
from marketlake.operators.reuse import checkpoint
from marketlake.plans import measures, reconciliation, reports
from marketlake.plans.facts import UNKNOWN_CATEGORY
from marketlake.plans.marts import build_lazy_marts
from marketlake.plans.slicers import Slicer
from marketlake.queries.facts import load_facts
from marketlake.queries.marts import mart, build_marts_from_extracts

# Saved report filters: the first half of 2024, the three largest states, installment payments, low review scores and
# long delivery delays.
SAVED_SLICERS = (
    Slicer.between(
        "daily_sales", "order_purchase_date", date(2024, 1, 1), date(2024, 6, 30)
    ),
    Slicer.among("regional_sales", "customer_state", "SP", "RJ", "MG"),
    Slicer.among("customer_lifetime_value", "customer_state", "SP", "RJ", "MG"),
    Slicer.among("customer_lifetime_value", "repeat_customer_flag", False),
    Slicer.other_than(
        "product_performance", "product_category_name_english", UNKNOWN_CATEGORY
    ),
    Slicer.among("seller_performance", "seller_state", "SP"),
    Slicer.among("payment_behavior", "payment_type", "credit_card"),
    Slicer.among("payment_behavior", "installment_bucket", "2-3", "4-6"),
    Slicer.between("review_score_analysis", "review_score", 1, 3),
    Slicer.among(
        "delivery_delay_analysis", "delay_status", "late_4_7_days", "late_8_plus_days"
    ),
)


def kpi_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs: revenue, order count, order value, completion rate and freight share."""
    return measures.evaluate_measures(
        build_marts_from_extracts(spark, data_dir), measures.SALES
    )


def kpi_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer KPIs: customer count, repeat rate, and maximum and median lifetime value."""
    facts = load_facts(spark, data_dir)
    facts.compute_once(
        "order_figures",
        "order_id",
        "order_purchase_date",
        "customer_unique_id",
        "payment_value",
    )
    return measures.evaluate_measures(build_lazy_marts(facts), measures.CUSTOMERS)


def kpi_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery KPIs: late order count, late order rate and delivery days."""
    return measures.evaluate_measures(
        build_marts_from_extracts(spark, data_dir), measures.DELIVERY
    )


def kpi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog KPIs: counts of products and sellers with sales, seller revenue and product price."""
    return measures.evaluate_measures(
        build_marts_from_extracts(spark, data_dir), measures.CATALOG
    )


def kpi_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment KPIs: payment count, order count and average payment value."""
    return measures.evaluate_measures(
        build_marts_from_extracts(spark, data_dir), measures.PAYMENTS
    )


def kpi_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review KPIs: average score and share of five-star reviews."""
    return measures.evaluate_measures(
        build_marts_from_extracts(spark, data_dir), measures.REVIEWS
    )


def sliced_measures(
    spark: SparkSession,
    data_dir: str,
    slicers: Sequence[Slicer] = SAVED_SLICERS,
    by: Sequence[str] = (),
    names: Iterable[str] = measures.MEASURES,
) -> DataFrame:
    """Return one row per measure and `by` group. Each slicer filters only its own mart."""
    with sharing(spark, facts := load_facts(spark, data_dir)):
        return checkpoint(
            measures.unpivot_measures(
                measures.evaluate_measures(build_lazy_marts(facts), names, slicers, by),
                by,
            )
        )


def customer_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer measures for every combination of state and repeat customer flag."""
    return reports.customer_measures_by_slice(
        mart(spark, data_dir, "customer_lifetime_value")
    )


def rank_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer states by revenue."""
    return reports.rank_states(mart(spark, data_dir, "regional_sales"))


def rank_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, overall and within their state."""
    return reports.rank_sellers(mart(spark, data_dir, "seller_performance"))


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product categories by revenue."""
    return reports.rank_categories(mart(spark, data_dir, "product_performance"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in revenue, customers and order value, and identify the best-performing month."""
    return reports.monthly_growth(mart(spark, data_dir, "monthly_revenue"))


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each lifetime value bin."""
    return reports.clv_histogram(mart(spark, data_dir, "customer_lifetime_value"))


def delay_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate order counts by customer state and delay bucket."""
    return reports.delay_crosstab(mart(spark, data_dir, "delivery_delay_analysis"))


def installment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate order counts by installment bucket and payment type."""
    return reports.installment_crosstab(mart(spark, data_dir, "payment_behavior"))


def regional_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by city with state subtotals and a grand total."""
    return reports.regional_drilldown(mart(spark, data_dir, "regional_sales"))


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share by product category and by payment type."""
    get_mart = build_marts_from_extracts(spark, data_dir)
    return reports.revenue_share(
        get_mart("product_performance"), get_mart("payment_behavior")
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's grand total against the corresponding Silver total."""
    with sharing(spark, facts := load_facts(spark, data_dir)):
        return checkpoint(
            reconciliation.reconcile(build_lazy_marts(facts), facts.silver)
        )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total differs from the sum of item prices and freight."""
    return reconciliation.find_payment_gaps(load_facts(spark, data_dir))
