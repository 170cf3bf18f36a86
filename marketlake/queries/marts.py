"""Data mart queries. Each query runs the Gold job for one mart and returns the stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.gold import load_mart, run_gold
from marketlake.plans.facts import Facts
from marketlake.plans.marts import CATEGORY_MONTHLY_SALES, MARTS, Mart, build_lazy_marts
from marketlake.queries.facts import load_facts
from marketlake.registry import Registry
from marketlake.sources.scratch import create_temp_lake


def build_marts_from_extracts(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame]:
    """Return a function that maps a mart name to its lazy query plan over the raw extracts."""
    return build_lazy_marts(load_facts(spark, data_dir))


def mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_marts_from_extracts(spark, data_dir)(name)


def load_item_facts(spark: SparkSession, data_dir: str) -> Facts:
    """Load facts with order lines computed once, so the seller mart's aggregations don't repeat cleaning and joins."""
    return load_facts(spark, data_dir).compute_once("order_lines")


def _materialize_mart(
    spark: SparkSession,
    data_dir: str,
    name: str,
    marts: Registry[Mart] = MARTS,
    facts: Facts | None = None,
) -> DataFrame:
    lake = create_temp_lake(spark)
    run_gold(spark, lake, marts.only(name), facts=facts or load_facts(spark, data_dir))
    return load_mart(spark, lake, name, marts)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and order value by purchase date."""
    return _materialize_mart(spark, data_dir, "daily_sales")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, customers and review scores by purchase month."""
    return _materialize_mart(spark, data_dir, "monthly_revenue")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order history metrics, lifetime value and a repeat customer flag for each unique customer."""
    return _materialize_mart(spark, data_dir, "customer_lifetime_value")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units sold and revenue by product and category."""
    return _materialize_mart(spark, data_dir, "product_performance")


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, distinct products and distinct customers by seller."""
    return _materialize_mart(
        spark, data_dir, "seller_performance", facts=load_item_facts(spark, data_dir)
    )


def delivery_delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery times, review scores and revenue by customer state and delay bucket."""
    return _materialize_mart(spark, data_dir, "delivery_delay_analysis")


def payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by payment type and installment bucket."""
    return _materialize_mart(spark, data_dir, "payment_behavior")


def review_score_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value and delivery metrics by review score and whether the review has a comment."""
    return _materialize_mart(spark, data_dir, "review_score_analysis")


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, customers and delivery metrics by state and city."""
    return _materialize_mart(spark, data_dir, "regional_sales")


def custom_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a user-defined mart of monthly sales by category and build it with the Gold job."""
    return _materialize_mart(
        spark,
        data_dir,
        "category_monthly_sales",
        MARTS.register(CATEGORY_MONTHLY_SALES),
    )
