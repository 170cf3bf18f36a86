"""Standard analytical queries, computed directly from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import analyses
from marketlake.plans.marts import seller_performance
from marketlake.queries.marts import load_item_facts, mart


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value and average review score by month."""
    return analyses.monthly_trend(mart(spark, data_dir, "monthly_revenue"))


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 days by revenue."""
    return analyses.top_days(mart(spark, data_dir, "daily_sales"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by lifetime value."""
    return analyses.top_customers(mart(spark, data_dir, "customer_lifetime_value"))


def clv_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, repeat customer count and lifetime value by state."""
    return analyses.clv_by_state(mart(spark, data_dir, "customer_lifetime_value"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 sellers by product revenue."""
    return analyses.top_sellers(seller_performance(load_item_facts(spark, data_dir)))


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller count, order count and revenue by seller state."""
    return analyses.sellers_by_state(
        seller_performance(load_item_facts(spark, data_dir))
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 categories by revenue."""
    return analyses.top_categories(mart(spark, data_dir, "product_performance"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue."""
    return analyses.top_products(mart(spark, data_dir, "product_performance"))


def review_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value, delivery time and delay by review score and presence of a comment."""
    return analyses.review_patterns(mart(spark, data_dir, "review_score_analysis"))


def worst_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (state, delay bucket) groups by late order rate, then order count."""
    return analyses.worst_delays(mart(spark, data_dir, "delivery_delay_analysis"))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by payment type and installment bucket, sorted by payment value."""
    return analyses.installment_mix(mart(spark, data_dir, "payment_behavior"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and payment value by payment type."""
    return analyses.payment_mix(mart(spark, data_dir, "payment_behavior"))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city count, order count, revenue, review score and delivery time by customer state."""
    return analyses.sales_by_state(mart(spark, data_dir, "regional_sales"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cities by revenue."""
    return analyses.top_cities(mart(spark, data_dir, "regional_sales"))
