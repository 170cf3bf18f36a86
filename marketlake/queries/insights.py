"""Cohort analysis, approximate aggregates, segmentation, geospatial analysis and models over the raw extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.tables import GEO_POINTS
from marketlake.insights import customers, delivery, geography, revenue
from marketlake.queries.extracts import Extracts
from marketlake.queries.facts import load_facts
from marketlake.queries.marts import mart
from marketlake.sources.lake import folder
from marketlake.sources.scratch import create_temp_lake
from marketlake.sources.tables import write_table

RISK_CUTOFF = date(2024, 5, 1)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(load_facts(spark, data_dir).orders_enriched)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall from stored daily sketches."""
    sketches = customers.daily_customer_sketches(load_facts(spark, data_dir))
    stored_sketches = write_table(
        sketches, folder(create_temp_lake(spark).gold, "daily_customer_sketches")
    )
    return customers.customers_by_period(stored_sketches)


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of customer lifetime value, per state and overall."""
    return customers.lifetime_value_quantiles(
        mart(spark, data_dir, "customer_lifetime_value")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five RFM (recency, frequency, monetary) segments; the fifth is most valuable."""
    return customers.customer_segments(mart(spark, data_dir, "customer_lifetime_value"))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, delivery time and late deliveries by seller-to-customer distance."""
    facts = load_facts(spark, data_dir)
    return geography.delivery_by_distance(
        facts.order_items_enriched, facts.silver("geolocation")
    )


def zip_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of the valid coordinates for each ZIP prefix."""
    return geography.zip_median_points(
        get_valid_rows(GEO_POINTS, Extracts(spark, data_dir).raw(GEO_POINTS))
    )


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of delivery time, delay, basket size and price on an order's review score."""
    return delivery.review_score_drivers(load_facts(spark, data_dir).orders_enriched)


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's late orders to the seller or the carrier."""
    return delivery.late_delivery_causes(load_facts(spark, data_dir))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict late delivery risk for orders on or after `cutoff`, using a model trained on earlier orders."""
    return delivery.late_delivery_risk(
        load_facts(spark, data_dir).orders_enriched, cutoff
    )


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its trend, weekly seasonality and a four-week forecast."""
    return revenue.revenue_seasonality(mart(spark, data_dir, "daily_sales"))


def order_value_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in average order value into basket, mix, price, freight and payment effects."""
    return revenue.order_value_change_drivers(load_facts(spark, data_dir))
