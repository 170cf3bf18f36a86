"""Dimension tables, order-level aggregates and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.tables import CUSTOMERS, ORDERS, TABLES
from marketlake.operators.frames import project
from marketlake.plans import facts
from marketlake.queries.extracts import Extracts


def load_facts(spark: SparkSession, data_dir: str) -> facts.Facts:
    """Return the fact tables as lazy query plans over the raw extracts."""
    extracts = Extracts(spark, data_dir)
    return facts.Facts(lambda name: extracts.raw(TABLES[name]), raw=TABLES)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned products with their English category names."""
    return load_facts(spark, data_dir).product_dim


def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amounts and payment types by order."""
    return facts.payments_by_order(Extracts(spark, data_dir).silver("payments"))


def items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, product revenue and freight revenue by order."""
    return facts.items_by_order(Extracts(spark, data_dir).silver("order_items"))


def reviews_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count and average score by order."""
    return facts.reviews_by_order(Extracts(spark, data_dir).silver("reviews"))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with customer attributes, order totals and delivery metrics."""
    orders = load_facts(spark, data_dir).orders_enriched.drop(
        "order_row", "customer_row"
    )
    columns = [
        *ORDERS.columns,
        *facts.PURCHASE_DATE_PARTS,
        *CUSTOMERS.columns,
        *orders.columns,
    ]
    return project(orders, *dict.fromkeys(columns))


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items with order, customer, product category and seller attributes."""
    return load_facts(spark, data_dir).order_items_enriched


def payments_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with the order's purchase month, customer state and review score."""
    return load_facts(spark, data_dir).payments_with_order


def reviews_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with the order's purchase month, customer state, payment value and delivery metrics."""
    return load_facts(spark, data_dir).reviews_with_order
