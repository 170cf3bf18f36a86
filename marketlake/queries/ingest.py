"""Ingestion queries for incoming review files and daily order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning import history
from marketlake.cleaning.tables import ORDERS, REVIEWS
from marketlake.functions.sql import is_in
from marketlake.jobs import incremental
from marketlake.jobs.bronze import ingest_deliveries
from marketlake.operators.frames import with_columns
from marketlake.plans.marts import daily_sales
from marketlake.queries.extracts import Extracts
from marketlake.queries.facts import load_facts
from marketlake.sources.bronze import FILE_ROW
from marketlake.sources.deliveries import extract_records, parse_files
from marketlake.sources.scratch import create_temp_lake


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all valid review files as strings, matching columns by name."""
    return extract_records(
        parse_files(Extracts(spark, data_dir).review_files()), list(REVIEWS.columns)
    )


def guarded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid review files to Bronze and return the ingestion status of every file."""
    return ingest_deliveries(
        Extracts(spark, data_dir).review_files(), create_temp_lake(spark), REVIEWS
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver orders for every ingestion date and return the stored rows."""
    return incremental.backfill_orders(
        Extracts(spark, data_dir).order_extracts(), create_temp_lake(spark)
    )


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders added, removed or changed between consecutive daily snapshots."""
    return history.diff_snapshots(Extracts(spark, data_dir).order_extracts())


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column fill rates for each order batch and flag columns that became entirely null."""
    return history.profile_batches(ORDERS, Extracts(spark, data_dir).order_extracts())


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily extracts into Silver orders and return the stored table."""
    lake = create_temp_lake(spark)
    extracts = Extracts(spark, data_dir)
    orders_table = incremental.orders_table(spark, lake)
    orders_table.write(extracts.silver("orders"))
    incremental.merge_orders(extracts.order_extracts(), lake)
    return orders_table.read().drop(FILE_ROW)


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders, incrementally refresh daily sales and return the mart with recomputed days flagged `refreshed`."""
    lake = create_temp_lake(spark)
    facts = load_facts(spark, data_dir)
    incremental.orders_table(spark, lake).write(facts.silver("orders"))
    incremental.daily_sales_table(spark, lake).write(daily_sales(facts))
    affected_dates = incremental.merge_orders(
        Extracts(spark, data_dir).order_extracts(), lake
    )
    mart = incremental.refresh_daily_sales(spark, lake, affected_dates, facts)
    return with_columns(
        mart, refreshed=is_in("string(order_purchase_date)", affected_dates)
    )
