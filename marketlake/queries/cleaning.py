"""Cleaning and data quality queries. Each `clean_` query returns both its stored Silver and Rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning import quality, tables
from marketlake.cleaning.cleaner import clean_table, get_valid_rows
from marketlake.cleaning.foreign_keys import count_orphan_keys
from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.jobs.incremental import merge_orders, start_incremental
from marketlake.jobs.replay import outcomes_by_order, replay_quarantine
from marketlake.jobs.silver import (
    read_checked,
    read_quarantine,
    read_rejected,
    run_silver,
    write_silver_and_rejected,
    write_quality_report,
)
from marketlake.jobs.stages import run_concurrently
from marketlake.operators.frames import union_all
from marketlake.operators.rules import filter_passed
from marketlake.queries.extracts import Extracts
from marketlake.registry import Registry
from marketlake.sources.bronze import utc_now
from marketlake.sources.lake import Lake
from marketlake.sources.logs import QUALITY_REPORT
from marketlake.sources.scratch import create_temp_lake


def _materialize_checked_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    lake = create_temp_lake(spark)
    write_silver_and_rejected(
        clean_table(spec, Extracts(spark, data_dir).raw(spec)),
        lake,
        spec.name,
        utc_now(),
    )
    return read_checked(spark, lake, spec)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate customer rows, normalize addresses, and validate IDs and state."""
    return _materialize_checked_table(spark, data_dir, tables.CUSTOMERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per order and validate its IDs, status and timestamps."""
    return _materialize_checked_table(spark, data_dir, tables.ORDERS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate order item rows and validate IDs and amounts."""
    return _materialize_checked_table(spark, data_dir, tables.ORDER_ITEMS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per product and validate its ID and weight."""
    return _materialize_checked_table(spark, data_dir, tables.PRODUCTS)


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per seller and normalize its address."""
    return _materialize_checked_table(spark, data_dir, tables.SELLERS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate payment rows and validate order ID, value, installments and type."""
    return _materialize_checked_table(spark, data_dir, tables.PAYMENTS)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per review and validate its IDs and score."""
    return _materialize_checked_table(spark, data_dir, tables.REVIEWS)


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first geolocation record per ZIP prefix. No rule rejects rows from this table."""
    return filter_passed(
        _materialize_checked_table(spark, data_dir, tables.GEOLOCATION)
    )


def clean_product_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pairs of local and English category names. No rule rejects rows from this table."""
    return filter_passed(
        _materialize_checked_table(spark, data_dir, tables.CATEGORY_TRANSLATION)
    )


def custom_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate geolocation points by running a user-registered table through the Silver job."""
    lake = create_temp_lake(spark)
    registry = TABLES.register(tables.GEO_POINTS)
    run_silver(
        spark, lake, registry.only("geo_points"), source=Extracts(spark, data_dir).raw
    )
    return read_checked(spark, lake, registry["geo_points"])


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluated, passed and failed row counts per rule, as stored in the CSV quality report."""
    lake = create_temp_lake(spark)
    extracts = Extracts(spark, data_dir)

    def evaluate_rules(name: str) -> list[quality.RuleResult]:
        spec = TABLES[name]
        return quality.rule_results(
            name,
            spec.rules,
            quality.count_rule_results(clean_table(spec, extracts.raw(spec))),
        )

    results_by_table = run_concurrently(spark, evaluate_rules, TABLES)
    write_quality_report(
        spark,
        lake,
        (result for results in results_by_table.values() for result in results),
        utc_now(),
    )
    return QUALITY_REPORT.read(spark, lake)


def _build_lake_without_orphans(spark: SparkSession, extracts: Extracts) -> Lake:
    lake = create_temp_lake(spark)
    parent_tables = {
        key.parent for spec in TABLES.values() for key in spec.foreign_keys
    }
    related_tables = Registry(
        *(
            spec
            for spec in TABLES.values()
            if spec.foreign_keys or spec.name in parent_tables
        )
    )
    run_silver(spark, lake, related_tables, foreign_keys=True, source=extracts.raw)
    return lake


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job with foreign key checks and count the quarantined rows per missing parent key."""
    lake = _build_lake_without_orphans(spark, Extracts(spark, data_dir))
    child_specs = (spec for spec in TABLES.values() if spec.foreign_keys)
    return union_all(
        count_orphan_keys(spec, read_rejected(spark, lake, spec))
        for spec in child_specs
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order extracts, replay orphaned items, payments and reviews, and return the outcomes per order."""
    lake = _build_lake_without_orphans(spark, extracts := Extracts(spark, data_dir))
    start_incremental(spark, lake)
    merge_orders(extracts.order_extracts(), lake, foreign_keys=True)
    return outcomes_by_order(replay_quarantine(spark, lake))


def union_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job and return the quarantined rows of all tables, each with its failed rule and values."""
    lake = create_temp_lake(spark)
    run_silver(spark, lake, source=Extracts(spark, data_dir).raw)
    return read_quarantine(spark, lake)


def cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parseable and unparseable raw values in each numeric and timestamp column."""
    extracts = Extracts(spark, data_dir)
    specs = filter(quality.parsed_columns, TABLES.values())
    return union_all(quality.profile_cells(spec, extracts.raw(spec)) for spec in specs)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys that remain in Silver and inflate mart totals."""
    extracts = Extracts(spark, data_dir)

    def find_duplicates(name: str) -> DataFrame:
        spec = TABLES[name]
        return quality.find_duplicate_keys(
            spec,
            get_valid_rows(
                spec, quality.find_duplicate_key_candidates(spec, extracts.raw(spec))
            ),
        )

    return union_all(
        run_concurrently(
            spark,
            find_duplicates,
            (name for name in TABLES if TABLES[name].primary_key),
        ).values()
    )


def discarded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order, product, seller and review dropped by deduplication with the retained record."""
    extracts = Extracts(spark, data_dir)

    def find_dropped(name: str) -> DataFrame:
        return quality.find_dropped_duplicates(TABLES[name], extracts.raw(TABLES[name]))

    return union_all(
        run_concurrently(
            spark, find_dropped, ("orders", "products", "sellers", "reviews")
        ).values()
    )
