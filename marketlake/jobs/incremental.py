"""Incremental processing of daily order extracts: snapshots, upserts and partial mart refreshes.

After a full run, `start_incremental` partitions Silver orders and the daily sales mart by month. Each daily
run then calls `merge_orders` followed by `refresh_daily_sales`, which overwrite only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.foreign_keys import check_foreign_keys
from marketlake.cleaning.history import build_daily_snapshots
from marketlake.cleaning.tables import ORDERS, TABLES
from marketlake.functions.sql import is_in
from marketlake.jobs.gold import load_facts
from marketlake.jobs.silver import build_quarantine_rows, read_silver
from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import with_columns, project, union_all
from marketlake.operators.joins import among, broadcast_if_small
from marketlake.operators.reuse import cached, checkpoint
from marketlake.operators.rules import filter_passed
from marketlake.plans.facts import Facts
from marketlake.plans.marts import daily_sales
from marketlake.sources import files
from marketlake.sources.bronze import FILE_ROW, utc_now
from marketlake.sources.lake import Lake, folder
from marketlake.sources.monthly import MonthlyTable
from marketlake.sources.tables import collect_distinct_periods, replace_partitions

SNAPSHOTS = "order_snapshots"

_MAX_SOURCE_POSITION = 2**63 - 1
_DAILY_SALES_SCHEMA = (
    "order_purchase_date DATE, total_orders BIGINT, delivered_orders BIGINT, unique_customers BIGINT,"
    " items_sold BIGINT, product_revenue DOUBLE, freight_revenue DOUBLE, total_payment_value DOUBLE,"
    " avg_order_value DOUBLE"
)


def orders_table(spark: SparkSession, lake: Lake) -> MonthlyTable:
    """Return the Silver orders table, partitioned by purchase month.

    `last_ingestion_date` is null for orders that have not appeared in any extract.
    """
    schema = f"{ORDERS.silver_schema}, last_ingestion_date DATE"
    return MonthlyTable(
        spark, folder(lake.silver, ORDERS.name), schema, "order_purchase_timestamp"
    )


def daily_sales_table(spark: SparkSession, lake: Lake) -> MonthlyTable:
    """Return the Gold daily sales mart, partitioned by month."""
    return MonthlyTable(
        spark,
        folder(lake.gold, "daily_sales"),
        _DAILY_SALES_SCHEMA,
        "order_purchase_date",
    )


def start_incremental(spark: SparkSession, lake: Lake) -> None:
    """Rewrite a full run's orders and daily sales tables into monthly partitions, without changing their rows."""
    for table in (orders_table(spark, lake), daily_sales_table(spark, lake)):
        table.recover()
        if table.is_unpartitioned():
            table.write(table.read())


def backfill_orders(extracts_df: DataFrame, lake: Lake) -> DataFrame:
    """Write a cleaned snapshot and its rejected rows for each ingestion date in `extracts_df`.

    Partitions for other dates are unchanged. Returns all stored snapshots.
    """
    path = folder(lake.silver, SNAPSHOTS)
    ingestion_dates = collect_distinct_periods(extracts_df, "ingestion_date")
    with cached(
        build_daily_snapshots(extracts_df).hint("rebalance", "ingestion_date")
    ) as validated_df:
        replace_partitions(
            filter_passed(validated_df), path, "ingestion_date", ingestion_dates
        )
        _write_quarantine(validated_df, lake, ingestion_dates)
    schema = filter_passed(validated_df).schema
    return project(
        extracts_df.sparkSession.read.schema(schema).parquet(path), *schema.names
    )


def merge_orders(
    extracts_df: DataFrame, lake: Lake, *, foreign_keys: bool = False
) -> list[str]:
    """Upsert Bronze order extracts into Silver orders and return the affected purchase dates.

    Each order's latest valid row by ingestion date replaces the existing row unless that row is newer, so extracts
    can be replayed or merged out of order. Nothing is deleted. Affected dates are checkpointed before the write,
    because an order's previous purchase date is lost once it is overwritten. With `foreign_keys`, rows whose
    customer is missing from Silver are quarantined instead of merged.

    Full rows are read only from the monthly partitions being rewritten. Other partitions are scanned for IDs only.
    """
    spark = extracts_df.sparkSession
    table = orders_table(spark, lake)
    table.recover()
    ingestion_dates = collect_distinct_periods(extracts_df, "ingestion_date")
    if not ingestion_dates:
        return []
    validated_df = build_daily_snapshots(extracts_df)
    if foreign_keys:
        validated_df = check_foreign_keys(
            ORDERS,
            validated_df,
            lambda name: read_silver(spark, lake, TABLES[name]),
            extracts_df,
        )
    validated_df = checkpoint(validated_df)
    _write_quarantine(validated_df, lake, ingestion_dates)

    updates_df = filter_passed(validated_df).withColumnRenamed(
        "ingestion_date", "last_ingestion_date"
    )
    update_keys_df = checkpoint(updates_df.select("order_id").distinct())
    existing_df = among(
        table.read(table.months_holding(update_keys_df, "order_id")),
        update_keys_df,
        "order_id",
    )
    merged_df = checkpoint(_get_latest_versions(existing_df, updates_df))

    timestamps_df = merged_df.selectExpr(
        "explode(array(order_purchase_timestamp, _stored_purchase)) AS moment"
    ).dropna()
    affected_days = _checkpoint_affected_days(
        spark,
        lake,
        ingestion_dates,
        collect_distinct_periods(timestamps_df, "date(moment)"),
    )
    months = _months_of(affected_days)
    unchanged_df = table.read(months).join(
        broadcast_if_small(update_keys_df), "order_id", "left_anti"
    )
    table.replace_months(
        unchanged_df.unionByName(merged_df.drop("_stored_purchase")), months
    )
    return affected_days


def _get_latest_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each order, assuming at most one update per order and ingestion date.

    Existing orders keep their source row position, and new orders sort after all of them.
    """
    versions_df = union_all(
        [
            with_columns(existing_df, _stored_purchase="order_purchase_timestamp"),
            updates_df,
        ]
    )
    annotated_df = with_columns(
        versions_df,
        file_row=f"coalesce(max({FILE_ROW}) OVER (PARTITION BY order_id), {_MAX_SOURCE_POSITION})",
        _is_stored="_stored_purchase IS NOT NULL",
        _stored_purchase="max(_stored_purchase) OVER (PARTITION BY order_id)",
    )
    return keep_first(
        annotated_df, ["order_id"], ["last_ingestion_date DESC", "_is_stored"]
    ).drop("_is_stored")


def _checkpoint_affected_days(
    spark: SparkSession,
    lake: Lake,
    ingestion_dates: Sequence[str],
    affected_days: Sequence[str],
) -> list[str]:
    """Persist and return the union of `affected_days` and the days saved by earlier attempts at the same merge."""
    checkpoint_path = (
        f"{folder(lake.logs, 'merged_days')}/{ingestion_dates[0]}_{ingestion_dates[-1]}"
    )
    saved_days = set(files.read_metadata(spark, checkpoint_path).split())
    if not saved_days.issuperset(affected_days):
        files.write_metadata(
            spark, checkpoint_path, " ".join(sorted(saved_days.union(affected_days)))
        )
    return sorted(saved_days.union(affected_days))


def refresh_daily_sales(
    spark: SparkSession, lake: Lake, days: Sequence[str], facts: Facts | None = None
) -> DataFrame:
    """Recompute the daily sales mart for the given `yyyy-MM-dd` days, and return the full mart.

    Days with no remaining orders are removed. Orders come from the merged table, and their customers, payments
    and items from the Silver tables or the supplied `facts`. Other days in an affected monthly partition are
    rewritten unchanged.
    """
    mart = daily_sales_table(spark, lake)
    months = _months_of(days)
    mart.recover()
    if days:
        orders_df = (
            orders_table(spark, lake)
            .read(months)
            .filter(is_in("string(date(order_purchase_timestamp))", days))
        )
        recomputed_df = daily_sales(
            _filter_facts_by_orders(orders_df, facts or load_facts(spark, lake))
        )
        unchanged_df = mart.read(months).filter(
            f"NOT {is_in('string(order_purchase_date)', days)}"
        )
        mart.replace_months(unchanged_df.unionByName(recomputed_df), months)
    return mart.read()


def _filter_facts_by_orders(orders_df: DataFrame, facts: Facts) -> Facts:
    """Restrict the facts to the given orders, so other rows are filtered at the scan and never shuffled."""
    join_keys = {
        "customers": "customer_id",
        "order_items": "order_id",
        "payments": "order_id",
    }

    def load_table(name: str) -> DataFrame:
        if name in join_keys:
            return among(facts.stored(name), orders_df, join_keys[name])
        return orders_df if name == ORDERS.name else facts.stored(name)

    return Facts(load_table, raw=set(facts.raw) - {ORDERS.name})


def _write_quarantine(
    validated_df: DataFrame, lake: Lake, ingestion_dates: Sequence[str]
) -> None:
    replace_partitions(
        build_quarantine_rows(validated_df, utc_now()),
        folder(lake.rejected, SNAPSHOTS),
        "ingestion_date",
        ingestion_dates,
    )


def _months_of(days: Sequence[str]) -> list[str]:
    return sorted({day.rpartition("-")[0] for day in days})
