from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from marketlake.jobs import incremental
from marketlake.operators import joins
from marketlake.operators.frames import from_rows
from marketlake.plans.marts import daily_sales
from marketlake.sources import monthly
from marketlake.sources.tables import write_table
from tests.support import (
    customer,
    make_facts,
    file_versions,
    item,
    order,
    order_extracts,
    payment,
    values,
    work_done,
)

MONDAY = datetime(2024, 9, 2)
TUESDAY = datetime(2024, 9, 3)
LOADS = {
    MONDAY: [
        order("moves", "2024-03-01", order_status="shipped"),
        order("new", "2024-03-20"),
        order("bad", "never"),
    ],
    TUESDAY: [order("moves", "2024-03-02"), order("stays", order_status="lost")],
}
EXPECTED_MERGED_ORDERS = [
    ("moves", datetime(2024, 3, 2), None, TUESDAY.date()),
    ("neighbour", datetime(2024, 3, 9), None, None),
    ("new", datetime(2024, 3, 20), None, MONDAY.date()),
    ("stays", datetime(2024, 1, 5), None, None),
]


@pytest.fixture
def facts(spark, lake):
    """Seed three monthly order partitions and return their facts. `LOADS` moves February's only order to March."""
    facts = make_facts(
        spark,
        orders=[
            order("stays", "2024-01-05"),
            order("moves", "2024-02-10", order_approved_at="2024-02-11"),
            order("neighbour", "2024-03-09"),
        ],
        payments=[
            payment("stays", "1"),
            payment("moves", "2"),
            payment("neighbour", "3"),
            payment("new", "4"),
        ],
    )
    incremental.orders_table(spark, lake).write(facts.silver("orders"))
    return facts


def merge(spark, lake, *load_times):
    return incremental.merge_orders(
        order_extracts(
            spark, {load_time: LOADS[load_time] for load_time in load_times}
        ),
        lake,
    )


def read_stored_orders(spark, lake):
    orders_df = incremental.orders_table(spark, lake).read()
    return values(
        orders_df,
        "order_id",
        "order_purchase_timestamp",
        "order_approved_at",
        "last_ingestion_date",
    )


def test_merge_is_idempotent_and_handles_out_of_order_extracts(spark, lake, facts):
    for load_time in (TUESDAY, MONDAY, MONDAY):
        merge(spark, lake, load_time)
    assert read_stored_orders(spark, lake) == EXPECTED_MERGED_ORDERS
    rejects_df = spark.read.parquet(f"{lake.rejected}/order_snapshots")
    assert values(rejects_df, "order_id", "dq_rule_id") == [
        ("bad", "DQ-ORD-004"),
        ("stays", "DQ-ORD-003"),
    ]


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_days(
    spark, lake, facts
):
    incremental.daily_sales_table(spark, lake).write(daily_sales(facts))
    january_paths = [
        f"{lake.silver}/orders/month=2024-01",
        f"{lake.gold}/daily_sales/month=2024-01",
    ]
    versions_before = list(map(file_versions, january_paths))
    affected_dates = merge(spark, lake, MONDAY, TUESDAY)
    assert affected_dates == ["2024-02-10", "2024-03-02", "2024-03-20"]
    for _ in range(2):
        sales_df = incremental.refresh_daily_sales(spark, lake, affected_dates, facts)
        assert values(sales_df, "order_purchase_date", "total_payment_value") == [
            (date(2024, 1, 5), 1),
            (date(2024, 3, 2), 2),
            (date(2024, 3, 9), 3),
            (date(2024, 3, 20), 4),
        ]
    assert (
        all(versions_before)
        and list(map(file_versions, january_paths)) == versions_before
    )


def test_unaffected_partitions_are_not_fully_read_or_shuffled_with_broadcast_disabled(
    spark, lake, configure, monkeypatch
):
    """Overwrite January with an incompatible non-key column type so that reading full rows from it would fail."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    order_ids = [f"old-{index}" for index in range(5000)]
    facts = make_facts(
        spark,
        orders=[
            order("moves", "2024-02-10"),
            *(order(order_id, "2024-01-05") for order_id in order_ids),
        ],
        payments=[payment(order_id, "2") for order_id in ["moves", *order_ids]],
        order_items=[item(order_id, "1") for order_id in order_ids],
        customers=[customer(order_id, order_id) for order_id in order_ids],
    )
    incremental.orders_table(spark, lake).write(facts.silver("orders"))
    incremental.daily_sales_table(spark, lake).write(daily_sales(facts))
    incompatible_df = from_rows(
        spark,
        [(order_id, [0]) for order_id in order_ids],
        "order_id STRING, order_status ARRAY<INT>",
    )
    incompatible_df.write.parquet(f"{lake.silver}/orders/month=2024-01", "overwrite")
    with pytest.raises(Exception, match="month=2024-01"):
        incremental.orders_table(spark, lake).read().collect()

    with work_done(spark) as metrics:
        sales_df = incremental.refresh_daily_sales(
            spark, lake, merge(spark, lake, TUESDAY), facts
        )
    assert 0 < metrics["shuffled_records"] < 200
    daily_totals = values(sales_df, "order_purchase_date", "total_payment_value")
    assert daily_totals == [(date(2024, 1, 5), 10_000), (date(2024, 3, 2), 2)]


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, lake, facts, monkeypatch
):
    def delete_partitions_and_fail(df, path, column, months):
        for month in months:
            shutil.rmtree(f"{path}/{column}={month}")
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(monthly, "replace_partitions", delete_partitions_and_fail)
        merge(spark, lake, MONDAY, TUESDAY)
    assert "2024-02-10" in merge(spark, lake, MONDAY, TUESDAY)
    assert read_stored_orders(spark, lake) == EXPECTED_MERGED_ORDERS


def test_merge_rejects_table_not_partitioned_by_month(spark, lake):
    write_table(
        make_facts(spark, orders=[order("a")]).silver("orders"), f"{lake.silver}/orders"
    )
    with pytest.raises(ValueError, match="start_incremental"):
        merge(spark, lake, MONDAY)


def test_backfill_overwrites_snapshot_and_rejects_only_for_rerun_date(spark, lake):
    incremental.backfill_orders(order_extracts(spark, LOADS), lake)
    snapshots_df = incremental.backfill_orders(
        order_extracts(spark, {MONDAY: [order("mended")]}), lake
    )
    assert values(snapshots_df, "ingestion_date", "order_id") == [
        (MONDAY.date(), "mended"),
        (TUESDAY.date(), "moves"),
    ]
    assert values(
        spark.read.parquet(f"{lake.rejected}/order_snapshots"), "order_id"
    ) == [("stays",)]
    snapshots_df = incremental.backfill_orders(
        order_extracts(spark, {TUESDAY: [order(None)]}), lake
    )
    assert values(snapshots_df, "order_id") == [("mended",)]
