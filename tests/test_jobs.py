"""Test the Bronze, Silver and Gold jobs on a small synthetic marketplace dataset."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from marketlake.__main__ import main
from marketlake.cleaning.tables import GEO_POINTS, ORDERS, SELLERS, TABLES
from marketlake.jobs.all_layers import run_all_layers, zone_counts
from marketlake.jobs.bronze import audit_bronze, run_bronze
from marketlake.jobs.gold import load_mart, publish_views, run_gold
from marketlake.jobs.report import DATASETS, refresh_report
from marketlake.jobs.silver import read_rejected, read_silver, run_silver
from marketlake.jobs.stages import StageFailed
from marketlake.operators.frames import from_rows
from marketlake.plans.marts import MARTS, Mart
from marketlake.registry import Registry
from marketlake.sources import files
from marketlake.sources.bronze import AUDIT_COLUMNS, Batch, append_batch, read_latest
from marketlake.sources.lake import Lake
from marketlake.sources.logs import GOLD_LOG, INGESTION_LOG, QUALITY_REPORT
from marketlake.sources.tables import read_table, write_table, write_tables
from tests.support import (
    make_facts,
    file_versions,
    order,
    make_raw_rows,
    values,
    write_file,
)

MORNING = datetime(2024, 9, 7, 2)
EVENING = datetime(2024, 9, 7, 20)
NEXT_DAY = datetime(2024, 9, 8, 2)
ORDER_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date\n"
SOURCES = {
    "customers": "customer_id,customer_unique_id,customer_state,customer_city\nc1,ana,sp,Santos\nc2,bia,RJ,Rio\n",
    "orders": ORDER_HEADER
    + "o1,c1,delivered,2024-01-05\no2,c2,shipped,2024-02-01\no2,c2,lost,2024-02-01\no3,c9,created,2024-02-01\n"
    + "o4,c1,lost,2024-02-02\n",
    "order_items": "order_id,order_item_id,product_id,seller_id,price,freight_value\n"
    "o1,1,p1,s1,10,1\no2,1,p9,s9,30,2\no3,1,p9,s1,5,0\no1,2,p1,s9,1,0\n",
    "products": "product_id,product_category_name,product_weight_g\np1,luz,100\n",
    "sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,00123, Santos ,NA\n",
    "payments": "order_id,payment_type,payment_installments,payment_value\no1,boleto,1,12\no2,voucher,2,32\n",
    "reviews": 'review_id,order_id,review_score,review_comment_message\nr1,o1,5,"so ""good""\nreally"\nr2,o4,1,\n',
    "geolocation": "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng\n123,-23,-46\n123,-24,-46\n123,99,0\n",
    "product_category_translation": "product_category_name,product_category_name_english\nluz,light\n",
}


def write_source_files(lake, **overrides):
    for table, text in {**SOURCES, **overrides}.items():
        if text is not None:
            write_file(f"{lake.raw}/{table}.csv", text)


def run_failing_job(job, *args, **kwargs):
    with pytest.raises(StageFailed) as exc_info:
        job(*args, **kwargs)
    return {outcome.name: outcome for outcome in exc_info.value.outcomes}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run the pipeline through Silver, restart it, and return the lake and the stages run by the restart."""
    lake = Lake.under(str(tmp_path_factory.mktemp("built")))
    batch = Batch.start(MORNING)
    write_source_files(lake)
    run_all_layers(spark, lake, batch, last_stage="silver")
    assert not Path(lake.gold).exists()
    return lake, list(run_all_layers(spark, lake, batch))


def test_bronze_adds_audit_columns_and_only_normalizes_null_markers(spark, lake):
    write_file(f"{lake.raw}/shops.csv", SOURCES["sellers"])
    batch = Batch.start(MORNING)
    [outcome] = run_bronze(
        spark, lake, batch, TABLES.only("sellers"), {"sellers": "shops.csv"}
    )
    assert (outcome.status, outcome.rows, outcome.filled_cells) == ("SUCCESS", 1, 3)
    assert re.fullmatch("batch_20240907_[0-9a-f]{6}", batch.id)
    assert values(
        read_latest(spark, f"{lake.bronze}/sellers"), *SELLERS.columns, *AUDIT_COLUMNS
    ) == [
        (
            "s1",
            "00123",
            " Santos ",
            None,
            MORNING,
            "shops.csv",
            batch.id,
            MORNING.date(),
        )
    ]


def test_every_table_is_attempted_before_a_stage_fails(spark, lake):
    extra_field_csv = SOURCES["products"] + "p2,luz,1,surplus\n"
    write_source_files(
        lake,
        sellers=None,
        geolocation="",
        reviews="review_id,order_id,review_score\n",
        products=extra_field_csv,
    )
    bronze_outcomes = run_failing_job(run_all_layers, spark, lake)
    assert not Path(lake.silver).exists()
    unsuccessful = {
        "sellers": "FAILED",
        "geolocation": "FAILED",
        "products": "FAILED",
        "reviews": "SKIPPED",
    }
    assert {name: outcome.status for name, outcome in bronze_outcomes.items()} == {
        **dict.fromkeys(TABLES, "SUCCESS"),
        **unsuccessful,
    }
    errors = dict(
        values(INGESTION_LOG.read(spark, lake), "table_name", "error_message")
    )
    assert {name for name in errors if errors[name]} == set(
        unsuccessful
    ) and "more fields" in errors["products"]

    silver_outcomes = run_failing_job(run_silver, spark, lake)
    assert {
        name for name, outcome in silver_outcomes.items() if outcome.status == "FAILED"
    } == set(unsuccessful)
    assert read_silver(spark, lake, ORDERS).count() == 3
    assert list(run_failing_job(run_gold, spark, lake)) == ["all"]
    assert not Path(lake.gold).exists()


def test_unclosed_quote_fails_table_and_is_counted_in_stage_summary(
    spark, lake, caplog
):
    trailing_rows = "".join(f"s{i},1,rio,RJ\n" for i in range(999))
    write_source_files(
        lake,
        sellers=f'seller_id,seller_zip_code_prefix,seller_city,seller_state\ns,1,santos,"SP\n{trailing_rows}',
    )
    with caplog.at_level("INFO", "marketlake"):
        outcomes = run_failing_job(
            run_bronze, spark, lake, tables=TABLES.only("sellers", "orders", "payments")
        )
    assert (
        "inside a quoted field" in outcomes["sellers"].error
        and not Path(lake.bronze, "sellers").exists()
    )
    assert "bronze: 2 SUCCESS, 0 SKIPPED, 1 FAILED; 7 rows in all" in caplog.messages


def test_restarted_batch_retries_only_failed_tables(spark, lake):
    batch = Batch.start(MORNING)
    tables = TABLES.only("orders", "sellers")
    write_source_files(lake, sellers=None)
    run_failing_job(run_bronze, spark, lake, batch, tables)
    committed_files = file_versions(f"{lake.bronze}/orders")
    write_file(
        f"{batch.folder(f'{lake.bronze}/sellers')}/part-0.parquet",
        "the remains of an interrupted write",
    )
    write_source_files(lake)
    run_bronze(spark, lake, batch, tables)
    assert file_versions(f"{lake.bronze}/orders") == committed_files
    assert values(audit_bronze(spark, lake, tables)) == [
        ("orders", 1, 5, 1, 5),
        ("sellers", 1, 1, 2, 1),
    ]


def test_read_latest_unions_batches_in_latest_partition_by_name(spark, lake):
    path = f"{lake.bronze}/things"
    with pytest.raises(FileNotFoundError):
        read_latest(spark, path)
    write_file(
        f"{path}/ingestion_date=2024-09-01/batch_id=old/part-0.parquet",
        "unreadable, so it must not be opened",
    )
    append_batch(
        from_rows(spark, [("1", "2")], "a STRING, b STRING"),
        path,
        Batch.start(MORNING),
        "x.csv",
    )
    append_batch(
        from_rows(spark, [("3", "4")], "c STRING, a STRING"),
        path,
        Batch.start(EVENING),
        "x.csv",
    )
    Path(Batch.start(NEXT_DAY).folder(path)).mkdir(parents=True)
    assert values(read_latest(spark, path), "a", "b", "c") == [
        ("1", "2", None),
        ("4", None, "3"),
    ]


def test_silver_keeps_first_same_day_duplicate_and_overwrites_on_new_day(spark, lake):
    tables = TABLES.only("orders")

    def ingest_orders(records, loaded_at, batch_id):
        write_source_files(lake, orders=ORDER_HEADER + records)
        run_bronze(spark, lake, Batch.start(loaded_at, batch_id=batch_id), tables)

    ingest_orders(
        "bad,c,lost,2024-01-01\no1,c,created,2024-01-01\no1,c,approved,2024-01-01\n",
        MORNING,
        "z",
    )
    ingest_orders("o1,c,shipped,2024-01-01\n", EVENING, "a")
    [outcome] = run_silver(spark, lake, tables)
    assert (outcome.bronze_rows, outcome.rows, outcome.rejected_rows) == (4, 1, 1)
    assert values(read_silver(spark, lake, ORDERS), "order_status") == [("created",)]
    assert read_rejected(spark, lake, ORDERS).first().rejection_timestamp is not None

    ingest_orders("o2,c,created,2024-01-01\n", NEXT_DAY, "b")
    run_silver(spark, lake, tables)
    assert values(read_silver(spark, lake, ORDERS), "order_id") == [("o2",)]
    assert read_rejected(spark, lake, ORDERS).isEmpty()
    assert values(QUALITY_REPORT.read(spark, lake), "status") == [("PASS",)] * 5


def test_corrupt_bronze_file_leaves_silver_unchanged(spark, lake):
    write_source_files(lake)
    run_all_layers(spark, lake, tables=TABLES.only("payments"), last_stage="silver")
    [bronze_file], before = map(Path, file_versions(lake.bronze)), file_versions(
        lake.silver
    )
    content = bronze_file.read_bytes()
    bronze_file.write_bytes(content[:4] + bytes(40) + content[44:])
    bronze_file.with_name(f".{bronze_file.name}.crc").unlink()
    run_failing_job(run_silver, spark, lake, TABLES.only("payments"))
    assert file_versions(lake.silver) == before


def test_partially_committed_batch_does_not_overwrite_silver(spark, lake):
    tables = TABLES.only("payments")
    write_source_files(lake)
    run_all_layers(spark, lake, Batch.start(MORNING), tables, last_stage="silver")
    before = file_versions(lake.silver)
    interrupted_batch = Batch.start(NEXT_DAY)
    run_bronze(spark, lake, interrupted_batch, tables)
    Path(interrupted_batch.folder(f"{lake.bronze}/payments"), "_SUCCESS").unlink()
    assert (
        "half written"
        in run_failing_job(run_silver, spark, lake, tables)["payments"].error
    )
    assert file_versions(lake.silver) == before
    run_bronze(spark, lake, interrupted_batch, tables)
    assert [outcome.rows for outcome in run_silver(spark, lake, tables)] == [2]


def test_batches_without_file_row_are_deduplicated_in_load_order(spark, lake):
    for loaded_at, status, row_count in (
        (MORNING, "created", 1),
        (EVENING, "shipped", 500),
    ):
        raw_df = make_raw_rows(
            spark,
            ORDERS,
            [order(f"o{i}", order_status=status) for i in range(row_count)],
        )
        append_batch(
            raw_df.drop("file_row").coalesce(1),
            f"{lake.bronze}/orders",
            Batch.start(loaded_at),
            "orders.csv",
        )
    run_silver(spark, lake, TABLES.only("orders"))
    assert values(
        read_silver(spark, lake, ORDERS).filter("order_id = 'o0'"), "order_status"
    ) == [("created",)]


def test_failed_multi_table_write_preserves_all_existing_tables(spark, lake):
    first_path = f"{lake.gold}/first"
    second_path = f"{lake.gold}/second"
    write_tables({first_path: spark.range(1), second_path: spark.range(1)})
    with pytest.raises(Exception, match="no space"):
        write_tables(
            {
                first_path: spark.range(5),
                second_path: spark.range(5).filter("id < 4 OR raise_error('no space')"),
            }
        )
    assert (
        values(read_table(spark, first_path))
        == values(read_table(spark, second_path))
        == [(0,)]
    )
    assert values(
        write_table(
            read_table(spark, first_path).selectExpr("id + 1 AS id"), first_path
        )
    ) == [(1,)]


def test_interrupted_table_swap_loses_no_rows(spark, lake, monkeypatch):
    def fail_after_one_file(spark, source, target):
        part_file = next(Path(source).glob("part-*"))
        part_file.rename(Path(target, part_file.name))
        raise OSError("stopped")

    path = f"{lake.gold}/table"
    new_df = spark.range(10, 20, numPartitions=3)
    write_table(spark.range(1), path)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "move_table", fail_after_one_file)
        write_table(new_df, path)
    assert values(read_table(spark, path)) == values(new_df)
    with pytest.raises(Exception, match="no space"):
        write_table(spark.range(5).filter("id < 4 OR raise_error('no space')"), path)
    assert values(spark.read.parquet(path)) == values(new_df)


def test_reading_partially_written_table_raises(spark, lake):
    write_file(f"{lake.silver}/orders/part-0.parquet", "one task finished")
    write_file(f"{lake.silver}/orders/_temporary/0/part-1.parquet", "another did not")
    with pytest.raises(FileNotFoundError, match="half written"):
        read_silver(spark, lake, ORDERS)


def test_silver_run_includes_foreign_key_checks_and_registered_tables(spark, lake):
    write_source_files(lake)
    tables = TABLES.register(GEO_POINTS)
    run_all_layers(spark, lake, tables=tables, foreign_keys=True, last_stage="silver")
    report = QUALITY_REPORT.read(spark, lake)
    assert report.count() == 25 + 6 + 3
    assert [
        rule for (rule,) in values(report.filter("failed_records = 1"), "rule_id")
    ] == [
        "DQ-ITM-006",
        "DQ-ITM-007",
        "DQ-ITM-008",
        "DQ-ORD-003",
        "DQ-ORD-006",
        "DQ-PNT-002",
        "DQ-REV-004",
    ]
    assert read_silver(spark, lake, GEO_POINTS).count() == 2


def test_child_table_fails_when_foreign_key_parent_fails(spark, lake):
    write_source_files(lake)
    run_bronze(spark, lake, tables=TABLES.only("orders"))
    outcomes = run_failing_job(
        run_silver, spark, lake, TABLES.only("orders", "customers"), foreign_keys=True
    )
    assert "customers failed" in outcomes["orders"].error


def test_restarted_run_resumes_from_first_incomplete_stage(spark, built):
    lake, restarted_stages = built
    assert restarted_stages == ["gold"]
    counts = {
        (zone, table): row_count
        for zone, table, row_count in values(zone_counts(spark, lake))
    }
    assert len(counts) == 36
    assert [counts[zone, "orders"] for zone in ("bronze", "silver", "rejected")] == [
        5,
        3,
        1,
    ]
    assert [
        log.read(spark, lake).count() for log in (INGESTION_LOG, QUALITY_REPORT)
    ] == [9, 25]
    assert dict(values(GOLD_LOG.read(spark, lake), "table_name", "rows_written")) == {
        name: counts["gold", name] for name in MARTS
    }


def test_marts_are_written_in_sort_order(spark, built):
    rows = load_mart(spark, built[0], "customer_lifetime_value").collect()
    assert [(row.customer_unique_id, row.total_payment_value) for row in rows] == [
        ("bia", 32),
        ("ana", 12),
    ]


def test_report_is_built_from_materialized_marts_only(spark, built, lake):
    row_counts = {
        outcome.name: outcome.rows for outcome in refresh_report(spark, built[0])
    }
    assert list(row_counts) == list(DATASETS) and (
        row_counts["kpi_sales"],
        row_counts["rank_sellers"],
    ) == (1, 0)
    assert (
        spark.read.parquet(f"{built[0].reports}/kpi_customers")
        .first()
        .median_customer_clv
        == 22
    )
    with pytest.raises(FileNotFoundError):
        refresh_report(spark, lake)
    with pytest.raises(KeyError, match="unknown name"):
        load_mart(spark, built[0], "weekly_sales")


def test_views_reflect_latest_gold_run_and_mart_failures_are_isolated(spark, lake):
    valid_mart = Mart("order_ids", lambda facts: facts.orders.select("order_id"))
    broken_mart = Mart("broken", lambda facts: facts.orders.select("no_such_column"))
    run_gold(
        spark, lake, Registry(valid_mart), facts=make_facts(spark, orders=[order("a")])
    )
    for _ in range(2):
        publish_views(spark, lake, Registry(valid_mart), namespace="trial")
    assert values(spark.sql("SELECT * FROM trial.order_ids")) == [("a",)]

    run_failing_job(
        run_gold,
        spark,
        lake,
        Registry(broken_mart, valid_mart),
        facts=make_facts(spark, orders=[order("b")]),
    )
    assert values(spark.sql("SELECT * FROM trial.order_ids")) == [("b",)]
    log_rows = values(GOLD_LOG.read(spark, lake), "table_name", "status")
    assert log_rows == [("broken", "FAILED"), ("order_ids", "SUCCESS")]


def test_cli_runs_full_load_then_incremental_merge(spark, lake):
    root = str(Path(lake.raw).parent)
    assert main(["gold", root]) == 1
    write_source_files(lake)
    assert main(["all", root, "--date", "2024-09-07"]) == main(["views", root]) == 0
    write_source_files(lake, orders=ORDER_HEADER + "o1,c1,delivered,2024-03-09\n")
    run_bronze(spark, lake, Batch.start(NEXT_DAY), TABLES.only("orders"))
    assert main(["merge", root]) == main(["backfill", root]) == 0
    assert values(
        load_mart(spark, lake, "daily_sales"),
        "order_purchase_date",
        "total_payment_value",
    ) == [
        (date(2024, 2, 1), 32),
        (date(2024, 3, 9), 12),
    ]
    assert spark.read.parquet(f"{lake.silver}/order_snapshots").count() == 4

    incremental_rows = values(spark.table("gold.daily_sales"))
    run_gold(spark, lake, MARTS.only("daily_sales"))
    assert values(spark.table("gold.daily_sales")) == incremental_rows != []
