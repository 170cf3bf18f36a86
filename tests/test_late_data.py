"""Test reloads, quarantine replays, stage metrics and dropped duplicates on the synthetic dataset from the job tests."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from marketlake.__main__ import main
from marketlake.cleaning.quality import find_dropped_duplicates
from marketlake.cleaning.tables import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, TABLES
from marketlake.jobs import replay
from marketlake.jobs.all_layers import run_all_layers, run_history
from marketlake.jobs.gold import load_mart, load_facts
from marketlake.jobs.incremental import merge_orders, start_incremental
from marketlake.jobs.reload import reload_table
from marketlake.jobs.report import unpivot_visuals, serve_report
from marketlake.jobs.silver import read_rejected, read_silver, run_silver
from marketlake.jobs.stages import run_concurrently
from marketlake.operators import joins
from marketlake.operators.frames import from_rows
from marketlake.plans.facts import Facts
from marketlake.plans.marts import MARTS
from marketlake.plans.slicers import Slicer
from marketlake.sources.bronze import Batch
from marketlake.sources.deliveries import DELIVERY_SCHEMA, concat_files
from marketlake.sources.lake import Lake
from marketlake.sources.logs import GOLD_LOG, INGESTION_LOG, QUALITY_REPORT
from tests.support import file_versions, order, order_extracts, make_raw_rows, values
from tests.test_jobs import (
    EVENING,
    MORNING,
    NEXT_DAY,
    SOURCES,
    run_failing_job,
    write_source_files,
)


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("original")
    write_source_files(
        Lake.under(str(root)),
        sellers=SOURCES["sellers"].replace("NA", "SP"),
        order_items=SOURCES["order_items"]
        + "late,1,p1,s1,7,1\nlate,2,p9,s1,8,1\nlate,3,p1,s1,-1,1\n",
        payments=SOURCES["payments"]
        + "late,boleto,1,9\nlate,BOLETO,1,9\nstray,boleto,1,4\n",
    )
    run_all_layers(
        spark, Lake.under(str(root)), Batch.start(MORNING), foreign_keys=True
    )
    return root


@pytest.fixture
def loaded(original, tmp_path):
    """Return a lake fully loaded with foreign key checks. Child rows reference missing orders `late` and `stray`."""
    return Lake.under(str(shutil.copytree(original, tmp_path / "loaded")))


def merge_late_orders(spark, lake):
    late_orders = [
        order("late", customer_id="c1"),
        order("stray", customer_id="nobody"),
        order("o1", customer_id="gone"),
    ]
    start_incremental(spark, lake)
    merge_orders(
        order_extracts(spark, {NEXT_DAY: late_orders}), lake, foreign_keys=True
    )


def test_reload_updates_only_target_table_and_dependent_marts(spark, loaded):
    root = Path(loaded.raw).parent
    write_source_files(
        loaded, reviews="review_id,order_id,review_score\nr1,o1,1\nr3,o2,2\nr4,o2,9\n"
    )
    command = [
        "reload",
        str(root),
        "--table",
        "reviews",
        "--date",
        "2024-09-07",
        "--batch-id",
        "a",
        "--foreign-keys",
    ]
    before = file_versions(root)
    assert main(command) == 0
    after = file_versions(root)
    changed_dirs = {
        Path(file).relative_to(root).parts[:2]
        for file, _ in before.items() ^ after.items()
    }
    assert {parts for parts in changed_dirs if parts[0] != "logs"} == {
        *((zone, "reviews") for zone in ("bronze", "silver", "rejected")),
        *(
            ("gold", name)
            for name in set(MARTS)
            - {"daily_sales", "product_performance", "seller_performance"}
        ),
    }
    assert values(read_silver(spark, loaded, REVIEWS), "review_id", "review_score") == [
        ("r1", 5),
        ("r3", 2),
    ]
    assert values(load_mart(spark, loaded, "monthly_revenue"), "avg_review_score") == [
        (2,),
        (5,),
    ]
    assert [
        log.read(spark, loaded).count()
        for log in (INGESTION_LOG, QUALITY_REPORT, GOLD_LOG)
    ] == [10, 31, 9]
    assert (
        dict(values(QUALITY_REPORT.read(spark, loaded), "rule_id", "failed_records"))[
            "DQ-REV-003"
        ]
        == 1
    )
    assert main(command) == 0 and file_versions(root) == after


def test_reload_skips_gold_for_table_without_dependent_marts(spark, loaded):
    geolocation_df = make_raw_rows(
        spark, TABLES["geolocation"], [{"geolocation_zip_code_prefix": "7"}]
    )
    outcomes = reload_table(
        spark, loaded, "geolocation", Batch.start(EVENING), delivery=geolocation_df
    )
    assert {stage: outcome.rows for stage, [outcome] in outcomes.items()} == {
        "bronze": 1,
        "silver": 2,
    }


def test_marts_depend_only_on_declared_tables(spark, loaded):
    facts = load_facts(spark, loaded)

    def is_unchanged(name):
        mart = MARTS[name]
        declared_facts = Facts(
            lambda table: facts.stored(table).filter(str(mart.depends_on(table)))
        )
        return values(mart.build(declared_facts)) == values(
            load_mart(spark, loaded, name)
        )

    assert run_concurrently(spark, is_unchanged, MARTS) == dict.fromkeys(MARTS, True)


def test_concat_files_numbers_rows_by_file_id_then_record_order(spark):
    contents = {
        2**62: "a\nlast\n",
        -5: "a\nfirst\nsecond\n",
        0: 'a\n"broken',
        1: None,
        3: "b,a\n,third",
    }
    files_df = from_rows(
        spark,
        [(file_id, "f.csv", MORNING, text) for file_id, text in contents.items()],
        DELIVERY_SCHEMA,
    )
    assert values(concat_files(files_df, ["a"])) == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
        (4, "last"),
    ]
    assert concat_files(files_df.limit(0), ["a"]).isEmpty()


def test_replay_releases_rows_with_late_arriving_parents_and_is_idempotent(
    spark, loaded
):
    merge_late_orders(spark, loaded)
    payment_files_before = file_versions(f"{loaded.silver}/payments")
    assert values(
        replay.outcomes_by_order(replay.replay_quarantine(spark, loaded))
    ) == [
        ("order_items", "late", "DQ-ITM-006", "DQ-ITM-007", 1),
        ("order_items", "late", "DQ-ITM-006", "released", 1),
        ("order_items", "o1", "DQ-ITM-008", "DQ-ITM-008", 1),
        ("order_items", "o2", "DQ-ITM-007", "DQ-ITM-007", 1),
        ("order_items", "o3", "DQ-ITM-006", "DQ-ITM-006", 1),
        ("payments", "late", "DQ-PAY-005", "released", 2),
        ("payments", "stray", "DQ-PAY-005", "DQ-PAY-005", 1),
        ("reviews", "o4", "DQ-REV-004", "DQ-REV-004", 1),
    ]
    assert values(read_silver(spark, loaded, ORDER_ITEMS), "order_id", "price") == [
        ("late", 7),
        ("o1", 10),
    ]
    assert values(
        read_rejected(spark, loaded, ORDER_ITEMS).filter("order_id = 'late'"),
        "dq_failure_reason",
    ) == [
        ("price must be >= 0",),
        ("product_id must exist in products",),
    ]
    files_after_replay = file_versions(loaded.silver) | file_versions(loaded.rejected)
    assert payment_files_before.items() <= files_after_replay.items()
    assert main(["replay", str(Path(loaded.raw).parent)]) == 0
    assert (
        file_versions(loaded.silver) | file_versions(loaded.rejected)
        == files_after_replay
    )


@pytest.mark.parametrize("cleaned_anew", [False, True])
def test_replay_interrupted_between_writes_recovers_without_data_loss_or_duplicates(
    spark, loaded, monkeypatch, cleaned_anew
):
    def fail_write(*_):
        raise OSError("stopped")

    tables = TABLES.only("payments")
    merge_late_orders(spark, loaded)
    with monkeypatch.context() as patched:
        patched.setattr(replay, "write_table", fail_write)
        run_failing_job(replay.replay_quarantine, spark, loaded, tables)
    if cleaned_anew:
        run_silver(spark, loaded, tables)
    replay.replay_quarantine(spark, loaded, tables)
    matched = [("late",), ("late",), ("o1",), ("o2",)]
    orphans = [("stray",)]
    assert values(read_silver(spark, loaded, PAYMENTS), "order_id") == (
        matched + orphans if cleaned_anew else matched
    )
    assert values(read_rejected(spark, loaded, PAYMENTS), "order_id") == (
        [] if cleaned_anew else orphans
    )


def test_stage_metrics_are_recorded_even_on_failure(spark, loaded):
    write_source_files(loaded, sellers='seller_id\n"cut', reviews="review_id\n")
    run_failing_job(
        run_all_layers,
        spark,
        loaded,
        Batch.start(NEXT_DAY),
        TABLES.only("sellers", "reviews", "payments"),
    )
    assert values(run_history(spark, loaded).drop("finished_at")) == [
        (1, "bronze", 9, 0, 0, 27, 0, "SUCCESS"),
        (1, "gold", 9, 0, 0, 13, 0, "SUCCESS"),
        (1, "silver", 9, 0, 0, 12, 12, "SUCCESS"),
        (2, "bronze", 1, 1, 1, 2, 0, "FAILED"),
    ]


def test_serve_report_computes_shares_and_subtotals_after_filtering(spark, loaded):
    slicers = [
        Slicer.among("regional_sales", "customer_state", "RJ"),
        Slicer.among("payment_behavior", "payment_type", "boleto"),
        Slicer.among("seller_performance", "seller_state"),
    ]
    cells = {
        tuple(row[:3]): row[3]
        for row in values(unpivot_visuals(serve_report(spark, loaded.gold, slicers)))
    }
    assert cells["regional_drilldown", "total||", "total_payment_value"] == 32
    assert cells["regional_drilldown", "state|RJ|", "avg_review_score"] is None
    assert cells["revenue_share", "payment_type|boleto", "revenue_share"] == 1
    assert (
        cells["clv_histogram", "0", "customers"] == 2
        and cells["top_customers", "ana", "sort_position"] == 2
    )
    assert not any(dataset == "top_sellers" for dataset, _, _ in cells)


@pytest.mark.parametrize("salted", [False, True])
def test_dropped_duplicates_are_compared_with_retained_record_after_cleaning(
    spark, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    records = [
        order("a", order_status="lost"),
        order("a", order_approved_at="2024-01-11"),
        order("b"),
        order("b", "2024-01-10T12:00", order_status=" Delivered"),
        order("alone"),
        order(None, customer_id="c"),
        order("NA", customer_id=None),
    ]
    assert values(
        find_dropped_duplicates(ORDERS, make_raw_rows(spark, ORDERS, records))
    ) == [
        (
            "orders",
            2,
            "a",
            1,
            "order_approved_at,order_status",
            None,
            "DQ-ORD-003",
            True,
        ),
        ("orders", 4, "b", 3, None, None, None, False),
        ("orders", 7, None, 6, "customer_id", "DQ-ORD-001", "DQ-ORD-001", False),
    ]
    assert find_dropped_duplicates(ORDERS, make_raw_rows(spark, ORDERS, [])).isEmpty()
