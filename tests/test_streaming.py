"""Test streaming queries with out-of-order data, restarts between input batches and micro-batch replays."""

from __future__ import annotations

import itertools
import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest

from marketlake.cleaning.cleaner import clean_table
from marketlake.cleaning.tables import ORDERS, ORDER_ITEMS, PAYMENTS, TABLES
from marketlake.jobs.bronze import audit_bronze
from marketlake.jobs.silver import read_checked, read_silver, run_silver
from marketlake.operators.frames import from_rows
from marketlake.sources.bronze import AUDIT_SCHEMA, read_history, utc_now
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.logs import INGESTION_LOG
from marketlake.streaming.daily_revenue import read_daily_revenue, stream_daily_revenue
from marketlake.streaming.ingest import (
    stream_csv_to_bronze,
    stream_to_bronze,
    stream_to_silver,
)
from marketlake.streaming.order_status import (
    order_status_table,
    summarize_order_status,
    stream_order_status,
)
from marketlake.streaming.runner import STATE_STORE_SETTINGS, read_parquet_stream
from marketlake.streaming.seller_totals import seller_totals_table, stream_seller_totals
from tests.support import (
    make_facts,
    file_versions,
    item,
    order,
    order_extracts,
    payment,
    make_raw_rows,
    values,
    work_done,
    write_file,
)


@pytest.fixture
def checkpoint_path(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def deliver(spark, lake):
    """Return a function that appends raw records to a table's landing directory and reads it as a stream."""

    def append_and_read_stream(spec, records):
        landing_dir = f"{lake.raw}/{spec.name}"
        if records:
            make_raw_rows(spark, spec, records).coalesce(1).write.parquet(
                landing_dir, "append"
            )
        return read_parquet_stream(spark, landing_dir, spec.raw_schema)

    return append_and_read_stream


def delete_last_commit(checkpoint_path):
    """Delete the last checkpoint commit to simulate a crash between the sink write and the commit."""
    commits_dir = Path(checkpoint_path) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_bronze_ingests_each_row_exactly_once(spark, lake, checkpoint_path):
    def run_stream():
        query = stream_csv_to_bronze(
            spark,
            lake.raw,
            ["a", "b"],
            lake,
            "things",
            checkpoint_path,
            files_per_batch=1,
        )
        query.awaitTermination()

    write_file(f"{lake.raw}/first.csv", 'a,b\n1,"x\ny"\n1,"x\ny"\n')
    run_stream()
    delete_last_commit(checkpoint_path)
    write_file(f"{lake.raw}/second.csv", "a,b\n 2,NA\n")
    write_file(f"{lake.raw}/third.csv", "a,b\n")
    run_stream()
    run_stream()
    bronze_df = read_history(spark, f"{lake.bronze}/things", "a STRING, b STRING")
    assert values(bronze_df, "a", "b", "source_file_name") == [
        (" 2", None, "second.csv"),
        ("1", "x\ny", "first.csv"),
        ("1", "x\ny", "first.csv"),
    ]
    for ingested_at, ingestion_date in values(
        bronze_df, "ingestion_timestamp", "ingestion_date"
    ):
        assert ingested_at.date() == ingestion_date and abs(
            utc_now() - ingested_at
        ) < timedelta(minutes=30)
    assert values(audit_bronze(spark, lake, ["things"])) == [("things", 2, 3, 3, 3)]


def test_streamed_csv_is_stored_unchanged_and_malformed_files_are_logged(
    spark, lake, checkpoint_path
):
    csv_files = {
        "sound [1]+%.csv": 'b,a\r\n"x\r\ny",1\r\n',
        "wide.csv": "a,b\n1,2,3\n",
        "open.csv": 'a,b\n1,"x\n2,y\n',
    }
    for name, content in {**csv_files, "blank.csv": "\n"}.items():
        write_file(f"{lake.raw}/{name}", content)
    stream_csv_to_bronze(
        spark, lake.raw, ["a", "b"], lake, "things", checkpoint_path
    ).awaitTermination()
    assert values(
        read_history(spark, f"{lake.bronze}/things", "a STRING, b STRING"), "a", "b"
    ) == [("1", "x\r\ny")]
    assert values(
        INGESTION_LOG.read(spark, lake), "status", "source_file", "rows_ingested"
    ) == [
        *(("FAILED", name, 0) for name in ("blank.csv", "open.csv", "wide.csv")),
        ("SUCCESS", "sound [1]+%.csv", 1),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_silver_keeps_first_streamed_record(spark, lake, checkpoint_path, file_format):
    """The first record of o0 is in the smallest file, whose name sorts last."""

    def write_input_file(name, status, num_orders, mtime):
        rows = [order(f"o{i}", order_status=status) for i in range(num_orders)] + [
            order("o0")
        ]
        table = make_raw_rows(spark, ORDERS, rows).drop("file_row").toArrow()
        path = write_file(f"{lake.raw}/{name}", "")
        (
            pyarrow.csv.write_csv
            if file_format == "csv"
            else pyarrow.parquet.write_table
        )(table, path)
        os.utime(path, (mtime, mtime))

    def run_stream():
        sink_args = lake, "orders", checkpoint_path
        if file_format == "csv":
            return stream_csv_to_bronze(
                spark, lake.raw, list(ORDERS.columns), *sink_args
            ).awaitTermination()
        schema = ", ".join(f"{name} STRING" for name in ORDERS.columns)
        return stream_to_bronze(
            read_parquet_stream(spark, lake.raw, schema), *sink_args
        ).awaitTermination()

    write_input_file("z", "created", 1, 1000)
    write_input_file("y", "approved", 300, 2000)
    run_stream()
    write_input_file("x", "shipped", 900, 3000)
    run_stream()
    run_silver(spark, lake, TABLES.only("orders"))
    silver_df = read_silver(spark, lake, ORDERS).filter("order_id IN ('o0', 'o1')")
    assert values(silver_df, "order_id", "order_status") == [
        ("o0", "created"),
        ("o1", "approved"),
    ]


def test_stream_rejects_bracketed_path_to_avoid_duplicate_reads(
    spark, lake, checkpoint_path, deliver
):
    stream_df = deliver(PAYMENTS, [payment("a", "1")])
    part_file = next(Path(lake.raw, "payments").glob("part-*"))
    part_file.with_name("copy[1].parquet").write_bytes(part_file.read_bytes())
    with pytest.raises(Exception, match="brackets: file"):
        stream_to_bronze(
            stream_df, lake, "payments", checkpoint_path
        ).awaitTermination()


def test_interrupted_micro_batch_is_rewritten_with_original_timestamp(
    spark, lake, checkpoint_path, deliver
):
    def ingest_and_read_bronze(records):
        stream_to_bronze(
            deliver(PAYMENTS, records), lake, "payments", checkpoint_path
        ).awaitTermination()
        return values(
            read_history(spark, f"{lake.bronze}/payments", PAYMENTS.raw_schema)
        ), file_versions(lake.bronze)

    rows, files = ingest_and_read_bronze([payment("a", "1")])
    delete_last_commit(checkpoint_path)
    next(Path(lake.bronze).rglob("_SUCCESS")).unlink()
    replayed_rows, replayed_files = ingest_and_read_bronze([])
    assert replayed_rows == rows and replayed_files != files


def test_streamed_payments_match_batch_cleaner_output(
    spark, lake, checkpoint_path, deliver
):
    early_records = [payment("a", "1.0"), payment("a", "0"), payment("b", "-1")]
    late_records = [
        payment("a", "1.00"),
        payment("a", "-0.0"),
        payment("a", "1", payment_type="Boleto"),
        payment("b", "-1"),
    ]
    for records in (early_records, late_records, []):
        stream_to_silver(
            deliver(PAYMENTS, records), lake, PAYMENTS, checkpoint_path
        ).awaitTermination()
        delete_last_commit(checkpoint_path)
    expected = values(
        clean_table(
            PAYMENTS, make_raw_rows(spark, PAYMENTS, early_records + late_records)
        )
    )
    assert (
        values(read_checked(spark, lake, PAYMENTS)) == expected and len(expected) == 4
    )
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)


def test_stream_with_trigger_interval_keeps_running(
    spark, lake, checkpoint_path, deliver
):
    query = stream_to_silver(
        deliver(PAYMENTS, [payment("a", "1")]),
        lake,
        PAYMENTS,
        checkpoint_path,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        deliver(PAYMENTS, [payment("a", "1"), payment("b", "2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(read_checked(spark, lake, PAYMENTS), "order_id") == [("a",), ("b",)]


def test_stream_to_silver_rejects_table_with_keep_first_deduplication(
    lake, checkpoint_path, deliver
):
    with pytest.raises(ValueError, match="order of its records"):
        stream_to_silver(deliver(ORDERS, [order("a")]), lake, ORDERS, checkpoint_path)


def test_daily_revenue_handles_late_payments_and_out_of_order_records(
    spark, lake, checkpoint_path, deliver
):
    def ingest_and_read_revenue(orders, payments):
        streams = deliver(ORDERS, orders), deliver(PAYMENTS, payments)
        stream_daily_revenue(*streams, lake, checkpoint_path).awaitTermination()
        return values(read_daily_revenue(spark, lake))

    early_orders = [
        order("moves", "2024-01-01", file_row=10),
        order("spoilt", "2024-01-02", file_row=11),
    ]
    early_payments = [
        payment("moves", "0.1"),
        payment("spoilt", "5"),
        payment("waits", None),
        payment("orphan", "9"),
    ]
    assert ingest_and_read_revenue(early_orders, early_payments) == [
        (date(2024, 1, 1), 1, 1, 1, 0.1),
        (date(2024, 1, 2), 1, 1, 1, 5),
    ]

    late_orders = [
        order("moves", "2024-01-03", file_row=1, order_status="shipped"),
        order("spoilt", "never", file_row=2),
        order("waits", "2024-01-02", file_row=20),
        order("unpaid", "2024-01-02", file_row=21),
    ]
    expected = [(date(2024, 1, 2), 2, 2, 1, 0), (date(2024, 1, 3), 1, 0, 1, 0.3)]
    assert (
        ingest_and_read_revenue(
            late_orders, [payment("moves", "0.10"), payment("moves", "0.2")]
        )
        == expected
    )
    delete_last_commit(checkpoint_path)
    assert ingest_and_read_revenue([], []) == expected


def test_seller_totals_ignore_late_duplicates_and_keep_unknown_sellers(
    spark, lake, checkpoint_path, deliver
):
    sellers_df = make_facts(
        spark,
        sellers=[{"seller_id": "shop", "seller_city": "Rio", "seller_state": "rj"}],
    ).sellers
    early_records = [item("a", "0.1"), item("a", None, seller_id="stranger")]
    late_records = [item("a", "0.10"), item("b", "0.2")]
    for records in (early_records, late_records, []):
        stream_seller_totals(
            deliver(ORDER_ITEMS, records), sellers_df, lake, checkpoint_path
        ).awaitTermination()
        delete_last_commit(checkpoint_path)
    actual = values(seller_totals_table(spark, lake).read())
    assert actual == [
        ("shop", "rio", "RJ", 2, 0.3, 0),
        ("stranger", None, None, 1, 0, 0),
    ]


def test_late_extract_is_merged_chronologically_into_status_history(
    spark, lake, checkpoint_path
):
    day1, day2, day3 = (datetime(2024, 9, day) for day in (1, 2, 3))
    batches = [
        {
            day1: [order("a"), order("b")],
            day3: [order("a", order_status=" Delivered"), order("a", "never")],
        },
        {day2: [order("a", order_status="shipped")]},
    ]
    for batch in batches:
        order_extracts(spark, batch).write.parquet(lake.raw, "append")
        extracts_df = read_parquet_stream(
            spark, lake.raw, f"{ORDERS.raw_schema}, {AUDIT_SCHEMA}"
        )
        stream_order_status(extracts_df, lake, checkpoint_path).awaitTermination()
        delete_last_commit(checkpoint_path)
    assert values(order_status_table(spark, lake).read()) == [
        ("a", "delivered", "delivered", 2, day3, day3),
        ("b", "delivered", "delivered", 0, day1, day1),
    ]


def measure_small_batch_cost(spark, builders_by_dir, start_query):
    """Run 25 micro-batches of 200 new orders, then count records read and shuffled by a 26th with one existing order."""

    def write_batch(order_ids, batch_id):
        for landing_dir, build_df in builders_by_dir.items():
            pyarrow.parquet.write_table(
                build_df(order_ids, batch_id).toArrow(),
                write_file(f"{landing_dir}/{batch_id}.parquet", ""),
            )

    for batch_id in range(25):
        write_batch([f"o{batch_id}-{i}" for i in range(200)], batch_id)
    assert (query := start_query()).awaitTermination(
        600
    ) and query.lastProgress.batchId == 24
    write_batch(["o3-3"], 25)
    with work_done(spark) as metrics:
        start_query().awaitTermination()
    return metrics["read_records"] + metrics["shuffled_records"]


def test_small_payment_batch_does_not_scan_history(
    spark, lake, checkpoint_path, configure
):
    def start_query():
        streams = (
            read_parquet_stream(spark, f"{lake.raw}/{spec.name}", spec.raw_schema, 1)
            for spec in (ORDERS, PAYMENTS)
        )
        return stream_daily_revenue(*streams, lake, checkpoint_path)

    configure({"spark.sql.shuffle.partitions": "1"})
    builders_by_dir = {
        f"{lake.raw}/orders": lambda order_ids, _: make_raw_rows(
            spark, ORDERS, map(order, order_ids)
        ),
        f"{lake.raw}/payments": lambda order_ids, amount: make_raw_rows(
            spark, PAYMENTS, [payment(order_id, str(amount)) for order_id in order_ids]
        ),
    }
    assert 0 < measure_small_batch_cost(spark, builders_by_dir, start_query) < 100
    assert values(read_daily_revenue(spark, lake)) == [
        (date(2024, 1, 10), 5000, 5000, 5000, 200 * sum(range(25)) + 25)
    ]


def test_small_extract_does_not_scan_history(spark, lake, checkpoint_path, configure):
    def build_extract(order_ids, batch_id):
        status = "delivered" if batch_id == 25 else "shipped"
        return order_extracts(
            spark,
            {
                datetime(2024, 9, batch_id + 1): [
                    order(order_id, order_status=status) for order_id in order_ids
                ]
            },
        )

    def start_query():
        extracts_df = read_parquet_stream(
            spark, lake.raw, f"{ORDERS.raw_schema}, {AUDIT_SCHEMA}", 1
        )
        return stream_order_status(extracts_df, lake, checkpoint_path)

    configure({"spark.sql.shuffle.partitions": "1"})
    assert (
        0
        < measure_small_batch_cost(spark, {lake.raw: build_extract}, start_query)
        < 100
    )
    status_df = order_status_table(spark, lake).read()
    assert status_df.count() == 5000
    assert values(
        status_df.filter("status_changes > 0"), "order_id", "first_status"
    ) == [("o3-3", "shipped")]


def test_status_changes_are_counted_across_chunk_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaaaabc"),
            datetime(2024, 9, rng.randint(1, 4)),
            file_row,
            rng.choice("xxxy"),
        )
        for file_row in range(-50, 150)
    ]
    expected = []
    for order_id, order_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [
            list(run) for _, run in itertools.groupby(order_rows, lambda row: row[3])
        ]
        expected.append(
            (
                order_id,
                runs[0][0][3],
                runs[-1][0][3],
                len(runs) - 1,
                runs[-1][0][1],
                runs[-1][-1][1],
            )
        )
    schema = "order_id STRING, ingestion_timestamp TIMESTAMP_NTZ, file_row BIGINT, order_status STRING"
    assert (
        values(summarize_order_status(from_rows(spark, rows, schema), stretch_rows=9))
        == expected
    )


def test_keyed_table_keeps_latest_rows_across_compactions_and_reuses_directories(
    spark, lake
):
    table = KeyedTable(
        spark, f"{lake.gold}/live", "name STRING, value INT", ["name"], fan_in=2
    )
    expected = {}
    assert table.read().isEmpty()
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1, "old": 0}, {"a": 2}, {}, {"c": None}, {"b": 5}, {}, {"a": 7}]
    ):
        table.upsert(from_rows(spark, updates.items(), table.schema), batch_id)
        assert values(table.before(batch_id)) == sorted(expected.items())
        expected |= updates
    assert values(table.read()) == sorted(expected.items())
    assert len(list(Path(table.path, "tier-0").iterdir())) == 4
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(from_rows(spark, [], table.schema), 0)
