"""Test the shuffle volume of the Silver job."""

from __future__ import annotations

from datetime import datetime

from marketlake.cleaning.tables import TABLES
from marketlake.jobs.silver import run_silver
from marketlake.sources.bronze import Batch, append_batch
from tests.shop import ORDER_COUNT, generate_shop_rows
from tests.support import work_done


def test_cleaning_two_batches_shuffles_fewer_bytes_than_their_raw_ids(spark, lake):
    tables = TABLES.only("customers", "orders")
    for hour in (2, 3):
        batch = Batch.start(datetime(2024, 9, 7, hour))
        for name in tables:
            append_batch(
                generate_shop_rows(spark, name),
                f"{lake.bronze}/{name}",
                batch,
                f"{name}.csv",
            )
    with work_done(spark) as metrics:
        results = run_silver(spark, lake, tables)
    assert [(result.bronze_rows, result.rows) for result in results] == [
        (2 * ORDER_COUNT, ORDER_COUNT)
    ] * 2
    assert (
        metrics["shuffled_bytes"]
        < sum(result.bronze_rows for result in results) * 2 * 32
    )
