"""Test the end-to-end shuffle volume of a report built from raw extracts."""

from __future__ import annotations

from marketlake.plans.facts import INPUT_TABLES
from marketlake.queries.jobs import sliced_report
from tests.shop import NO_BROADCAST, ORDER_COUNT, generate_shop_rows
from tests.support import work_done


def test_sliced_report_shuffles_fewer_than_four_rows_per_raw_row(
    spark, configure, tmp_path
):
    configure(NO_BROADCAST)
    for table in INPUT_TABLES:
        generate_shop_rows(spark, table).write.parquet(
            str(tmp_path / f"raw_{table}.parquet")
        )
    with work_done(spark) as metrics:
        cells = sliced_report(spark, str(tmp_path), slicers=()).collect()
    histogram = [
        cell
        for cell in cells
        if (cell.dataset, cell.column_name) == ("clv_histogram", "customers")
    ]
    assert sum(cell.cell_value for cell in histogram) == ORDER_COUNT
    assert metrics["shuffled_records"] < 4 * 6 * ORDER_COUNT
