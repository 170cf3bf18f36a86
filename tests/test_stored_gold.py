"""Test the output and shuffle volume of the full Gold job on stored Silver tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from marketlake.cleaning.tables import TABLES
from marketlake.jobs.gold import load_marts, run_gold, load_facts
from marketlake.jobs.silver import run_silver
from marketlake.operators import joins
from marketlake.plans.facts import INPUT_TABLES
from marketlake.queries import marts_sql
from marketlake.queries.extracts import Extracts
from tests.shop import NO_BROADCAST, ORDER_COUNT, write_shop_tables
from tests.support import assert_matches_sql, assert_same_rows, values, work_done


def test_all_marts_match_reference_sql(spark, lake, configure, rough_dir):
    configure(NO_BROADCAST)
    run_silver(
        spark, lake, TABLES.only(*INPUT_TABLES), source=Extracts(spark, rough_dir).raw
    )
    run_gold(spark, lake)
    for name, mart_df in load_marts(spark, lake).items():
        assert_matches_sql(mart_df, rough_dir, getattr(marts_sql, name.upper()))
    customers = pq.read_table(f"{lake.gold}/customer_lifetime_value").to_pylist()
    assert customers == sorted(
        customers,
        key=lambda row: (-row["total_payment_value"], row["customer_unique_id"]),
    )


def test_gold_job_shuffles_fewer_than_three_rows_per_silver_row(spark, lake, configure):
    configure(NO_BROADCAST)
    write_shop_tables(spark, lake)
    with work_done(spark) as metrics:
        assert {mart.orders_total for mart in run_gold(spark, lake)} == {ORDER_COUNT}
    assert metrics["shuffled_records"] < 3 * 6 * ORDER_COUNT


@pytest.mark.parametrize(
    ("table", "kind"),
    [("customers", "customer"), ("orders", "customer"), ("order_items", "order")],
)
def test_skew_handling_does_not_change_marts(spark, lake, monkeypatch, table, kind):
    join_key = f"{kind}_id"
    skewed_key_expr = f"md5('{kind}' || if(id % 3 = 0, 0, id % {ORDER_COUNT}))"
    write_shop_tables(
        spark, lake, **{table: {join_key: skewed_key_expr, "order_item_id": "id"}}
    )
    run_gold(spark, lake)
    expected = {
        name: values(mart_df) for name, mart_df in load_marts(spark, lake).items()
    }
    monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    assert not load_facts(spark, lake, packed=True).keeps_together(table, join_key)
    run_gold(spark, lake)
    for name, mart_df in load_marts(spark, lake).items():
        assert_same_rows(values(mart_df), expected[name])
