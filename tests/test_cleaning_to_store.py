"""Tests for cleaning a batch before it is written (`to_store=True`)."""

from __future__ import annotations

from itertools import pairwise

import pytest

from marketlake.cleaning.cleaner import clean_table, get_valid_rows
from marketlake.cleaning.tables import ORDER_ITEMS, TABLES
from marketlake.operators import joins
from marketlake.operators.frames import with_columns
from marketlake.queries.extracts import Extracts
from tests.shop import ORDER_COUNT, generate_shop_rows
from tests.support import values, work_done


@pytest.mark.parametrize(
    "table", ["customers", "orders", "order_items", "payments", "reviews"]
)
def test_to_store_matches_default_cleaning(spark, rough_dir, table):
    spec = TABLES[table]
    raw_df = Extracts(spark, rough_dir).raw(spec)
    actual_df = clean_table(spec, raw_df, to_store=True)
    expected_df = clean_table(spec, raw_df)
    assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
        expected_df
    )


def test_items_are_clustered_by_order_id(spark):
    items_df = get_valid_rows(
        ORDER_ITEMS, generate_shop_rows(spark, "order_items"), to_store=True
    )
    order_ids = [row.order_id for row in items_df.collect()]
    assert len(order_ids) == 2 * ORDER_COUNT and order_ids[::2] == order_ids[1::2]


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_hot_key_rows_are_deduplicated_before_shuffle(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "HARMLESS_ROWS", 0)
    with work_done(spark) as metrics:
        assert (
            len(
                clean_table(
                    ORDER_ITEMS,
                    generate_shop_rows(spark, "order_items", order_id=hot),
                    to_store=True,
                ).collect()
            )
            == 8
        )
    assert metrics["shuffled_records"] < 100


@pytest.mark.parametrize("hot", ["'hot'", "NULL", "'N/A'"])
def test_other_orders_stay_clustered_despite_hot_key(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "HARMLESS_ROWS", 0)
    raw_df = generate_shop_rows(
        spark,
        "order_items",
        order_id=f"if(id % 4 = 0, {hot}, md5('order' || id % {ORDER_COUNT}))",
    )
    order_ids = [
        row.order_id
        for row in clean_table(ORDER_ITEMS, raw_df, to_store=True).collect()
    ]
    clustered_ids = {
        order_id for order_id, next_id in pairwise(order_ids) if order_id == next_id
    }
    # One in eight orders shares a partition with the hot key and is redistributed with it.
    assert len(clustered_ids) > 0.85 * len(set(order_ids))


@pytest.mark.parametrize("table", ["customers", "order_items", "payments"])
def test_to_store_matches_default_cleaning_with_hot_and_null_keys(
    spark, monkeypatch, rough_dir, table
):
    monkeypatch.setattr(joins, "HARMLESS_ROWS", 0)
    spec = TABLES[table]
    key = spec.id_columns[0]
    key_expr = (
        f"CASE crc32({key}) % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE {key} END"
    )
    skewed_df = with_columns(Extracts(spark, rough_dir).raw(spec), **{key: key_expr})
    assert (
        0
        < skewed_df.filter(joins.build_skew_predicate(skewed_df, key)).count()
        < skewed_df.count()
    )
    actual_df = clean_table(spec, skewed_df, to_store=True)
    expected_df = clean_table(spec, skewed_df)
    assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
        expected_df
    )
