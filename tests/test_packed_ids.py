"""Test that IDs are packed for the Gold job's shuffles and unpacked losslessly."""

from __future__ import annotations

from marketlake.functions.ids import pack_id, unpack_id
from marketlake.jobs.gold import load_mart, run_gold, load_facts
from marketlake.operators.frames import transform_columns, from_rows, project
from marketlake.plans.marts import MARTS, Mart
from tests.shop import NO_BROADCAST, generate_shop_rows, write_shop_tables
from tests.support import values, work_done


def test_packed_ids_round_trip_without_collisions(spark):
    # Synthetic IDs that cover edge cases.
    edge_cases = [
        None,
        "",
        "a",
        "ab",
        "abc",
        "0abc",
        "ABCD",
        "abcd",
        "abcd\n",
        "abc\n",
        "6162",
        "\x01a",
        "\x02\x02a",
        "ação📦",
    ]
    ids_df = from_rows(
        spark,
        [(raw_id,) for raw_id in [*edge_cases, "0" * 32, "0f" * 16, "g" * 32]],
        "id STRING",
    )
    packed_df = project(ids_df, "id", packed=pack_id("id"))
    assert all(
        raw_id == unpacked_id
        for raw_id, unpacked_id in transform_columns(
            packed_df, ["packed"], unpack_id
        ).collect()
    )
    packed_by_id = dict(packed_df.collect())
    assert (
        len(set(packed_by_id.values())) == len(packed_by_id)
        and packed_by_id[None] is None
        and len(packed_by_id["0f" * 16]) == 16
    )


def test_packed_ids_reduce_shuffle_size_without_changing_marts(spark, lake, configure):
    configure(NO_BROADCAST)
    write_shop_tables(spark, lake)
    marts = MARTS.only("customer_lifetime_value", "seller_performance")

    def run_and_measure(**options):
        with work_done(spark) as metrics:
            run_gold(spark, lake, marts, **options)
        return metrics["shuffled_bytes"], [
            values(load_mart(spark, lake, name)) for name in marts
        ]

    (unpacked_bytes, expected), (packed_bytes, actual) = (
        run_and_measure(facts=load_facts(spark, lake)),
        run_and_measure(),
    )
    assert actual == expected and packed_bytes < 0.8 * unpacked_bytes


def test_custom_mart_receives_unpacked_ids(spark, lake):
    write_shop_tables(spark, lake)
    initials_mart = Mart(
        "initials", lambda facts: project(facts.sellers, initial="left(seller_id, 3)")
    )
    run_gold(spark, lake, MARTS.only("daily_sales").register(initials_mart))
    expected = [
        (seller_id[:3],)
        for (seller_id,) in values(generate_shop_rows(spark, "sellers"), "seller_id")
    ]
    assert values(spark.read.parquet(f"{lake.gold}/initials")) == expected
