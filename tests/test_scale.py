"""Test query plan properties that matter on a cluster: pruning, pre-aggregation, skew handling and fault tolerance."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from marketlake.operators import joins
from marketlake.operators.frames import aggregate, with_columns, from_rows
from marketlake.operators.reuse import get_shared_folder
from marketlake.plans.marts import seller_performance
from marketlake.plans.measures import evaluate_measures
from marketlake.plans.slicers import Slicer
from marketlake.queries import analyses, facts, facts_sql, ingest, insights, reports
from marketlake.queries.facts import load_facts
from marketlake.sources.scratch import create_temp_dir
from marketlake.sources.tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    make_facts,
    final_plan,
    order,
    sample_dir,
    values,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_SETTINGS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def write_skewed_copy(spark, output_dir, **skewed_columns):
    """Copy the sample extracts, assigning a third of the rows to one hot key in each of `skewed_columns`."""
    for table in (
        "orders",
        "order_items",
        "customers",
        "products",
        "sellers",
        "product_category_translation",
    ):
        df = spark.read.parquet(f"{sample_dir('sf0.01')}/raw_{table}.parquet")
        for key in skewed_columns.get(table, []):
            df = with_columns(
                df,
                **{
                    key: f"if(pmod(hash('{key}', *), 3) = 0, '{df.first()[key]}', {key})"
                },
            )
        df.repartition(8).write.parquet(str(output_dir / f"raw_{table}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    return write_skewed_copy(
        spark,
        output_dir,
        orders=["customer_id"],
        order_items=["order_id", "product_id", "seller_id"],
    )


@pytest.mark.parametrize(
    "query",
    [
        analyses.top_sellers,
        reports.kpi_reviews,
        ingest.csv_scan,
        insights.order_value_change_drivers,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_have_no_python_udfs_forced_broadcasts_or_cross_joins(
    spark, configure, query
):
    configure(NO_BROADCAST)
    assert not re.findall(
        "Python|Pandas|Cartesian|Broadcast",
        final_plan(query(spark, sample_dir("sf0.001"))),
    )


def test_analysis_reads_only_required_tables_and_columns(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(analyses.top_days(spark, sample_dir("sf0.001")))
    assert sorted(re.findall(r"raw_(\w+)\.parquet", plan)) == [
        "customers",
        "orders",
        "payments",
    ]
    assert "order_approved_at" not in plan and "Expand" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_slicers_are_pushed_down_to_stored_mart_scan(spark, tmp_path):
    regional_sales_df = from_rows(
        spark, [("SP", 1), ("RJ", 2)], "customer_state STRING, late_orders BIGINT"
    )
    stored_marts = {
        "regional_sales": write_table(regional_sales_df, str(tmp_path / "mart"))
    }
    slicers = [Slicer.among("regional_sales", "customer_state", "SP", "MG")]
    result_df = evaluate_measures(
        stored_marts.get, ["late_orders"], slicers, by=["customer_state"]
    )
    assert "PushedFilters: [In(customer_state" in final_plan(result_df) and values(
        result_df
    ) == [("SP", 1)]


def test_cleaner_deduplicates_before_its_only_shuffle(spark):
    get_silver_table = load_facts(spark, sample_dir("sf0.001")).silver
    for table, dedup_operator in (
        ("orders", "WindowGroupLimit"),
        ("order_items", "HashAggregate"),
    ):
        _, pre_shuffle_plan = final_plan(get_silver_table(table)).split("Exchange")
        assert dedup_operator in pre_shuffle_plan


def test_order_totals_join_without_extra_shuffles(spark, configure):
    """Expect one shuffle for each of five cleaners, three per-order aggregations and two sides of the customer join."""
    configure(NO_BROADCAST)
    assert (
        final_plan(facts.orders_enriched(spark, sample_dir("sf0.001"))).count(
            "Exchange"
        )
        == 5 + 3 + 2
    )


def test_seller_performance_aggregates_before_shuffling_by_product(spark, configure):
    configure(NO_BROADCAST)
    plan = final_plan(seller_performance(load_facts(spark, sample_dir("sf0.001"))))
    shuffle_inputs = re.findall(
        r"hashpartitioning\(coalesce\(\w*product_id.*\n(?:.*(?:Project|Filter).*\n)*(.*)",
        plan,
    )
    assert len(shuffle_inputs) == 2 and all(
        "HashAggregate" in node for node in shuffle_inputs
    )


def test_customer_measures_build_order_fact_once(spark, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(final_plan(df)) or original_checkpoint(df),
    )
    plans.append(final_plan(reports.kpi_customers(spark, sample_dir("sf0.001"))))
    assert "".join(plans).count("FileScan") == len(["orders", "customers", "payments"])


def test_hot_key_threshold_decreases_with_more_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    customers = [customer(str(i if i % 100 else 0), f"person-{i}") for i in range(2000)]

    def is_join_split(num_partitions):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        enriched_df = make_facts(
            spark, orders=[order("0")], customers=customers
        ).orders_enriched
        return "LeftAnti" in enriched_df._jdf.queryExecution().analyzed().toString()

    assert not is_join_split("8") and is_join_split("400")


def test_hot_keys_are_detected_and_salted_evenly(
    spark, configure, monkeypatch, skewed_dir
):
    def get_max_partition_share(df):
        partitions = aggregate(
            with_columns(df, task="spark_partition_id()"), ["task"], size="count(*)"
        ).collect()
        return max(partition.size for partition in partitions) / sum(
            partition.size for partition in partitions
        )

    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    unsalted_df = facts.order_items_enriched(spark, skewed_dir)
    monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    salted_df = facts.order_items_enriched(spark, skewed_dir)
    assert (
        get_max_partition_share(salted_df)
        < 0.2
        < 1 / 3
        < get_max_partition_share(unsalted_df)
    )
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


def test_aqe_splits_skewed_partitions_in_every_fact_join(spark, configure, skewed_dir):
    configure(SKEW_JOIN_SETTINGS)
    plan = final_plan(facts.order_items_enriched(spark, skewed_dir))
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[coalesce\((\w+)#", plan))
    assert skew_join_keys >= {"customer_id", "order_id", "product_id", "seller_id"}


def test_aqe_splits_partitions_skewed_by_duplicate_customer_ids(
    spark, configure, monkeypatch, tmp_path
):
    """Use more than eight partitions: copies of one order compress too well for skew to be detected otherwise."""
    data_dir = write_skewed_copy(spark, tmp_path, customers=["customer_id"])
    configure({**SKEW_JOIN_SETTINGS, "spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    items_df = facts.order_items_enriched(spark, data_dir)
    skew_join_keys = re.findall(
        r"Join\(skew=true\) \[coalesce\((\w+)#.*Inner", final_plan(items_df)
    )
    assert set(skew_join_keys) == {"customer_id", "order_id"}
    assert_matches_sql(items_df, data_dir, facts_sql.ORDER_ITEMS_ENRICHED)


def test_temp_dirs_are_unique_and_under_shared_folder(spark):
    first_dir = create_temp_dir(spark)
    second_dir = create_temp_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(
        get_shared_folder(spark).rstrip("/")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
