"""Synthetic marketplace test data, large enough that row data dominates shuffle overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.tables import TABLES
from marketlake.jobs.stages import run_concurrently
from marketlake.operators.frames import project
from marketlake.plans.facts import INPUT_TABLES
from marketlake.sources.bronze import FILE_ROW
from marketlake.sources.lake import Lake, folder
from marketlake.sources.tables import write_table

ORDER_COUNT = 8000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ROW_COUNTS = {
    "order_items": 2 * ORDER_COUNT,
    "products": 4,
    "sellers": 2,
    "product_category_translation": 1,
}
_COLUMN_EXPRESSIONS = {
    "order_id": f"md5('order' || id % {ORDER_COUNT})",
    "customer_id": "md5('customer' || id)",
    "customer_unique_id": "md5('person' || id)",
    "review_id": "md5('review' || id)",
    "product_id": "md5('product' || id % 4)",
    "seller_id": "md5('seller' || id % 2)",
    "customer_city": "'santos'",
    "customer_state": "'SP'",
    "seller_city": "'santos'",
    "seller_state": "'SP'",
    "order_status": "'delivered'",
    "order_purchase_timestamp": "'2024-01-10'",
    "order_delivered_customer_date": "'2024-01-20'",
    "order_estimated_delivery_date": "'2024-01-15'",
    "order_item_id": f"id div {ORDER_COUNT} + 1",
    "price": "5",
    "payment_type": "'boleto'",
    "payment_installments": "1",
    "payment_value": "10",
    "review_score": "5",
}


def generate_shop_rows(spark: SparkSession, table: str, **changed: str) -> DataFrame:
    """Generate raw rows for `table`, with `changed` overriding the default column expressions.

    By default, each order has its own customer, two items, one payment and one review.
    """
    spec = TABLES[table]
    column_exprs = {**_COLUMN_EXPRESSIONS, **changed}
    file_row_column = {FILE_ROW: "id"} if spec.ordered else {}
    ids_df = spark.range(_ROW_COUNTS.get(table, ORDER_COUNT), numPartitions=2)
    return project(
        ids_df,
        **file_row_column,
        **{
            column: f"string({column_exprs.get(column, 'NULL')})"
            for column in spec.columns
        },
    )


def write_shop_tables(
    spark: SparkSession, lake: Lake, **changed: dict[str, str]
) -> None:
    """Write the synthetic Silver tables, applying the per-table column overrides in `changed`."""

    def write_silver_table(table: str) -> None:
        raw_df = generate_shop_rows(spark, table, **changed.get(table, {}))
        write_table(get_valid_rows(TABLES[table], raw_df), folder(lake.silver, table))

    run_concurrently(spark, write_silver_table, INPUT_TABLES)
