"""Incrementally maintain units sold and revenue per seller from the order items stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.tables import ORDER_ITEMS
from marketlake.functions.money import total
from marketlake.operators.frames import aggregate, project
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.lake import Lake, folder
from marketlake.streaming.runner import start

_SCHEMA = (
    "seller_id STRING, seller_city STRING, seller_state STRING, total_items_sold BIGINT, product_revenue DOUBLE,"
    " freight_revenue DOUBLE"
)
_AGGREGATIONS = {
    "total_items_sold": "count(order_item_id)",
    "product_revenue": total("price"),
    "freight_revenue": total("freight_value"),
}


def seller_totals_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the target table of `stream_seller_totals`."""
    return KeyedTable(
        spark, folder(lake.gold, "live_seller_totals"), _SCHEMA, ["seller_id"]
    )


def stream_seller_totals(
    raw_items_df: DataFrame,
    sellers_df: DataFrame,
    lake: Lake,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the seller totals changed by each micro-batch.

    `sellers_df` is a static Silver table; sellers missing from it are kept. Items are partially aggregated within each
    task before the shuffle by seller, and only the totals are joined to seller addresses.
    """

    def upsert_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
        enriched_df = updates_df.join(sellers_df, "seller_id", "left")
        output_df = project(
            enriched_df, "seller_id", "seller_city", "seller_state", *_AGGREGATIONS
        )
        seller_totals_table(updates_df.sparkSession, lake).upsert(
            output_df, micro_batch_id
        )

    totals_df = aggregate(
        get_valid_rows(ORDER_ITEMS, raw_items_df), ["seller_id"], **_AGGREGATIONS
    )
    return start(totals_df, upsert_micro_batch, checkpoint_path, every, "update")
