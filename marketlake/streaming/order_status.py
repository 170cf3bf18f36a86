"""Track each order's current status and status changes from a stream of repeated order extracts.

A late extract can fall between two earlier ones and alter the change count, so a running aggregate is not enough.
Every order snapshot is kept in the state store, and the summary is recomputed for the orders in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.cleaning.cleaner import cast_columns
from marketlake.cleaning.tables import ORDERS
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.ordering import over
from marketlake.operators.rules import filter_by_rules
from marketlake.sources.bronze import FILE_ROW
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.lake import Lake, folder
from marketlake.streaming.history import with_history
from marketlake.streaming.runner import start

# Maximum number of snapshots of one order in a single window partition.
CHUNK_ROWS = 10_000

_SCHEMA = (
    "order_id STRING, first_status STRING, current_status STRING, status_changes BIGINT,"
    " status_since TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
)


def order_status_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the target table of `stream_order_status`."""
    return KeyedTable(
        spark, folder(lake.gold, "live_order_status"), _SCHEMA, ["order_id"]
    )


def stream_order_status(
    extracts_df: DataFrame,
    lake: Lake,
    checkpoint_path: str,
    every: str | None = None,
    num_salts: int = 4,
) -> StreamingQuery:
    """Upsert the status of the orders in each micro-batch. Rows that fail the order quality rules are ignored.

    Increase `num_salts` if the extracts are skewed towards a few order IDs.
    """

    def upsert_micro_batch(snapshots_df: DataFrame, micro_batch_id: int) -> None:
        order_status_table(snapshots_df.sparkSession, lake).upsert(
            summarize_order_status(snapshots_df), micro_batch_id
        )

    sort_columns = ["ingestion_timestamp", FILE_ROW]
    valid_df = filter_by_rules(
        cast_columns(ORDERS, extracts_df, sort_columns), ORDERS.rules
    )
    statuses_df = project(valid_df, "order_id", "order_status", *sort_columns)
    return start(
        with_history(statuses_df, statuses_df, "order_id", num_salts),
        upsert_micro_batch,
        checkpoint_path,
        every,
    )


def summarize_order_status(
    snapshots_df: DataFrame, stretch_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Aggregate status snapshots, in arrival order, into one row per order.

    Changes are counted first within chunks of up to `stretch_rows` rows of an extract and then across chunk
    boundaries, so a heavily skewed order is still distributed across many tasks.
    """
    chunk_keys = ["order_id", "ingestion_timestamp", "stretch"]
    chunked_df = with_columns(snapshots_df, stretch=f"{FILE_ROW} DIV {stretch_rows}")
    chunk_summary_df = aggregate(
        with_columns(
            chunked_df,
            differs=f"order_status != lag(order_status) {over(chunk_keys, [FILE_ROW])}",
        ),
        chunk_keys,
        opening=f"min_by(order_status, {FILE_ROW})",
        closing=f"max_by(order_status, {FILE_ROW})",
        changes="count_if(differs)",
    )
    changed_at_boundary = (
        f"(opening != lag(closing) {over(['order_id'], chunk_keys[1:])}) IS TRUE"
    )
    return aggregate(
        with_columns(chunk_summary_df, changes=f"changes + int({changed_at_boundary})"),
        ["order_id"],
        first_status="min_by(opening, struct(ingestion_timestamp, stretch))",
        current_status="max_by(closing, struct(ingestion_timestamp, stretch))",
        status_changes="sum(changes)",
        status_since="coalesce(max(CASE WHEN changes > 0 THEN ingestion_timestamp END), min(ingestion_timestamp))",
        last_seen="max(ingestion_timestamp)",
    )
