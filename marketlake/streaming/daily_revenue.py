"""Incrementally maintain daily order counts and revenue from separate order and payment streams.

Joining payments to orders could not retract an order when an earlier record for it arrives late. Instead, each
micro-batch loads the events for its orders from the state store, aggregates them with and without the new events,
then retracts each order's contribution from its previous date and adds it to its current date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.cleaning.cleaner import get_valid_rows, cast_columns
from marketlake.cleaning.tables import ORDERS, PAYMENTS
from marketlake.functions.money import total
from marketlake.operators.frames import aggregate, with_columns, project, union_all
from marketlake.operators.rules import with_dq_results
from marketlake.sources.bronze import FILE_ROW
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.lake import Lake, folder
from marketlake.streaming.history import with_history
from marketlake.streaming.runner import start

_DATE_COLUMN = "order_purchase_date"
_DAILY_REVENUE_SCHEMA = f"{_DATE_COLUMN} DATE, total_orders BIGINT, delivered_orders BIGINT, paid_orders BIGINT, total_payment_value DOUBLE"


def read_daily_revenue(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the daily totals, excluding dates stored as zeros because all their orders were retracted."""
    return _daily_revenue_table(spark, lake).read().filter("total_orders > 0")


def stream_daily_revenue(
    raw_orders_df: DataFrame,
    raw_payments_df: DataFrame,
    lake: Lake,
    checkpoint_path: str,
    every: str | None = None,
    num_salts: int = 4,
) -> StreamingQuery:
    """Upsert the dates affected by each micro-batch. A payment is buffered in state until its order arrives.

    Increase `num_salts` if the streams are skewed towards a few order IDs.
    """
    orders_df = project(
        with_dq_results(
            cast_columns(ORDERS, raw_orders_df, [FILE_ROW]), ORDERS.rules
        ).filter("order_id IS NOT NULL"),
        "order_id",
        FILE_ROW,
        order_purchase_date="CASE WHEN dq_rule_id IS NULL THEN date(order_purchase_timestamp) END",
        is_delivered="order_status = 'delivered'",
    )
    payments_df = project(
        get_valid_rows(PAYMENTS, raw_payments_df),
        "order_id",
        "payment_value",
        is_paid="true",
    )

    def upsert_micro_batch(events_df: DataFrame, micro_batch_id: int) -> None:
        table = _daily_revenue_table(events_df.sparkSession, lake)
        signed_df = with_columns(
            events_df, sign="explode(if(is_new, array(1), array(1, -1)))"
        )
        table.upsert(
            _aggregate_changed_days(
                union_all(
                    [table.before(micro_batch_id), _compute_order_deltas(signed_df)]
                )
            ),
            micro_batch_id,
        )

    order_ids_df = raw_orders_df.select("order_id").union(
        raw_payments_df.select("order_id")
    )
    return start(
        with_history(
            union_all([orders_df, payments_df]), order_ids_df, "order_id", num_salts
        ),
        upsert_micro_batch,
        checkpoint_path,
        every,
    )


def _daily_revenue_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    return KeyedTable(
        spark,
        folder(lake.gold, "live_daily_revenue"),
        _DAILY_REVENUE_SCHEMA,
        [_DATE_COLUMN],
    )


def _compute_order_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute each order's addition and retraction. An order contributes only if its first record is valid."""
    per_order_df = aggregate(
        signed_df,
        ["order_id", "sign"],
        order_purchase_date=f"min_by({_DATE_COLUMN}, {FILE_ROW})",
        is_delivered=f"min_by(is_delivered, {FILE_ROW})",
        is_paid="bool_or(is_paid) IS TRUE",
        payment_value=total("payment_value"),
    )
    return project(
        per_order_df.filter(f"{_DATE_COLUMN} IS NOT NULL"),
        _DATE_COLUMN,
        total_orders="bigint(sign)",
        delivered_orders="sign * bigint(is_delivered)",
        paid_orders="sign * bigint(is_paid)",
        total_payment_value="sign * payment_value",
        changed="true",
    )


def _aggregate_changed_days(totals_and_deltas_df: DataFrame) -> DataFrame:
    daily_df = aggregate(
        totals_and_deltas_df,
        [_DATE_COLUMN],
        total_orders="sum(total_orders)",
        delivered_orders="sum(delivered_orders)",
        paid_orders="sum(paid_orders)",
        total_payment_value=total("total_payment_value"),
        changed="bool_or(changed)",
    )
    return daily_df.filter("changed").drop("changed")
