"""Bronze history analysis: daily order snapshots and changes between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.cleaning.cleaner import cast_columns
from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import ORDERS
from marketlake.functions.cells import null_if_missing
from marketlake.functions.sql import literal, quoted
from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.ordering import over
from marketlake.operators.rules import filter_passed, with_dq_results
from marketlake.sources.bronze import FILE_ROW


def build_daily_snapshots(bronze_df: DataFrame) -> DataFrame:
    """Clean Bronze orders per ingestion date in a single job, keeping each order's earliest record for that date."""
    order_cols = ["ingestion_timestamp", FILE_ROW]
    typed_df = cast_columns(ORDERS, bronze_df, ["ingestion_date", *order_cols])
    deduped_df = keep_first(typed_df, ["ingestion_date", *ORDERS.first_per], order_cols)
    return with_dq_results(deduped_df.drop(*order_cols), ORDERS.rules)


def diff_snapshots(bronze_df: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between consecutive ingestion dates.

    Dates come from the Bronze input, so if all rows for a date are rejected, every order is reported as removed.
    The calendar has one row per date, so it is small enough to sort in a single task and broadcast.
    """
    date_window = over((), ["ingestion_date"])
    calendar_df = with_columns(
        bronze_df.select("ingestion_date").distinct(),
        previous_date=f"lag(ingestion_date) {date_window}",
        next_date=f"lead(ingestion_date) {date_window}",
    )
    compare_cols = sorted(set(ORDERS.columns) - {"order_id"})
    row_struct = f"struct({', '.join(compare_cols)})"
    snapshots_df = filter_passed(build_daily_snapshots(bronze_df)).join(
        F.broadcast(calendar_df), "ingestion_date"
    )
    new_df = project(
        snapshots_df.filter("previous_date IS NOT NULL"),
        "ingestion_date",
        "order_id",
        newer=row_struct,
    )
    old_df = project(
        snapshots_df.filter("next_date IS NOT NULL"),
        "order_id",
        ingestion_date="next_date",
        older=row_struct,
    )

    diff_exprs = ", ".join(
        f"CASE WHEN NOT older.{name} <=> newer.{name} THEN '{name}' END"
        for name in compare_cols
    )
    return project(
        new_df.join(old_df, ["ingestion_date", "order_id"], "full").filter(
            "NOT older <=> newer"
        ),
        "ingestion_date",
        "order_id",
        change_type="CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' ELSE 'changed' END",
        old_status="older.order_status",
        new_status="newer.order_status",
        changed_columns=f"CASE WHEN older IS NOT NULL AND newer IS NOT NULL THEN concat_ws(',', {diff_exprs}) END",
    )


def profile_batches(spec: TableSpec, bronze_df: DataFrame) -> DataFrame:
    """Compute each source column's fill rate per Bronze batch and compare it with the previous batch.

    A column dropped upstream becomes null without failing any rule; `went_missing` flags when this happens.
    """
    batch_cols = ["ingestion_timestamp", "batch_id"]
    count_exprs = ", ".join(
        f"{literal(name)}, count({null_if_missing(quoted(name))})"
        for name in spec.columns
    )
    counts_df = aggregate(
        bronze_df, batch_cols, total_rows="count(*)", filled=f"map({count_exprs})"
    )
    exploded_df = counts_df.selectExpr(
        *batch_cols, "total_rows", "explode(filled) AS (column_name, filled_rows)"
    )
    previous_rate = f"lag(filled_rows / total_rows) {over(['column_name'], batch_cols)}"
    return project(
        exploded_df,
        *batch_cols,
        "column_name",
        "total_rows",
        "filled_rows",
        fill_rate="filled_rows / total_rows",
        previous_fill_rate=previous_rate,
        went_missing=f"(filled_rows = 0 AND {previous_rate} > 0) IS TRUE",
    )
