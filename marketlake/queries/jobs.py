"""Queries that summarise the output of the Gold job and its downstream views and report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal, quoted
from marketlake.jobs import gold, report
from marketlake.jobs.stages import run_concurrently
from marketlake.operators.frames import aggregate, from_rows, project, union_all
from marketlake.plans.facts import INPUT_TABLES
from marketlake.plans.slicers import Slicer
from marketlake.queries.extracts import Extracts
from marketlake.queries.reports import SAVED_SLICERS
from marketlake.sources.lake import Lake, folder
from marketlake.sources.scratch import create_temp_lake
from marketlake.sources.tables import write_table

# Use a separate namespace so views over a temporary lake do not overwrite those of a real lake.
SCRATCH_NAMESPACE = "scratch_gold"


def _build_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_temp_lake(spark)
    extracts = Extracts(spark, data_dir)

    def write_silver_table(name: str) -> None:
        write_table(extracts.silver(name, to_store=True), folder(lake.silver, name))

    run_concurrently(spark, write_silver_table, INPUT_TABLES)
    return lake


def run_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine marts from stored Silver tables and return each mart's row count, order count and status."""
    results = gold.run_gold(spark, _build_silver_lake(spark, data_dir))
    return from_rows(
        spark,
        [
            (result.name, result.rows, result.orders_total, result.status)
            for result in results
        ],
        "table_name STRING, rows_written BIGINT, orders_total BIGINT, status STRING",
    )


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored marts as views and return each view's row count and per-column non-null counts."""
    lake = _build_silver_lake(spark, data_dir)
    gold.run_gold(spark, lake)

    def profile_view(name: str, df: DataFrame) -> DataFrame:
        count_entries = ", ".join(
            f"{literal(column)}, count({quoted(column)})" for column in df.columns
        )
        return aggregate(
            df,
            view_name=literal(name),
            row_count="count(*)",
            filled=f"map({count_entries})",
        )

    published_views = gold.publish_views(spark, lake, namespace=SCRATCH_NAMESPACE)
    view_stats = union_all(
        profile_view(name, spark.table(view)) for name, view in published_views.items()
    )
    column_stats = view_stats.selectExpr(
        "*", "explode(filled) AS (column_name, filled_rows)"
    )
    return project(column_stats, "view_name", "column_name", "row_count", "filled_rows")


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report datasets from the stored marts and return each dataset's row count."""
    lake = _build_silver_lake(spark, data_dir)
    gold.run_gold(spark, lake)
    results = report.refresh_report(spark, lake)
    return from_rows(
        spark,
        [(result.name, result.rows) for result in results],
        "dataset STRING, rows_written BIGINT",
    )


def sliced_report(
    spark: SparkSession, data_dir: str, slicers: Sequence[Slicer] = SAVED_SLICERS
) -> DataFrame:
    """Apply `slicers` and unpivot the numeric values in the histogram, shares, crosstabs, drill-down and top lists."""
    lake = _build_silver_lake(spark, data_dir)
    gold.run_gold(spark, lake)
    return report.unpivot_visuals(report.serve_report(spark, lake.gold, slicers))
