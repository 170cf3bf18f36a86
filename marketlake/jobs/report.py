"""Gold to report: materialize the measures, rankings and tables for the six report pages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal, quoted
from marketlake.jobs.gold import load_marts
from marketlake.jobs.stages import (
    SUCCESS,
    Outcome,
    run_with_error_isolation,
    finalize_stage,
    run_concurrently,
)
from marketlake.operators.frames import project, union_all
from marketlake.plans import analyses, measures, reports
from marketlake.plans.slicers import Slicer, apply_slicers
from marketlake.sources.lake import Lake, folder
from marketlake.sources.tables import read_table, write_table

Dataset = Callable[[Callable[[str], DataFrame], Sequence[Slicer]], DataFrame]


def _kpi_dataset(measure_group: Mapping[str, object]) -> Dataset:
    return lambda get_mart, slicers: measures.evaluate_measures(
        get_mart, measure_group, slicers
    )


def _table_dataset(build: Callable[..., DataFrame], *mart_names: str) -> Dataset:
    return lambda get_mart, slicers: build(*map(get_mart, mart_names), slicers)


def _sliced_mart_dataset(
    build: Callable[[DataFrame], DataFrame], mart_name: str
) -> Dataset:
    return lambda get_mart, slicers: build(
        apply_slicers(get_mart(mart_name), mart_name, slicers)
    )


DATASETS: dict[str, Dataset] = {
    "kpi_sales": _kpi_dataset(measures.SALES),
    "kpi_customers": _kpi_dataset(measures.CUSTOMERS),
    "kpi_delivery": _kpi_dataset(measures.DELIVERY),
    "kpi_catalog": _kpi_dataset(measures.CATALOG),
    "kpi_payments": _kpi_dataset(measures.PAYMENTS),
    "kpi_reviews": _kpi_dataset(measures.REVIEWS),
    "rank_states": _table_dataset(reports.rank_states, "regional_sales"),
    "rank_sellers": _table_dataset(reports.rank_sellers, "seller_performance"),
    "rank_categories": _table_dataset(reports.rank_categories, "product_performance"),
    "monthly_growth": _sliced_mart_dataset(reports.monthly_growth, "monthly_revenue"),
    "clv_histogram": _table_dataset(reports.clv_histogram, "customer_lifetime_value"),
    "revenue_share": _table_dataset(
        reports.revenue_share, "product_performance", "payment_behavior"
    ),
    "delay_crosstab": _table_dataset(reports.delay_crosstab, "delivery_delay_analysis"),
    "installment_crosstab": _table_dataset(
        reports.installment_crosstab, "payment_behavior"
    ),
    "regional_drilldown": _table_dataset(reports.regional_drilldown, "regional_sales"),
    "top_customers": _sliced_mart_dataset(
        analyses.top_customers, "customer_lifetime_value"
    ),
    "top_sellers": _sliced_mart_dataset(analyses.top_sellers, "seller_performance"),
    "top_cities": _sliced_mart_dataset(analyses.top_cities, "regional_sales"),
}

# Key columns that identify a row in each report chart or table.
VISUAL_KEYS = {
    "clv_histogram": ["bin_start"],
    "revenue_share": ["dimension", "member"],
    "delay_crosstab": ["customer_state"],
    "installment_crosstab": ["installment_bucket"],
    "regional_drilldown": ["drill_level", "customer_state", "customer_city"],
    "top_customers": ["customer_unique_id"],
    "top_sellers": ["seller_id"],
    "top_cities": ["customer_state", "customer_city"],
}


def refresh_report(
    spark: SparkSession, lake: Lake, slicers: Sequence[Slicer] = ()
) -> list[Outcome]:
    """Rebuild every report dataset from the stored marts with `slicers` applied. A missing mart aborts the refresh."""
    marts = load_marts(spark, lake)

    def refresh_dataset(name: str) -> Outcome:
        written_df = write_table(
            DATASETS[name](marts.__getitem__, slicers), folder(lake.reports, name)
        )
        return Outcome(name, SUCCESS, written_df.count())

    return finalize_stage(
        spark,
        lake,
        "report",
        run_with_error_isolation(spark, refresh_dataset, DATASETS, Outcome),
    )


def serve_report(
    spark: SparkSession,
    gold_root: str,
    slicers: Sequence[Slicer] = (),
    names: Iterable[str] = VISUAL_KEYS,
) -> dict[str, DataFrame]:
    """Build the named datasets from the marts in `gold_root` with a user's slicers, without modifying the lake.

    Shares, subtotals and top-N lists are computed after filtering. With no slicers, results match `refresh_report`.
    """
    get_mart = cache(lambda name: read_table(spark, folder(gold_root, name)))
    return run_concurrently(
        spark, lambda name: DATASETS[name](get_mart, slicers), names
    )


def unpivot_visuals(visuals: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the metrics of the given `VISUAL_KEYS` datasets into one long table, to export or compare selections.

    The output columns are `dataset`, `row_key`, `column_name` and `cell_value`. `row_key` concatenates the key columns
    with `|`, treating nulls as empty strings. Null cell values are retained.
    """

    def unpivot_dataset(name: str, df: DataFrame) -> DataFrame:
        keys = VISUAL_KEYS[name]
        key_exprs = ", ".join(f"coalesce(string({quoted(key)}), '')" for key in keys)
        value_columns = [
            column
            for column, dtype in df.dtypes
            if dtype in ("bigint", "double") and column not in keys
        ]
        cast_exprs = {column: f"double({quoted(column)})" for column in value_columns}
        wide_df = project(
            df,
            dataset=literal(name),
            row_key=f"concat_ws('|', {key_exprs})",
            **cast_exprs,
        )
        return wide_df.unpivot(
            ["dataset", "row_key"], value_columns, "column_name", "cell_value"
        )

    return union_all(unpivot_dataset(name, df) for name, df in visuals.items())
