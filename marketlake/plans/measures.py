"""Definitions of the report's 30 business measures and their evaluation with slicer filters.

All measures, including counts, are null on empty input. Rates are unrounded fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.money import exact_sum, safe_divide
from marketlake.functions.sql import Value
from marketlake.operators.frames import aggregate, project, merge_on_keys
from marketlake.operators.ordering import exact_median
from marketlake.operators.reuse import checkpoint
from marketlake.plans.slicers import Slicer, build_slicer_predicate
from marketlake.registry import Registry

_AGGREGATES = {
    "money": exact_sum,
    "sum": "sum({})".format,
    "mean": "avg({})".format,
    "max": "max({})".format,
    "count": "nullif(count({}), 0)".format,
    "distinct": "nullif(count(DISTINCT {}), 0)".format,
}


@dataclass(frozen=True)
class Measure:
    """An aggregate of one mart column. `fixed` is a (column, value) filter that overrides any slicer on that column."""

    name: str
    mart: str
    function: str
    column: str
    fixed: tuple[str, Value] | None = None

    def selections(self, slicers: Iterable[Slicer]) -> list[Slicer]:
        """Return the filters that apply to this measure."""
        mart_slicers = [slicer for slicer in slicers if slicer.mart == self.mart]
        if not self.fixed:
            return mart_slicers
        column, value = self.fixed
        return [
            *(slicer for slicer in mart_slicers if slicer.column != column),
            Slicer.among(self.mart, column, value),
        ]


@dataclass(frozen=True)
class Ratio:
    """One measure divided by the sum of other measures, which may come from different marts."""

    name: str
    numerator: str
    denominators: tuple[str, ...]


SALES = Registry(
    Measure("total_revenue", "daily_sales", "money", "total_payment_value"),
    Measure("product_revenue", "daily_sales", "money", "product_revenue"),
    Measure("freight_revenue", "daily_sales", "money", "freight_revenue"),
    Measure("total_orders", "daily_sales", "sum", "total_orders"),
    Measure("delivered_orders", "daily_sales", "sum", "delivered_orders"),
    Measure("total_items_sold", "daily_sales", "sum", "items_sold"),
    Ratio("average_order_value", "total_revenue", ("total_orders",)),
    Ratio("delivery_completion_rate", "delivered_orders", ("total_orders",)),
    Ratio("freight_share", "freight_revenue", ("product_revenue", "freight_revenue")),
)
CUSTOMERS = Registry(
    Measure(
        "unique_customers", "customer_lifetime_value", "count", "customer_unique_id"
    ),
    Ratio("revenue_per_customer", "total_revenue", ("unique_customers",)),
    Measure(
        "repeat_customers",
        "customer_lifetime_value",
        "count",
        "customer_unique_id",
        ("repeat_customer_flag", True),
    ),
    Ratio("repeat_customer_rate", "repeat_customers", ("unique_customers",)),
    Measure(
        "top_customer_clv", "customer_lifetime_value", "max", "total_payment_value"
    ),
    Measure(
        "median_customer_clv",
        "customer_lifetime_value",
        "median",
        "total_payment_value",
    ),
)
DELIVERY = Registry(
    Measure("late_orders", "regional_sales", "sum", "late_orders"),
    Measure("regional_delivered_orders", "regional_sales", "sum", "delivered_orders"),
    Ratio("late_delivery_rate", "late_orders", ("regional_delivered_orders",)),
    Measure("average_delivery_days", "regional_sales", "mean", "avg_delivery_days"),
)
CATALOG = Registry(
    Measure("product_count", "product_performance", "distinct", "product_id"),
    Measure("seller_count", "seller_performance", "count", "seller_id"),
    Measure("average_seller_revenue", "seller_performance", "mean", "product_revenue"),
    Measure("average_product_price", "product_performance", "mean", "avg_item_price"),
)
PAYMENTS = Registry(
    Measure("payment_records", "payment_behavior", "sum", "payment_records"),
    Measure("payment_orders", "payment_behavior", "sum", "total_orders"),
    Measure("average_payment_value", "payment_behavior", "mean", "avg_payment_value"),
)
REVIEWS = Registry(
    Measure("average_review_score", "monthly_revenue", "mean", "avg_review_score"),
    Measure(
        "five_star_reviews",
        "review_score_analysis",
        "sum",
        "review_count",
        ("review_score", 5),
    ),
    Measure("total_reviews", "review_score_analysis", "sum", "review_count"),
    Ratio("five_star_review_rate", "five_star_reviews", ("total_reviews",)),
)
MEASURES = Registry(
    *(
        measure
        for topic in (SALES, CUSTOMERS, DELIVERY, CATALOG, PAYMENTS, REVIEWS)
        for measure in topic.values()
    )
)


def evaluate_measures(
    get_mart: Callable[[str], DataFrame],
    names: Iterable[str] = MEASURES,
    slicers: Sequence[Slicer] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the named measures as columns, returning a single row or one row per `by` group.

    Like a slicer, grouping only applies to marts that have the relevant columns. Measures from other marts
    repeat their overall value in every group.
    """
    output_exprs, base_measures = {}, {}
    for name in names:
        measure = MEASURES[name]
        if isinstance(measure, Ratio):
            output_exprs[name] = safe_divide(
                measure.numerator, f"({' + '.join(measure.denominators)})"
            )
            base_measures.update(
                {
                    operand: MEASURES[operand]
                    for operand in (measure.numerator, *measure.denominators)
                }
            )
        else:
            output_exprs[name], base_measures[name] = name, measure

    grouped_dfs, overall_dfs = [], []
    for mart in dict.fromkeys(measure.mart for measure in base_measures.values()):
        mart_df, mart_measures = get_mart(mart), [
            measure for measure in base_measures.values() if measure.mart == mart
        ]
        missing_columns = [column for column in by if column not in mart_df.columns]
        if not missing_columns:
            grouped_dfs += _evaluate_mart_measures(mart_df, mart_measures, slicers, by)
        elif len(missing_columns) == len(by):
            overall_dfs += _evaluate_mart_measures(mart_df, mart_measures, slicers, ())
        else:
            raise ValueError(
                f"{mart} cannot be grouped by {', '.join(missing_columns)}"
            )
    if not grouped_dfs:
        raise ValueError(f"none of these measures can be grouped by {', '.join(by)}")

    result_df = merge_on_keys(grouped_dfs, by)
    if overall_dfs:
        totals = merge_on_keys(overall_dfs).selectExpr("struct(*)")
        result_df = result_df.withColumn("_overall", totals.scalar()).selectExpr(
            "*", "_overall.*"
        )
    return project(result_df, *by, **output_exprs)


def _evaluate_mart_measures(
    mart_df: DataFrame,
    measures: Sequence[Measure],
    slicers: Sequence[Slicer],
    by: Sequence[str],
) -> list[DataFrame]:
    """Evaluate a mart's measures in one aggregation. Only medians need extra passes, over a narrow projection."""
    filters_by_measure = {measure: measure.selections(slicers) for measure in measures}
    common_filters = [
        slicer
        for slicer in slicers
        if all(slicer in filters for filters in filters_by_measure.values())
    ]
    input_exprs = {
        measure.name: f"CASE WHEN {build_slicer_predicate(filters)} THEN {measure.column} END"
        for measure, filters in filters_by_measure.items()
    }
    input_df = project(
        mart_df.filter(build_slicer_predicate(common_filters)), *by, **input_exprs
    )
    median_names = [
        measure.name for measure in measures if measure.function == "median"
    ]
    agg_exprs = {
        measure.name: _AGGREGATES[measure.function](measure.name)
        for measure in measures
        if measure.name not in median_names
    }
    if median_names and agg_exprs:
        input_df = checkpoint(input_df)
    aggregated_dfs = [aggregate(input_df, by, **agg_exprs)] if agg_exprs else []
    return aggregated_dfs + [
        exact_median(input_df, name, name, by) for name in median_names
    ]


def unpivot_measures(measures_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of `evaluate_measures` into one row per group and measure."""
    numeric_df = project(
        measures_df,
        *by,
        **{name: f"double({name})" for name in measures_df.columns if name not in by},
    )
    return numeric_df.unpivot(list(by), None, "measure", "measure_value")
