"""Revenue analytics: trend, weekday seasonality and decomposition of changes in average order value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions.dates import month_number
from marketlake.functions.money import safe_divide, total
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.plans.facts import CATEGORY, Facts

MIN_HISTORY_DAYS = 14

ORDER_VALUE_EFFECTS = (
    "basket_size",
    "category_mix",
    "item_price",
    "freight",
    "payment_gap",
)


def revenue_seasonality(daily_sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Fit daily revenue with per-weekday intercepts and a shared linear trend, and forecast `horizon_days` ahead.

    Days without orders are filled with 0. The least-squares slope is computed after centering time and revenue on
    their weekday means. All windows run over at most one row per calendar day.
    """
    next_date = "lead(order_purchase_date) OVER (ORDER BY order_purchase_date)"
    date_gaps_df = with_columns(
        daily_sales,
        is_last=f"{next_date} IS NULL",
        days_after=f"coalesce(datediff({next_date}, order_purchase_date) - 1, {horizon_days})",
    )
    calendar_df = project(
        date_gaps_df.selectExpr("*", "explode(sequence(0, days_after)) AS offset"),
        calendar_date="date_add(order_purchase_date, offset)",
        is_forecast="is_last AND offset > 0",
        actual_revenue="CASE WHEN offset = 0 THEN total_payment_value WHEN NOT is_last THEN 0 END",
    )
    weekday_window = "OVER (PARTITION BY dayofweek(calendar_date))"
    centered_df = with_columns(
        calendar_df,
        level=f"avg(actual_revenue) {weekday_window}",
        time=f"unix_date(calendar_date) - avg(CASE WHEN NOT is_forecast THEN unix_date(calendar_date) END) {weekday_window}",
    )
    slope = safe_divide(
        "sum(time * (actual_revenue - level)) OVER ()",
        "sum(if(is_forecast, 0, time * time)) OVER ()",
    )
    prediction = f"CASE WHEN count(actual_revenue) OVER () >= {MIN_HISTORY_DAYS} THEN level + time * {slope} END"
    return project(centered_df, *calendar_df.columns, expected_revenue=prediction)


def order_value_change_drivers(facts: Facts) -> DataFrame:
    """Decompose the month-over-month change in average order value into five additive effects.

    - `basket_size_effect`: change in items per order.
    - `category_mix_effect`: shift in units between higher- and lower-priced categories.
    - `item_price_effect`: price changes within categories.
    - `freight_effect`: change in freight per order.
    - `payment_gap_effect`: change in the difference between payments and item plus freight charges.

    Each change uses midpoint weights (the mean of both months), so the order of the effects does not matter.
    `main_effect` is the largest effect in absolute terms, and `top_category` is the category whose revenue per
    order changed most. All are null if the previous calendar month has no orders.
    """
    monthly_df = aggregate(
        facts.orders_enriched,
        ["order_purchase_month"],
        month=month_number("order_purchase_month"),
        orders="count(*)",
        paid=total("payment_value"),
    )
    prev_month_window = (
        "OVER (ORDER BY month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    lagged_df = with_columns(
        monthly_df,
        orders_before=f"max(orders) {prev_month_window}",
        paid_before=f"max(paid) {prev_month_window}",
    )
    return _order_value_effects(
        lagged_df.join(_category_sales_with_previous_month(facts), "month", "left")
    )


def _category_sales_with_previous_month(facts: Facts) -> DataFrame:
    """Aggregate sales by month and category, alongside the previous month's totals.

    Products are deduplicated to one category each, so duplicate translations cannot fan out the join and inflate sales.
    """
    category_col = "product_category_name_english"
    categories_df = aggregate(
        facts.product_dim, ["product_id"], **{category_col: f"min({category_col})"}
    )
    order_lines_df = with_columns(
        facts.lookup_for_items(facts.order_lines, categories_df, "product_id"),
        category=CATEGORY,
    )
    metrics = {
        "units": "count(*)",
        "goods": total("price"),
        "freight": total("freight_value"),
    }
    sales_df = aggregate(
        order_lines_df.filter("order_purchase_month IS NOT NULL"),
        ["order_purchase_month", "category"],
        **metrics,
    )
    exploded_df = sales_df.selectExpr("*", "explode(array(0, 1)) AS age")
    return aggregate(
        with_columns(
            exploded_df, month=f"{month_number('order_purchase_month')} + age"
        ),
        ["month", "category"],
        **{name: f"sum(if(age = 0, {name}, 0))" for name in metrics},
        **{f"{name}_before": f"sum(if(age = 1, {name}, 0))" for name in metrics},
    )


def _order_value_effects(category_sales_df: DataFrame) -> DataFrame:
    def per_order_change(current: str, previous: str) -> str:
        return f"(coalesce({current}, 0) / orders - coalesce({previous}, 0) / orders_before)"

    def midpoint(current: str, previous: str) -> str:
        return f"coalesce(({current} + {previous}) / 2, {current}, {previous}, 0)"

    price_change = f"({safe_divide('goods', 'units')} - {safe_divide('goods_before', 'units_before')})"
    monthly_df = aggregate(
        with_columns(
            category_sales_df, moved=per_order_change("goods", "goods_before")
        ),
        ["order_purchase_month", "orders", "paid", "orders_before", "paid_before"],
        goods=per_order_change("sum(goods)", "sum(goods_before)"),
        freight=per_order_change("sum(freight)", "sum(freight_before)"),
        basket_change=per_order_change("sum(units)", "sum(units_before)"),
        basket="(coalesce(sum(units), 0) / orders + coalesce(sum(units_before), 0) / orders_before) / 2",
        price=midpoint(
            safe_divide("sum(goods)", "sum(units)"),
            safe_divide("sum(goods_before)", "sum(units_before)"),
        ),
        price_change=midpoint(
            safe_divide(f"sum(units * {price_change})", "sum(units)"),
            safe_divide(f"sum(units_before * {price_change})", "sum(units_before)"),
        ),
        top="max(CASE WHEN moved != 0 THEN struct(abs(moved), category, moved) END)",
    )
    order_value_change = "(paid / orders - paid_before / orders_before)"
    effects_df = with_columns(
        monthly_df,
        basket_size="basket_change * price",
        item_price="basket * price_change",
        category_mix="goods - basket_change * price - basket * price_change",
        payment_gap=f"{order_value_change} - goods - freight",
    )
    magnitudes = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in ORDER_VALUE_EFFECTS
    )
    return project(
        effects_df,
        "order_purchase_month",
        avg_order_value="paid / orders",
        previous_avg_order_value="paid_before / orders_before",
        order_value_change=order_value_change,
        **{f"{name}_effect": name for name in ORDER_VALUE_EFFECTS},
        main_effect=f"CASE WHEN array_max(array({magnitudes})).size > 0 THEN array_max(array({magnitudes})).name END",
        top_category="top.category",
        top_category_effect="top.moved",
    )
