"""Fact tables shared by all marts.

Customers and category translations are deduplicated on the full row, so their join keys may not be unique and
joins to them can fan out. Marts therefore count distinct orders and never assume one row per order.

When a join co-locates all rows of an order in one partition, one row per order and group is flagged. Counting the
flags gives the distinct order count without another shuffle. Facts with a hot key are spread across partitions
and have no flags.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame

from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.tables import PAYMENT_TYPES, TABLES
from marketlake.functions.dates import elapsed_days, month_of
from marketlake.functions.money import exact_sum, total
from marketlake.operators.dedup import flag_one_row_per_key
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import detect_skew, lookup, lookup_crowded
from marketlake.operators.reuse import checkpoint
from marketlake.sources.bronze import FILE_ROW

INPUT_TABLES = (
    "customers",
    "orders",
    "order_items",
    "products",
    "sellers",
    "payments",
    "reviews",
    "product_category_translation",
)
UNKNOWN_CATEGORY = "unknown"
CATEGORY = f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}')"

PURCHASE_DATE_PARTS = {
    "order_purchase_date": "date(order_purchase_timestamp)",
    "order_purchase_month": month_of("order_purchase_timestamp"),
    "order_purchase_year": "bigint(year(order_purchase_timestamp))",
}

_DELAY_DAYS = elapsed_days(
    "order_estimated_delivery_date", "order_delivered_customer_date"
)
DELIVERY_METRICS = {
    "is_delivered": "order_status = 'delivered'",
    "delivery_days": elapsed_days(
        "order_purchase_timestamp", "order_delivered_customer_date"
    ),
    "estimated_delivery_days": elapsed_days(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    ),
    "delivery_delay_days": _DELAY_DAYS,
    "is_late_delivery": f"({_DELAY_DAYS} > 0) IS TRUE",
}

_ORDER_METRIC_COLUMNS = (
    "order_id",
    "order_row",
    "order_purchase_date",
    "order_purchase_month",
    "customer_row",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "payment_value",
    "items_sold",
    "product_revenue",
    "freight_revenue",
    "avg_review_score",
)
_ORDER_DISTINCT_FLAGS = {
    "counts_for_person": flag_one_row_per_key(
        ["customer_id", "order_id", "customer_unique_id"]
    ),
    "counts_for_city": flag_one_row_per_key(
        ["customer_id", "order_id", "customer_state", "customer_city"]
    ),
    "counts_for_state": flag_one_row_per_key(
        ["customer_id", "order_id", "customer_state"]
    ),
}
_LINE_DISTINCT_FLAGS = {
    "counts_for_product": flag_one_row_per_key(["order_id", "product_id"]),
    "counts_for_seller": flag_one_row_per_key(["order_id", "seller_id"]),
}
_ITEM_TOTAL = "price + freight_value"
_ZERO_FILL_COLUMNS = (
    "payment_value",
    "payment_count",
    "items_sold",
    "product_revenue",
    "freight_revenue",
    "item_total_value",
    "review_count",
)


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate Silver payments by order.

    Uses one flag per known payment type instead of collecting a set, so the aggregation buffer has a fixed size.
    """
    type_exprs = (
        f"CASE WHEN bool_or(payment_type = '{name}') THEN '{name}' END"
        for name in sorted(PAYMENT_TYPES)
    )
    return aggregate(
        payments,
        ["order_id"],
        payment_value=total("payment_value"),
        payment_count="count(payment_sequential)",
        max_installments="max(payment_installments)",
        payment_types=f"concat_ws(', ', {', '.join(type_exprs)})",
    )


def items_by_order(order_items: DataFrame) -> DataFrame:
    """Aggregate Silver order items by order. Freight is included even if the item's price is null."""
    totals = aggregate(
        order_items,
        ["order_id"],
        items_sold="count(order_item_id)",
        product_revenue=total("price"),
        freight_revenue=total("freight_value"),
    )
    return with_columns(totals, item_total_value="product_revenue + freight_revenue")


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Aggregate Silver reviews by order. A blank message counts as a comment; a title alone does not."""
    return aggregate(
        reviews,
        ["order_id"],
        avg_review_score="avg(review_score)",
        review_count="count(review_id)",
        has_review_comment="bool_or(review_comment_message IS NOT NULL)",
    )


class Facts:
    """Lazily built facts and dimensions for the marts.

    `stored` loads a table by name and is only called for tables that are needed. Tables are assumed to be Silver,
    except for those listed in `raw`, which are cleaned on read.
    """

    # Narrow facts used by the built-in marts. Jobs that build several marts should materialize them once.
    SHARED = ("order_figures", "order_lines")
    # All facts that marts can declare as shared, in dependency order: each reads the previous one.
    SHAREABLE = (*SHARED, "seller_product_sales")

    def __init__(
        self, stored: Callable[[str], DataFrame], raw: Collection[str] = ()
    ) -> None:
        self.stored = cache(stored)
        self.raw = raw
        self._cleaned = cache(
            lambda name: get_valid_rows(TABLES[name], self.stored(name))
        )
        self._skew = cache(
            lambda name, join_key: detect_skew(
                self.stored(name), join_key, TABLES[name].telling_columns
            )
        )

    def silver(self, name: str) -> DataFrame:
        return self._cleaned(name) if name in self.raw else self.stored(name)

    @property
    def payments(self) -> DataFrame:
        return self.silver("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.silver("reviews").drop(FILE_ROW)

    @property
    def sellers(self) -> DataFrame:
        return self.silver("sellers").drop(FILE_ROW)

    @property
    def customers(self) -> DataFrame:
        """Silver customers, with the source row position as `customer_row`."""
        return self.silver("customers").withColumnRenamed(FILE_ROW, "customer_row")

    @cached_property
    def orders(self) -> DataFrame:
        """Silver orders with purchase date, month and year, and the source row position as `order_row`."""
        return with_columns(
            self.silver("orders").withColumnRenamed(FILE_ROW, "order_row"),
            **PURCHASE_DATE_PARTS,
        )

    @cached_property
    def product_dim(self) -> DataFrame:
        """Products with their English category name, falling back to the original name and then to `unknown`."""
        products = self.silver("products").drop(FILE_ROW)
        translations = self.silver("product_category_translation")
        category_expr = f"coalesce(product_category_name_english, product_category_name, '{UNKNOWN_CATEGORY}')"
        return with_columns(
            lookup(products, translations, "product_category_name"),
            product_category_name_english=category_expr,
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """One row per order, with payment, item and review totals."""
        return self._with_totals(self.orders)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        """Orders enriched with totals, customer attributes and delivery metrics."""
        return with_columns(self.with_customers(self.order_totals), **DELIVERY_METRICS)

    @cached_property
    def order_figures(self) -> DataFrame:
        """The subset of `orders_enriched` columns used by the built-in marts, plus distinct order flags.

        Delivery metrics are computed first so their source timestamps are pruned before any shuffle. For stored
        Silver orders, totals are joined last, leaving the result partitioned by `order_id` for joins with items,
        payments and reviews. Orders cleaned on read are already partitioned for the totals join.
        """
        orders = with_columns(self.orders, **DELIVERY_METRICS)
        is_colocated = self.keeps_together("orders", "customer_id")
        if is_colocated and "orders" not in self.raw:
            orders = self._with_totals(
                self._join_buyers("orders", orders, self.customers, "customer_id")
            )
        else:
            orders = self._join_buyers(
                "orders", self._with_totals(orders), self.customers, "customer_id"
            )
        return project(
            orders,
            *_ORDER_METRIC_COLUMNS,
            *DELIVERY_METRICS,
            **(_ORDER_DISTINCT_FLAGS if is_colocated else {}),
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """Order items with their purchase month and customer.

        Marts aggregate this narrow fact before joining products or sellers.
        """
        orders = (
            self.order_figures
            if self.is_cached("order_figures")
            else self.with_customers(self.orders)
        )
        order_customers = project(
            orders, "order_id", "order_purchase_month", "customer_unique_id"
        )
        items = self.silver("order_items").drop("shipping_limit_date")
        distinct_flags = {}
        if self.keeps_together("order_items", "order_id"):
            # Repartition so the join and both flags share one shuffle, even if `order_customers` is broadcast.
            items = items.repartition("order_id")
            distinct_flags = _LINE_DISTINCT_FLAGS
        lines = self._join_buyers("order_items", items, order_customers, "order_id")
        return with_columns(lines, item_total_value=_ITEM_TOTAL, **distinct_flags)

    @cached_property
    def seller_product_sales(self) -> DataFrame:
        """Order lines aggregated by seller and product.

        If the lines have distinct order flags, summing `product_orders` across a product's sellers gives its
        distinct order count.
        """
        lines = self.order_lines
        order_count_agg = (
            {"product_orders": "count_if(counts_for_product)"}
            if "counts_for_product" in lines.columns
            else {}
        )
        return aggregate(
            lines,
            ["seller_id", "product_id"],
            units="count(order_item_id)",
            priced="count(price)",
            price=exact_sum("price"),
            freight=total("freight_value"),
            value=total("item_total_value"),
            **order_count_agg,
        )

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        """Order items enriched with order, customer, product and seller attributes."""
        items = self._items_with(
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            *PURCHASE_DATE_PARTS,
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        )
        products = project(
            self.product_dim,
            "product_id",
            "product_category_name",
            "product_category_name_english",
            "product_weight_g",
            "product_photos_qty",
        )
        for dimension, join_key in (
            (products, "product_id"),
            (self.sellers, "seller_id"),
        ):
            items = self.lookup_for_items(items, dimension, join_key)
        return with_columns(items, item_total_value=_ITEM_TOTAL)

    @cached_property
    def payments_with_order(self) -> DataFrame:
        """Payments with their order's month, customer state and review score. Unmatched payments are kept."""
        orders = project(
            self.order_figures,
            "order_id",
            "order_purchase_month",
            "customer_state",
            "avg_review_score",
        )
        return self._join_buyers("payments", self.payments, orders, "order_id")

    @cached_property
    def reviews_with_order(self) -> DataFrame:
        """Reviews with their order's month, customer state, value and delivery metrics. Unmatched reviews are kept."""
        orders = project(
            self.order_figures,
            "order_id",
            "order_purchase_month",
            "customer_state",
            "payment_value",
            "delivery_days",
            "delivery_delay_days",
            "is_late_delivery",
        )
        reviews = with_columns(
            self.reviews, has_comment="review_comment_message IS NOT NULL"
        )
        return self._join_buyers("reviews", reviews, orders, "order_id")

    def compute_once(self, fact_name: str, *columns: str) -> Facts:
        """Checkpoint a fact for reuse. If `columns` are given, reading any other column raises an error."""
        df = getattr(self, fact_name)
        selected_columns = columns or df.columns
        error_exprs = {
            name: f"CAST(raise_error('{name} was left out of {fact_name}') AS {dtype})"
            for name, dtype in df.dtypes
            if name
            not in (*selected_columns, *_ORDER_DISTINCT_FLAGS, *_LINE_DISTINCT_FLAGS)
        }
        setattr(
            self,
            fact_name,
            with_columns(checkpoint(df.select(*selected_columns)), **error_exprs),
        )
        return self

    def lookup_for_items(
        self, items: DataFrame, dimension: DataFrame, join_key: str
    ) -> DataFrame:
        """Join a dimension to order items, handling skew on the product or seller key."""
        return lookup(
            items, dimension, join_key, skew=self._skew("order_items", join_key)
        )

    def with_customers(self, orders: DataFrame) -> DataFrame:
        """Join customers to orders, handling skew on `customer_id`."""
        return self._lookup_buyers("orders", orders, self.customers, "customer_id")

    def is_cached(self, fact_name: str) -> bool:
        """Return whether a fact is cached, without loading any table."""
        return fact_name in vars(self) and getattr(self, fact_name).is_cached

    def keeps_together(self, table: str, join_key: str) -> bool:
        """Return whether `table` can be co-located by `join_key`, i.e. neither it nor the customers table is skewed."""
        return not (
            self._skew("customers", "customer_id") or self._skew(table, join_key)
        )

    def _with_totals(self, orders: DataFrame) -> DataFrame:
        """Join the payment, item and review totals to the orders.

        The totals have one row per order and are already partitioned by `order_id` after aggregation, so they need
        no further shuffle and cannot be skewed.
        """
        totals = (
            orders.join(payments_by_order(self.payments), "order_id", "left")
            .join(items_by_order(self.silver("order_items")), "order_id", "left")
            .join(reviews_by_order(self.reviews), "order_id", "left")
        )
        return with_columns(
            totals, **{name: f"coalesce({name}, 0)" for name in _ZERO_FILL_COLUMNS}
        )

    def _join_buyers(
        self, table: str, df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Join like `_lookup_buyers`, but keep the result partitioned by `join_key` when there is no skew.

        The join key is never null in Silver.
        """
        if not self.keeps_together(table, join_key):
            return self._lookup_buyers(table, df, lookup_df, join_key)
        return project(
            df.join(lookup_df, join_key, "left"),
            *dict.fromkeys([*df.columns, *lookup_df.columns]),
        )

    def _items_with(self, *order_columns: str) -> DataFrame:
        """Add the given order and customer columns to order items.

        Orders are joined to customers first so that order items, the largest table, are shuffled only once.
        """
        order_customers = project(
            self.with_customers(self.orders), "order_id", *order_columns
        )
        return self._lookup_buyers(
            "order_items", self.silver("order_items"), order_customers, "order_id"
        )

    def _lookup_buyers(
        self, table: str, df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Join rows of `table` to `lookup_df`, handling skew on either side.

        `lookup_df` has one row per customer record, so a single key may match many rows.
        """
        join_fn = lookup_crowded if self._skew("customers", "customer_id") else lookup
        return join_fn(df, lookup_df, join_key, skew=self._skew(table, join_key))
