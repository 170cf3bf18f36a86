"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.operators.ordering import over


def flag_one_row_per_key(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true for one row per key. Data partitioned by one of `keys` needs no shuffle."""
    return f"row_number() {over(keys, keys[:1])} = 1"


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`. Null keys compare equal.

    Spark turns this filter into a window group limit before the shuffle, so each task emits one row per key
    regardless of the number of duplicates.
    """
    return (
        df.selectExpr("*", f"row_number() {over(keys, order_by)} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
