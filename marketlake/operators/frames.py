"""Helpers for projections, aggregations and unions written as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.functions.sql import quoted


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the `kept` columns followed by the `derived` expressions."""
    return df.selectExpr(*map(quoted, kept), *_alias_expressions(derived))


def with_columns(df: DataFrame, /, **derived: str) -> DataFrame:
    """Add columns, or replace those of the same name in place."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in derived.items()}
    )


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], str]
) -> DataFrame:
    """Replace each of `columns` with the SQL expression that `transform` builds from its quoted name."""
    expressions = {name: transform(quoted(name)) for name in columns}
    return with_columns(df, **expressions) if expressions else df


def aggregate(df: DataFrame, keys: Sequence[str] = (), /, **measures: str) -> DataFrame:
    """Group by `keys` and compute `measures`. Without keys, return exactly one row."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have one row per key and disjoint non-key columns. Null keys match."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    return aggregate(
        union_df,
        keys,
        **{name: f"max({name})" for name in union_df.columns if name not in keys},
    )


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job results, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
