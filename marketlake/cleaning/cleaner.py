"""Generic table cleaning driven by a `TableSpec`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.cleaning.specs import TableSpec
from marketlake.functions.cells import null_if_missing
from marketlake.functions.ids import pack_id, unpack_id
from marketlake.functions.sql import quoted
from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import transform_columns, project, union_all
from marketlake.operators.joins import build_skew_predicate
from marketlake.operators.rules import with_dq_results, filter_by_rules
from marketlake.sources.bronze import FILE_ROW


def clean_table(spec: TableSpec, df: DataFrame, *, to_store: bool = False) -> DataFrame:
    """Deduplicate, cast and validate raw rows, shuffling each row once.

    Returns the deduplicated rows with `dq_rule_id` and `dq_failure_reason`, which are null for valid rows.
    Deduplication runs before validation, so an invalid first record takes precedence over a valid later one.
    Columns not in the spec, such as Bronze audit columns, are dropped. If `file_row` is missing, the DataFrame's
    row order is used as the arrival order. For unordered tables, `df` may be a streaming DataFrame.

    `to_store` returns the same rows with a smaller shuffle, clustered by id. It may scan `df` eagerly and leaves
    no partitioning for downstream joins to reuse, so use it for batches that are about to be written.
    """
    return with_dq_results(_deduplicate_and_cast(spec, df, to_store), spec.rules)


def get_valid_rows(
    spec: TableSpec, df: DataFrame, *, to_store: bool = False
) -> DataFrame:
    """Like `clean_table`, but return only the rows that pass all rules."""
    return filter_by_rules(_deduplicate_and_cast(spec, df, to_store), spec.rules)


def cast_columns(
    spec: TableSpec, df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast the spec's columns, keeping `passthrough_cols` unchanged. No rows are dropped."""
    raw_exprs = _raw_column_exprs(spec, df)
    return project(
        df,
        *passthrough_cols,
        **{
            name: cell_type.value(raw_exprs[name])
            for name, cell_type in spec.columns.items()
        },
    )


def _raw_column_exprs(spec: TableSpec, df: DataFrame) -> dict[str, str]:
    """Return a string-typed expression for each spec column, using null for missing optional columns."""
    input_cols = set(df.columns)
    if missing_cols := [
        name for name in spec.required_columns if name not in input_cols
    ]:
        raise ValueError(f"{spec.name} lacks the columns {', '.join(missing_cols)}")
    return {
        name: f"CAST({quoted(name) if name in input_cols else 'NULL'} AS STRING)"
        for name in spec.columns
    }


def _deduplicate_and_cast(spec: TableSpec, df: DataFrame, to_store: bool) -> DataFrame:
    order_cols = [FILE_ROW] if spec.ordered else []
    if spec.ordered and FILE_ROW not in df.columns:
        df = df.selectExpr("*", f"monotonically_increasing_id() AS {FILE_ROW}")
    id_cols = spec.id_columns if to_store else []
    if spec.first_per:
        deduped_df = keep_first(
            transform_columns(cast_columns(spec, df, order_cols), id_cols, pack_id),
            spec.first_per,
            order_cols,
        )
    else:
        deduped_df = _distinct_records(spec, df, order_cols, id_cols)
    return transform_columns(deduped_df, id_cols, unpack_id)


def _distinct_records(
    spec: TableSpec, df: DataFrame, order_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate full rows, comparing numeric columns by value and all others by raw text.

    `id_cols` are packed, and rows are repartitioned by the first id column before parsing. This colocates the items of
    an order, which improves compression and lets later per-order sums aggregate map-side. Only rows with skewed keys
    are partitioned by all columns. With enough partitions, even the few rows with a null id count as skewed.
    """
    raw_df = project(
        df,
        *order_cols,
        **{
            name: null_if_missing(expr)
            for name, expr in _raw_column_exprs(spec, df).items()
        },
    )
    if not id_cols:
        return _deduplicate_cells(spec, raw_df, order_cols)
    is_skewed = build_skew_predicate(raw_df, id_cols[0])
    splits = (
        [
            (raw_df.filter(f"NOT ({is_skewed})"), id_cols[0]),
            (raw_df.filter(is_skewed), None),
        ]
        if is_skewed
        else [(raw_df, id_cols[0])]
    )
    return union_all(
        _deduplicate_cells(
            spec,
            transform_columns(split_df, id_cols, pack_id),
            order_cols,
            partition_col,
        )
        for split_df, partition_col in splits
    )


def _deduplicate_cells(
    spec: TableSpec,
    df: DataFrame,
    order_cols: Sequence[str],
    partition_col: str | None = None,
) -> DataFrame:
    """Return distinct, cleaned records, shuffling on `partition_col` if given and on all spec columns otherwise.

    At most the numeric columns are parsed before the shuffle. The rest are parsed after it, only if used downstream.
    """
    text_cols = []
    value_exprs = {}
    key_exprs = {}
    output_exprs = {}
    for name, cell_type in spec.columns.items():
        if cell_type.identity:
            output_exprs[name] = value_col = f"_value_{len(value_exprs)}"
            value_exprs[value_col] = cell_type.value(quoted(name))
            for expr in cell_type.identity(quoted(name), value_col):
                key_exprs[f"_identity_{len(key_exprs)}"] = expr
        else:
            text_cols.append(name)
            output_exprs[name] = cell_type.read(quoted(name))

    parsed_df = project(
        df.repartition(quoted(partition_col)) if partition_col else df,
        *order_cols,
        *spec.columns,
        **value_exprs,
    )
    keyed_df = project(parsed_df, *order_cols, *text_cols, *value_exprs, **key_exprs)
    dedup_keys = [*text_cols, *key_exprs]
    # Unlike hash-based deduplication, sorting keeps records with the same id adjacent.
    sort_cols = order_cols or ([quoted(partition_col)] if partition_col else [])
    deduped_df = (
        keep_first(keyed_df, dedup_keys, sort_cols)
        if sort_cols
        else keyed_df.dropDuplicates(dedup_keys)
    )
    return project(deduped_df, *order_cols, **output_exprs)
