"""Sorting, top-k, ranks, running totals and medians.

`order_by` is a list of SQL expressions, each optionally followed by ` DESC`. Nulls always sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import quoted
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.reuse import checkpoint

_SEGMENT_KEYS = ["_group", "_range"]
_SEGMENT_WINDOW = "OVER (PARTITION BY _group ORDER BY _range)"


def over(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a window clause partitioned by `keys` and ordered by `order_by`."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(f'{term} NULLS LAST' for term in order_by)})"


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc()
            if term.endswith(" DESC")
            else F.expr(term).asc_nulls_last()
        )
        for term in order_by
    ]


def sort_by(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.orderBy(*_sort_columns(order_by)) if order_by else df


def with_sort_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a `sort_position` column to a result whose size is bounded by a limit, a fixed list or the calendar.

    All rows are numbered in a single task. For a result that grows with the data, use `with_running_total` over 1.
    """
    return df.selectExpr(
        f"bigint(row_number() {over((), order_by)}) AS sort_position", "*"
    )


def top_k(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` rows with their `sort_position`. Each task keeps its own top rows, avoiding a full sort."""
    return with_sort_position(sort_by(df, order_by).limit(limit), order_by)


def _group_key(keys: Sequence[str]) -> str:
    return f"struct({', '.join(['0', *keys])})"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into numbered ranges of similar size. A segment is one group's rows within a range.

    Spark samples to find the range boundaries. The checkpoint fixes them, so downstream readers and retried tasks
    all see the same ranges.
    """
    partitioned_df = df.repartitionByRange(*_sort_columns([*keys, *order_by]))
    return checkpoint(
        with_columns(
            partitioned_df, _group=_group_key(keys), _range="spark_partition_id()"
        )
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of `amount` per group as `output_col`, and the group total as `<output_col>_of`.

    `order_by` must be unique within a group. Rows are summed within their segment and offset by the totals of the
    preceding segments, so no task has to process a whole group.
    """
    partitioned_df = _range_partition(df, keys, order_by)
    offsets_df = with_columns(
        aggregate(partitioned_df, _SEGMENT_KEYS, _total=f"sum({amount})"),
        _shift=f"sum(_total) {_SEGMENT_WINDOW} - _total",
        _whole="sum(_total) OVER (PARTITION BY _group)",
    )
    total_exprs = {
        output_col: f"_shift + sum({amount}) {over(_SEGMENT_KEYS, order_by)}",
        f"{output_col}_of": "_whole",
    }
    return project(
        partitioned_df.join(offsets_df, _SEGMENT_KEYS), *df.columns, **total_exprs
    )


def with_dense_ranks(
    df: DataFrame, value: str, id_col: str, /, **scopes: Sequence[str]
) -> DataFrame:
    """Add a dense rank by descending non-null `value` for each scope, partitioned by that scope's keys.

    Ties share a rank and leave no gap. All scopes share one range partitioning and are computed per segment, as in
    `with_running_total`. The unique column `id_col` lets a long run of ties span several segments, in which case
    the later segment continues from the previous segment's last rank.
    """
    ranked_df = partitioned_df = _range_partition(df, (), [f"{value} DESC", id_col])
    for output_col, keys in scopes.items():
        segment_stats_df = aggregate(
            with_columns(partitioned_df, _group=_group_key(keys)),
            _SEGMENT_KEYS,
            _values=f"count(DISTINCT {value})",
            _top=f"max({value})",
            _end=f"min({value})",
        )
        boundaries_df = with_columns(
            segment_stats_df, _continues=f"int(_top <=> lag(_end) {_SEGMENT_WINDOW})"
        )
        offsets_df = project(
            boundaries_df,
            *_SEGMENT_KEYS,
            _shift=f"sum(_values - _continues) {_SEGMENT_WINDOW} - _values",
        )
        rank_expr = f"_shift + dense_rank() {over(_SEGMENT_KEYS, [f'{value} DESC'])}"
        ranked_df = with_columns(
            with_columns(ranked_df, _group=_group_key(keys)).join(
                offsets_df, _SEGMENT_KEYS
            ),
            **{output_col: rank_expr},
        ).drop("_shift")
    return ranked_df.select(*map(quoted, [*df.columns, *scopes]))


def exact_median(
    df: DataFrame, output_col: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the median of the non-null values per group, averaging the middle two for an even count.

    Spark's built-in `median` collects a group's values in one task. This instead counts each distinct value and
    locates the middle with running totals.
    """
    counts_df = aggregate(
        df.filter(f"{value} IS NOT NULL"), [*keys, value], _rows="count(*)"
    )
    cumulative_df = with_running_total(counts_df, "_place", "_rows", [value], keys)
    middle_df = cumulative_df.filter(
        "_place_of BETWEEN 2 * (_place - _rows) AND 2 * _place"
    )
    return aggregate(middle_df, keys, **{output_col: f"avg({value})"})
