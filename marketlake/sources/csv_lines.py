"""Read CSV lines from file blocks in parallel and reassemble multiline records.

`file`, `block` and `line` give a line's position, and `line` alone is its unique ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.csv_text import ends_inside_quotes
from marketlake.operators.bloom import bloom_might_contain
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.ordering import over
from marketlake.operators.reuse import checkpoint

_BLOCK_KEYS = ["file", "block"]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each LF-delimited line as `text`, with its position and `file_size`.

    Spark would otherwise recompute the input splits for each job based on the current executor count. Reusing the
    planned scan's RDD pins the splits, so line IDs are stable across passes. No data is persisted.
    """
    lines_jdf = project(
        spark.read.text(list(paths), lineSep="\n"),
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line="monotonically_increasing_id()",
        text="value",
        file_size="_metadata.file_size",
    )._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()), spark
    )


def merge_multiline_records(
    lines_df: DataFrame, block_stats_df: DataFrame
) -> DataFrame:
    """Merge each multiline record into its first line. `block_stats_df` has each block's `first` and `last` line.

    Only the text of multiline records and a few Bloom filter false positives is shuffled.
    A file that ends with an unclosed quote is left unmerged, since its last record could span most of the file.
    """
    line_map_df = checkpoint(_map_lines_to_records(lines_df, block_stats_df))
    is_candidate = bloom_might_contain(line_map_df, "line", line_map_df.count())
    candidates_df = with_columns(
        lines_df.filter(is_candidate).join(line_map_df, "line", "left"),
        record="coalesce(record, struct(block, line))",
    )
    text_expr = (
        r"array_join(array_sort(collect_list(struct(block, line, text))).text, '\n')"
    )
    records_df = aggregate(candidates_df, ["file", "record"], text=text_expr).select(
        "file", "record.*", "text"
    )
    return (
        lines_df.filter(~is_candidate)
        .select(*records_df.columns)
        .union(checkpoint(records_df))
    )


def _map_lines_to_records(lines_df: DataFrame, block_stats_df: DataFrame) -> DataFrame:
    """Map each `line` of a multiline record to the start position of its `record`, without shuffling any text.

    Whether a block starts inside a quoted field depends on all preceding blocks. Quote state transitions are
    therefore tracked for both initial states, and a pass over one row per block resolves which one applies.
    """
    quote_lines_df = project(
        lines_df.filter("""contains(text, '"')"""),
        *_BLOCK_KEYS,
        "line",
        from_outside=ends_inside_quotes("text"),
        from_inside=ends_inside_quotes("""('"' || text)"""),
    ).filter("from_outside OR NOT from_inside")
    # Add a no-op sentinel transition before and after each block's lines.
    sentinels_df = project(
        block_stats_df,
        *_BLOCK_KEYS,
        line="explode(array(first - 1, last + 1))",
        from_outside="false",
        from_inside="true",
        edge="1",
    )
    states_df = _propagate_quote_state(
        with_columns(quote_lines_df, edge="0").unionByName(sentinels_df),
        _BLOCK_KEYS,
        "line",
    )
    block_window = over(_BLOCK_KEYS, ["line"])
    state_expr = "struct(from_outside, from_inside)"
    transitions_df = checkpoint(
        with_columns(
            states_df, turns=f"{state_expr} != lag({state_expr}) {block_window}"
        ).filter("edge = 1 OR turns")
    )

    end_states_df = aggregate(
        transitions_df,
        _BLOCK_KEYS,
        from_outside="max_by(from_outside, line)",
        from_inside="max_by(from_inside, line)",
    )
    start_states_df = project(
        _propagate_quote_state(end_states_df, ["file"], "block"),
        *_BLOCK_KEYS,
        inside=f"lag(from_outside, 1, false) {over(['file'], ['block'])}",
        cut_off="max_by(from_outside, block) OVER (PARTITION BY file)",
    )
    resolved_df = lookup(
        transitions_df,
        broadcast_if_small(checkpoint(start_states_df.filter("NOT cut_off"))),
        *_BLOCK_KEYS,
        how="inner",
    )

    # An open record extends to the next transition, and includes that line if it closes the record.
    boundaries_df = with_columns(
        with_columns(resolved_df, open="if(inside, from_inside, from_outside)"),
        record=f"CASE WHEN open AND NOT lag(open) {block_window} THEN struct(block, line) END",
        reach=f"lead(line - int(edge = 1 OR open)) {block_window}",
    )
    ranges_df = with_columns(
        boundaries_df, record=f"last(record, true) {block_window}"
    ).filter("open AND reach >= line + edge")

    # A line range at the start of a block continues the last record opened earlier in the file.
    preceding_window = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_records_df = project(
        aggregate(ranges_df, _BLOCK_KEYS, record="max(record)"),
        *_BLOCK_KEYS,
        carried=f"max(record) {preceding_window}",
    )
    return project(
        ranges_df.join(previous_records_df, _BLOCK_KEYS),
        line="explode(sequence(line + edge, reach))",
        record="coalesce(record, carried)",
    )


def _propagate_quote_state(
    transitions_df: DataFrame, partition_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Compose quote state transitions cumulatively within each window partition.

    `from_outside` and `from_inside` indicate whether a transition ends inside quotes for each initial state. In the
    result, they cover all transitions up to the current row. A transition preserves, toggles or resets the state,
    so the current state is the value set by the last reset, with any later toggles applied.
    """
    running_window = over(partition_keys, [order_column])
    toggle_counts_df = with_columns(
        transitions_df,
        flips=f"count_if(from_outside AND NOT from_inside) {running_window}",
    )
    reset_expr = (
        "CASE WHEN from_outside = from_inside THEN int(from_inside) + flips END"
    )
    last_reset_df = with_columns(
        toggle_counts_df, anchor=f"last({reset_expr}, true) {running_window}"
    )
    return with_columns(
        last_reset_df,
        from_outside="(coalesce(anchor, 0) + flips) % 2 = 1",
        from_inside="(coalesce(anchor, 1) + flips) % 2 = 1",
    ).drop("flips", "anchor")
