"""Parse small CSV files delivered as table rows, with each file's full text in `content`.

Spark's CSV reader applies one header to all files and cannot distinguish malformed files from valid ones. Here each
file is parsed with its own header and validated within its row, so any number of files takes one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions import csv_text
from marketlake.functions.cells import null_if_missing
from marketlake.functions.csv_text import (
    ends_inside_quotes,
    split_fields,
    records,
    unquote_field,
    strip_bom,
)
from marketlake.functions.sql import literal, quoted
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.ordering import with_running_total
from marketlake.operators.reuse import checkpoint
from marketlake.sources.bronze import FILE_ROW

DELIVERY_SCHEMA = (
    "file_id BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, content STRING"
)


def parse_files(deliveries_df: DataFrame) -> DataFrame:
    """Replace `content` with its `header`, the fields of its data records as `body`, and its `defect`, if any."""
    records_df = with_columns(deliveries_df, records=records(strip_bom("content")))
    parsed_df = with_columns(
        records_df,
        header=csv_text.values("get(records, 0)"),
        body=f"transform(slice(records, 2, array_size(records)), record -> {split_fields('record')})",
    )
    defect_expr = f"""CASE
        WHEN content IS NULL THEN 'the file is missing'
        WHEN header IS NULL THEN '{csv_text.NO_HEADER}'
        WHEN {ends_inside_quotes('try_element_at(records, -1)')} THEN '{csv_text.UNCLOSED_QUOTE}'
        WHEN exists(body, record -> size(record) > size(header)) THEN '{csv_text.TOO_MANY_FIELDS}'
    END"""
    return with_columns(parsed_df, defect=defect_expr).drop("content", "records")


def extract_records(
    parsed_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Explode valid files into numbered records of strings, matching `columns` by header name."""
    indices_sql = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in columns
    )
    # An outer explode keeps Spark from adding a non-empty filter that would parse each file a second time.
    exploded_df = (
        project(
            parsed_df,
            *passthrough_columns,
            places=f"array({indices_sql})",
            body="CASE WHEN defect IS NULL THEN body END",
        )
        .selectExpr(
            *passthrough_columns, "places", "posexplode_outer(body) AS (place, cells)"
        )
        .filter("place IS NOT NULL")
    )
    field_exprs = {
        name: unquote_field(f"get(cells, places[{i}])")
        for i, name in enumerate(columns)
    }
    records_df = project(
        exploded_df,
        *passthrough_columns,
        record_number="bigint(place) + 1",
        **field_exprs,
    )
    return with_columns(
        records_df, **{name: null_if_missing(quoted(name)) for name in columns}
    )


def concat_files(deliveries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate the records of all valid files, numbering `file_row` consecutively in `file_id` order.

    The files are parsed once, and only their record counts are sorted.
    """
    records_df = checkpoint(extract_records(parse_files(deliveries_df), columns))
    counts_df = with_running_total(
        aggregate(records_df, ["file_id"], records="count(*)"),
        "reached",
        "records",
        ["file_id"],
    )
    numbered_df = with_columns(
        records_df.join(counts_df, "file_id"),
        **{FILE_ROW: "reached - records + record_number"},
    )
    return project(numbered_df, FILE_ROW, *columns)
