"""Parallel reader for CSV files of any size with a header row, using the shared grammar in `functions.csv_text`.

Spark's built-in CSV reader is not used: it needs one task per file for multiline fields, rewrites their line breaks,
and lets an unclosed quote consume subsequent records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions import csv_text
from marketlake.functions.sql import literal
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.reuse import checkpoint
from marketlake.sources import files
from marketlake.sources.csv_lines import read_lines, merge_multiline_records

# A record's read position. Ordering by these two columns restores the source order.
SOURCE_PART = "source_part"
PART_ROW = "part_row"

_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}
_IS_RECORD = r"text NOT IN ('', '\r')"
_RECORD = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
_LINE_AGGREGATES = {
    "first": "min(line)",
    "last": "max(line)",
    "last_cr": r"max(CASE WHEN endswith(text, '\r') THEN line END)",
    "bytes": "sum(octet_length(text) + 1)",
    "file_size": "max(file_size)",
}


@dataclass(frozen=True)
class CsvInspection:
    """Raw records and per-file validation results from scanning CSV files.

    `verdicts` has one row per non-blank `file`, with its `header`, its number of data `records`, and its
    `defect`, if any.
    """

    texts: DataFrame
    verdicts: DataFrame

    def rows(self, columns: Sequence[str], *passthrough_columns: str) -> DataFrame:
        """Return records from valid files as strings, with their position and `passthrough_columns` from `verdicts`.

        `columns` are matched against each file's header, using the first occurrence of a duplicate name. Missing
        columns, empty fields and missing trailing fields are null. Values are not trimmed.
        """
        indices_sql = ", ".join(
            f"int(array_position(header, {literal(name)})) - 1" for name in columns
        )
        valid_files_df = with_columns(
            self.verdicts.filter("defect IS NULL"), places=f"array({indices_sql})"
        ).drop("header")
        records_df = lookup(
            self.texts, broadcast_if_small(valid_files_df), "file", how="inner"
        )
        fields_df = with_columns(
            records_df.filter(f"{_IS_RECORD} AND line != header_line"),
            cells=csv_text.split_fields(_RECORD),
        )
        field_exprs = {
            name: csv_text.unquote_field(f"get(cells, places[{i}])")
            for i, name in enumerate(columns)
        }
        position_exprs = {
            SOURCE_PART: "substring_index(file, '/', -1) || ' ' || lpad(block, 19, '0')",
            PART_ROW: "line",
        }
        return project(
            fields_df,
            *passthrough_columns,
            **{name: f"nullif({expr}, '')" for name, expr in field_exprs.items()},
            **position_exprs,
        )


def inspect_csv(spark: SparkSession, paths: Sequence[str]) -> CsvInspection:
    """Split files into records and validate each file in full. Takes one scan if there are no multiline records."""
    lines_df = read_lines(spark, paths)
    block_stats_df = _summarise_blocks(lines_df, **_LINE_AGGREGATES)
    if (records_df := _assemble_records(lines_df, block_stats_df)) is not lines_df:
        block_stats_df = _summarise_blocks(records_df)
    file_stats_df = aggregate(
        block_stats_df.filter("records > 0"),
        ["file"],
        header=csv_text.values("min_by(head, block)"),
        header_line="min_by(head_line, block)",
        records="sum(records) - 1",
        unclosed="bool_or(unclosed)",
        widest="max(widest)",
    )
    defect_expr = f"""CASE
        WHEN unclosed THEN '{csv_text.UNCLOSED_QUOTE}' WHEN widest > size(header) THEN '{csv_text.TOO_MANY_FIELDS}'
    END"""
    return CsvInspection(
        records_df,
        checkpoint(
            project(
                file_stats_df,
                "file",
                "header",
                "header_line",
                "records",
                defect=defect_expr,
            )
        ),
    )


def _assemble_records(lines_df: DataFrame, block_stats_df: DataFrame) -> DataFrame:
    """Return one text row per record, with at most one trailing line-ending CR. Usually this is `lines_df` itself."""
    # Counting one LF per line, a file with no final LF totals one byte over its size, or two under if it has a BOM.
    file_endings_df = aggregate(
        block_stats_df,
        ["file"],
        line="max_by(last, block)",
        bare_cr="max_by(last_cr <=> last, block) AND sum(bytes) - max(file_size) IN (1, -2)",
        unclosed="bool_or(unclosed)",
    )
    flags = aggregate(
        file_endings_df, bare_cr="bool_or(bare_cr)", unclosed="bool_or(unclosed)"
    ).first()
    if flags.bare_cr:
        flagged_df = lookup(
            lines_df,
            broadcast_if_small(
                file_endings_df.filter("bare_cr").select("line", "bare_cr")
            ),
            "line",
        )
        lines_df = with_columns(flagged_df, text=r"if(bare_cr, text || '\r', text)")
    return (
        merge_multiline_records(lines_df, block_stats_df)
        if flags.unclosed
        else lines_df
    )


def _summarise_blocks(text_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    block_stats_df = aggregate(
        with_columns(text_df, place=f"CASE WHEN {_IS_RECORD} THEN line END"),
        ["file", "block"],
        **extra_aggregates,
        text="min_by(text, place)",
        head_line="min(place)",
        records="count(place)",
        unclosed=f"bool_or({csv_text.ends_inside_quotes('text')})",
        widest=f"max(size({csv_text.split_fields('text')}))",
    )
    return checkpoint(with_columns(block_stats_df, head=_RECORD).drop("text"))


@dataclass(frozen=True)
class CsvSource:
    rows: DataFrame
    records: int


def read_csv(
    spark: SparkSession, path: str, declared_columns: Sequence[str] = ()
) -> CsvSource:
    """Read a CSV file or folder, returning any `declared_columns` present, then other named columns, then positions.

    Raises `ValueError` before returning any rows if the header is missing, part files have different headers, a
    record has too many fields, or a file ends with an unclosed quote.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"source not found: {path}")
    inspection = inspect_csv(spark, [path])
    summary = aggregate(
        inspection.verdicts,
        header="min(header)",
        other="max(header)",
        records="sum(records)",
        defect="min(defect)",
    ).first()
    if summary.header is None or summary.defect:
        raise ValueError(f"{summary.defect or csv_text.NO_HEADER}: {path}")
    if summary.header != summary.other:
        raise ValueError(f"the parts of the source have different headers: {path}")
    columns = [
        name
        for name in dict.fromkeys([*declared_columns, *summary.header])
        if name and name in summary.header
    ]
    return CsvSource(inspection.rows(columns), summary.records)


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", *, compressed: bool = False
) -> None:
    """Write CSV part files with headers, preserving every character when read back by `read_csv`.

    If `compressed`, the files are gzipped. Gzip is not splittable, so the number of rows per file is capped.
    """
    writer = df.write.options(**_GZIP_OPTIONS) if compressed else df.write
    writer.csv(
        path,
        mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
