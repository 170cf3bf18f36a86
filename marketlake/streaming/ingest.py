"""Streaming ingestion into the Bronze and Silver layers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.cleaning.cleaner import clean_table
from marketlake.cleaning.specs import TableSpec
from marketlake.functions.csv_text import NO_HEADER
from marketlake.jobs.bronze import build_file_statuses, log_file_statuses
from marketlake.jobs.silver import write_silver_and_rejected
from marketlake.operators.frames import aggregate, with_columns, from_rows, project
from marketlake.sources.bronze import (
    Batch,
    append_batch,
    utc_now,
    with_file_row,
    nullify_missing_markers,
)
from marketlake.sources.csv_files import (
    PART_ROW,
    SOURCE_PART,
    CsvInspection,
    inspect_csv,
)
from marketlake.sources.files import to_literal_path, read_metadata
from marketlake.sources.keyed import get_micro_batch_folder
from marketlake.sources.lake import Lake, folder
from marketlake.streaming.runner import start

# Metadata columns for each streamed file. `_arrival` is a sort key based on file modification time.
_INGESTION_METADATA = {
    "source_file_name": "url_decode(replace(_metadata.file_name, '+', '%2B'))",
    "ingestion_timestamp": "convert_timezone('UTC', localtimestamp())",
    "_arrival": "lpad(unix_millis(_metadata.file_modification_time), 19, '0')",
}

# If any path in a micro-batch looks like a glob pattern, Spark's file source reads all the other files twice.
_SAFE_PATH_CHECK = """NOT _metadata.file_path RLIKE '[*]|%(3F|5B|5C|5D|7B|7D)'
    OR raise_error('a streamed path must not hold wildcards or brackets: ' || _metadata.file_path)"""


def stream_to_bronze(
    source_df: DataFrame,
    lake: Lake,
    table: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch from `read_parquet_stream` to a Bronze table exactly once and log per-file row counts.

    Rows are ordered by file modification time and name, then by `file_row` if present or by position in the file.
    """

    def append_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if batch := _get_bronze_batch(batch_df, checkpoint_path, micro_batch_id):
            written_df = append_batch(batch_df, folder(lake.bronze, table), batch)
            counts_df = aggregate(
                written_df,
                ["source_file_name"],
                records="count(*)",
                defect="string(NULL)",
            )
            log_file_statuses(
                build_file_statuses(counts_df, file_name="source_file_name"),
                lake,
                table,
                batch,
            )

    enriched_df = with_columns(
        source_df.filter(_SAFE_PATH_CHECK),
        **_INGESTION_METADATA,
        **{PART_ROW: "_metadata.row_index"},
    )
    return start(
        _to_bronze_rows(enriched_df), append_micro_batch, checkpoint_path, every
    )


def stream_csv_to_bronze(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str],
    lake: Lake,
    table: str,
    checkpoint_path: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Like `stream_to_bronze`, but ingest `columns` from CSV files with headers as they arrive in `source_dir`.

    The stream only discovers files; each is parsed like any other CSV source, using its own header. A malformed file
    is logged as FAILED and skipped entirely without blocking other files.
    """

    def append_micro_batch(listing_df: DataFrame, micro_batch_id: int) -> None:
        if batch := _get_bronze_batch(listing_df, checkpoint_path, micro_batch_id):
            new_files = (
                listing_df.select("file", "source_file_name", "_arrival")
                .distinct()
                .collect()
            )
            inspection = inspect_csv(
                spark, [to_literal_path(row.file) for row in new_files]
            )
            new_files_df = from_rows(
                spark,
                new_files,
                "file STRING, source_file_name STRING, _arrival STRING",
            )
            defect_expr = f"if(header IS NULL, '{NO_HEADER}', defect)"
            validation_df = with_columns(
                new_files_df.join(inspection.verdicts, "file", "left"),
                defect=defect_expr,
            )
            if not validation_df.filter("defect IS NULL AND records > 0").isEmpty():
                records_df = CsvInspection(inspection.texts, validation_df).rows(
                    columns, "source_file_name", "_arrival"
                )
                append_batch(
                    _to_bronze_rows(records_df), folder(lake.bronze, table), batch
                )
            log_file_statuses(
                build_file_statuses(validation_df, file_name="source_file_name"),
                lake,
                table,
                batch,
            )

    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files_df = reader.schema(
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    ).load(source_dir)
    return start(
        project(files_df, file="_metadata.file_path", **_INGESTION_METADATA),
        append_micro_batch,
        checkpoint_path,
        every,
    )


def _to_bronze_rows(df: DataFrame) -> DataFrame:
    indexed_df = with_file_row(df)
    part_column = (
        SOURCE_PART if SOURCE_PART in indexed_df.columns else "source_file_name"
    )
    return nullify_missing_markers(
        with_columns(indexed_df, **{SOURCE_PART: f"_arrival || {part_column}"}).drop(
            "_arrival"
        )
    )


def _get_bronze_batch(
    batch_df: DataFrame, checkpoint_path: str, micro_batch_id: int
) -> Batch | None:
    """Return the Bronze batch for a micro-batch, or None if the micro-batch is empty.

    The batch ID combines the stream ID and micro-batch ID, and the timestamp comes from the micro-batch. Spark
    checkpoints all three, so a replay resolves to the same folder, even after midnight.
    """
    if (first_row := batch_df.select("ingestion_timestamp").first()) is None:
        return None
    stream_id = json.loads(
        read_metadata(batch_df.sparkSession, f"{checkpoint_path}/metadata")
    )["id"]
    return Batch.start(
        first_row.ingestion_timestamp,
        batch_id=f"stream_{stream_id}_{micro_batch_id:08d}",
    )


def stream_to_silver(
    source_df: DataFrame,
    lake: Lake,
    spec: TableSpec,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean a stream, appending valid rows to Silver and rejected rows to quarantine, one folder per micro-batch.

    Only tables that drop exact duplicates are supported. When deduplication keeps the earliest record per key, a
    late record could supersede a stored row, which an append-only write cannot handle.
    """
    if spec.ordered:
        raise ValueError(
            f"{spec.name} depends on the order of its records and cannot be appended to"
        )

    def append_micro_batch(checked_df: DataFrame, micro_batch_id: int) -> None:
        partition = get_micro_batch_folder(
            checked_df.sparkSession, folder(lake.silver, spec.name), micro_batch_id
        )
        write_silver_and_rejected(checked_df, lake, spec.name, utc_now(), partition)

    return start(
        clean_table(spec, source_df), append_micro_batch, checkpoint_path, every
    )
