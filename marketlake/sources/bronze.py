"""Bronze tables: raw string columns plus audit columns, partitioned by `ingestion_date` and `batch_id`."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.cells import null_if_missing
from marketlake.functions.sql import literal, quoted
from marketlake.operators.frames import aggregate, with_columns, from_rows, project
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.ordering import over
from marketlake.operators.reuse import checkpoint
from marketlake.sources import files
from marketlake.sources.csv_files import PART_ROW, SOURCE_PART
from marketlake.sources.lake import validate_name
from marketlake.sources.tables import table_writer

# A record's position in its source. Values increase but are not necessarily consecutive.
FILE_ROW = "file_row"

AUDIT_COLUMNS = (
    "ingestion_timestamp",
    "source_file_name",
    "batch_id",
    "ingestion_date",
)
AUDIT_SCHEMA = "ingestion_timestamp TIMESTAMP_NTZ, source_file_name STRING, batch_id STRING, ingestion_date DATE"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for audit columns and logs."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Batch:
    """A single Bronze load. Rerunning a job with the same ID and date resumes that load."""

    id: str
    ingestion_date: date
    loaded_at: datetime

    def __post_init__(self) -> None:
        validate_name(self.id)

    @classmethod
    def start(
        cls,
        loaded_at: datetime | None = None,
        ingestion_date: date | None = None,
        batch_id: str | None = None,
    ) -> Batch:
        """Create a batch, defaulting to the current time, the date of `loaded_at` and a generated ID."""
        loaded_at = loaded_at or utc_now()
        ingestion_date = ingestion_date or loaded_at.date()
        return cls(
            batch_id or f"batch_{ingestion_date:%Y%m%d}_{secrets.token_hex(3)}",
            ingestion_date,
            loaded_at,
        )

    def folder(self, table_path: str) -> str:
        return f"{table_path}/ingestion_date={self.ingestion_date}/batch_id={self.id}"


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null. This is the only change Bronze makes to source values."""
    return with_columns(
        df,
        **{
            name: null_if_missing(quoted(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def with_file_row(df: DataFrame) -> DataFrame:
    """Preserve source order using the source's `file_row` if present, otherwise each record's read position."""
    if FILE_ROW in df.columns:
        return with_columns(df, **{FILE_ROW: f"try_cast({FILE_ROW} AS BIGINT)"}).drop(
            SOURCE_PART, PART_ROW
        )
    return df.withColumnRenamed(PART_ROW, FILE_ROW)


def with_audit_columns(
    df: DataFrame, batch: Batch, source_file: str | None = None
) -> DataFrame:
    """Append the audit columns. If `source_file` is omitted, `df` must already have `source_file_name`."""
    return project(
        df,
        *(name for name in df.columns if name not in AUDIT_COLUMNS),
        ingestion_timestamp=literal(batch.loaded_at),
        source_file_name=literal(source_file) if source_file else "source_file_name",
        batch_id=literal(batch.id),
        ingestion_date=literal(batch.ingestion_date),
    )


def append_batch(
    df: DataFrame, table_path: str, batch: Batch, source_file: str | None = None
) -> DataFrame:
    """Add audit columns, append the rows to a table as one batch and return the stored batch.

    Each batch has its own partition, so other batches are unaffected. Retries are idempotent: a committed
    batch is skipped and an interrupted one is overwritten.
    """
    spark = df.sparkSession
    path = batch.folder(table_path)
    audited_df = with_audit_columns(df, batch, source_file)
    if not files.is_committed(spark, path):
        writer = table_writer(audited_df.drop("batch_id", "ingestion_date"))
        writer.options(**files.MARK_SUCCESS).parquet(path, "overwrite")
    return project(
        spark.read.schema(audited_df.schema)
        .option("basePath", table_path)
        .parquet(path),
        *audited_df.columns,
    )


def list_ingestion_dates(spark: SparkSession, table_path: str) -> list[date]:
    """Return a table's partition dates, oldest first."""
    return [
        date.fromisoformat(day)
        for day in files.list_partition_values(spark, table_path, "ingestion_date")
    ]


def _list_committed_batches(
    spark: SparkSession, table_path: str, ingestion_date: date
) -> list[str]:
    """Return the paths of a date's committed batches. Raise if a batch was interrupted mid-commit."""
    partition_path = f"{table_path}/ingestion_date={ingestion_date}"
    committed_paths = []
    for batch_id in files.list_partition_values(spark, partition_path, "batch_id"):
        if files.is_committed(spark, path := f"{partition_path}/batch_id={batch_id}"):
            committed_paths.append(path)
        elif files.has_data_files(spark, path):
            raise FileNotFoundError(
                f"the batch at {path} is only half written; run that batch again"
            )
    return committed_paths


def read_dates(
    spark: SparkSession,
    table_path: str,
    dates: Iterable[date],
    schema: str | None = None,
) -> DataFrame:
    """Read all committed batches for the given dates, unioned by column name, without listing other partitions.

    Source columns come from `schema` if given, otherwise from the merged schemas of the batches.
    """
    paths = [
        path
        for day in dates
        for path in _list_committed_batches(spark, table_path, day)
    ]
    if not paths:
        raise FileNotFoundError(f"no Bronze data at {table_path}")
    reader = spark.read.options(basePath=table_path, mergeSchema=True)
    batches_df = (
        reader.schema(f"{schema}, {AUDIT_SCHEMA}") if schema else reader
    ).parquet(*paths)
    return project(
        batches_df,
        *(name for name in batches_df.columns if name not in AUDIT_COLUMNS),
        *AUDIT_COLUMNS,
    )


def read_latest(
    spark: SparkSession, table_path: str, schema: str | None = None
) -> DataFrame:
    """Read all batches for the latest ingestion date, skipping empty partitions left by failed loads."""
    for day in reversed(list_ingestion_dates(spark, table_path)):
        if _list_committed_batches(spark, table_path, day):
            return read_dates(spark, table_path, [day], schema)
    raise FileNotFoundError(f"no Bronze data at {table_path}")


def read_history(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all committed batches, or return an empty DataFrame if nothing has been loaded yet."""
    dates = [
        day
        for day in list_ingestion_dates(spark, table_path)
        if _list_committed_batches(spark, table_path, day)
    ]
    return (
        read_dates(spark, table_path, dates, schema)
        if dates
        else from_rows(spark, [], f"{schema}, {AUDIT_SCHEMA}")
    )


def renumber_by_arrival(batches_df: DataFrame) -> DataFrame:
    """Renumber `file_row` in stored batches so it increases across part files and batches in ingestion order.

    Rows stored without a position come last in their batch, in file order. Only one summary row per part is sorted;
    the data rows are renumbered by adding an offset.
    """
    numbered_by_source = (
        FILE_ROW in batches_df.columns and SOURCE_PART not in batches_df.columns
    )
    if (
        numbered_by_source
        and len({file.rpartition("/")[0] for file in batches_df.inputFiles()}) == 1
    ):
        return batches_df
    file_row_expr = FILE_ROW if FILE_ROW in batches_df.columns else "bigint(NULL)"
    numbered_df = with_columns(
        batches_df,
        _file=f"if({file_row_expr} IS NULL, _metadata.file_name, '')",
        **{FILE_ROW: f"coalesce({file_row_expr}, _metadata.row_index)"},
    )
    part_keys = [
        name
        for name in ("ingestion_timestamp", "batch_id", "_file", SOURCE_PART)
        if name in numbered_df.columns
    ]
    ranges_df = aggregate(
        numbered_df, part_keys, low=f"min({FILE_ROW})", high=f"max({FILE_ROW})"
    )
    offsets_df = project(
        ranges_df,
        *part_keys,
        _shift=f"sum(high - low + 1) {over((), part_keys)} - high",
    )
    joined_df = lookup(
        numbered_df, broadcast_if_small(checkpoint(offsets_df)), *part_keys
    )
    return with_columns(joined_df, **{FILE_ROW: f"{FILE_ROW} + _shift"}).drop(
        "_shift", "_file"
    )
