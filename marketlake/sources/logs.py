"""CSV run logs: ingestion log, quality report, Gold log and per-stage totals."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import is_in
from marketlake.operators.frames import from_rows
from marketlake.sources import files
from marketlake.sources.csv_files import write_csv
from marketlake.sources.lake import Lake, folder


@dataclass(frozen=True)
class Log:
    name: str
    schema: str

    def path(self, lake: Lake) -> str:
        return folder(lake.logs, self.name)

    def lines(self, spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
        """Build a DataFrame of log entries, one per table or rule, coalesced to write as a single file."""
        return from_rows(spark, rows, self.schema).coalesce(1)

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        return self._read(spark, self.path(lake))

    def replace(
        self,
        spark: SparkSession,
        lake: Lake,
        rows: Iterable[Sequence[object]],
        tables: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole log, or only the entries for `tables`. The log has one entry per rule or mart."""
        if tables is not None and files.has_data_files(spark, self.path(lake)):
            rows = [
                *self.read(spark, lake)
                .filter(f"NOT {is_in('table_name', tables)}")
                .collect(),
                *rows,
            ]
        write_csv(self.lines(spark, rows), self.path(lake), "overwrite")

    def add(self, spark: SparkSession, lake: Lake, row: Sequence[object]) -> None:
        """Write one entry to a unique subfolder to avoid write conflicts between concurrent jobs."""
        write_csv(self.lines(spark, [row]), f"{self.path(lake)}/{uuid.uuid4().hex}")

    def append(
        self,
        entries_df: DataFrame,
        lake: Lake,
        batch_id: str,
        key_columns: Sequence[str],
    ) -> None:
        """Append a batch's entries, deduplicating on `key_columns` against earlier attempts of the same batch."""
        spark = entries_df.sparkSession
        path = folder(self.path(lake), batch_id)
        if files.has_data_files(spark, path):
            entries_df = entries_df.join(
                self._read(spark, path), list(key_columns), "left_anti"
            ).select(*entries_df.columns)
        write_csv(entries_df, path, "append")

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.csv(
            path,
            self.schema,
            header=True,
            escape='"',
            multiLine=True,
            recursiveFileLookup=True,
        )


INGESTION_LOG = Log(
    "ingestion_log",
    "table_name STRING, source_file STRING, rows_ingested BIGINT, status STRING, error_message STRING,"
    " batch_id STRING, ingestion_timestamp TIMESTAMP_NTZ",
)
QUALITY_REPORT = Log(
    "quality_report",
    "table_name STRING, rule_id STRING, rule_description STRING, total_records BIGINT, passed_records BIGINT,"
    " failed_records BIGINT, pass_rate_pct DOUBLE, status STRING, execution_timestamp TIMESTAMP_NTZ",
)
GOLD_LOG = Log(
    "gold_log",
    "table_name STRING, rows_written BIGINT, status STRING, error_message STRING, execution_timestamp TIMESTAMP_NTZ",
)
STAGE_TOTALS = Log(
    "stage_totals",
    "stage STRING, tables_succeeded BIGINT, tables_skipped BIGINT, tables_failed BIGINT, total_rows BIGINT,"
    " total_rejected BIGINT, status STRING, finished_at TIMESTAMP_NTZ",
)


def log_ingestion(entries_df: DataFrame, lake: Lake, batch_id: str) -> None:
    """Append to the ingestion log. A retried batch adds only new outcomes, such as a failed file that now loads."""
    INGESTION_LOG.append(
        entries_df, lake, batch_id, ["table_name", "source_file", "status"]
    )
