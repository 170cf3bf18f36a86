"""Raw to Bronze: ingest every record as received, with ingestion time and source audit columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.functions.sql import literal, is_in, quoted
from marketlake.jobs.stages import (
    FAILED,
    SKIPPED,
    SUCCESS,
    Outcome,
    run_with_error_isolation,
    finalize_stage,
)
from marketlake.operators.frames import aggregate, with_columns, project, union_all
from marketlake.operators.reuse import cached, checkpoint
from marketlake.sources.bronze import (
    AUDIT_COLUMNS,
    FILE_ROW,
    Batch,
    append_batch,
    list_ingestion_dates,
    read_dates,
    with_file_row,
    nullify_missing_markers,
)
from marketlake.sources.csv_files import PART_ROW, SOURCE_PART, CsvSource, read_csv
from marketlake.sources.deliveries import extract_records, parse_files
from marketlake.sources.lake import Lake, folder
from marketlake.sources.logs import INGESTION_LOG, log_ingestion

NO_RECORDS = "no record follows the header"


@dataclass(frozen=True)
class BronzeOutcome(Outcome):
    """Result of ingesting one table. `filled_cells` is a control total of the non-null source values read back."""

    filled_cells: int = 0


def source_file(table: str, source_files: Mapping[str, str] | None = None) -> str:
    """Return the name of a table's source file or directory in the raw zone."""
    return (source_files or {}).get(table, f"{table}.csv")


def run_bronze(
    spark: SparkSession,
    lake: Lake,
    batch: Batch | None = None,
    tables: Mapping[str, TableSpec] = TABLES,
    source_files: Mapping[str, str] | None = None,
    *,
    source: Callable[[TableSpec], DataFrame] | None = None,
) -> list[BronzeOutcome]:
    """Append every table's CSV source to Bronze as one batch and record the results in the ingestion log.

    Each table is read from `<table>.csv` in the raw zone, unless `source_files` overrides the name or `source`
    supplies a DataFrame of raw strings. Empty sources are SKIPPED. Tables that are missing or cannot be read or
    written are FAILED, and `StageFailed` is raised after all tables have been attempted.
    """
    batch = batch or Batch.start()
    specs_by_source = {spec.source_name: spec for spec in tables.values()}
    ordered_sources = {spec.source_name for spec in tables.values() if spec.ordered}

    def ingest_table(name: str) -> BronzeOutcome:
        file_name = source_file(name, source_files)
        if source:
            csv_source = CsvSource(
                source_df := source(specs_by_source[name]), source_df.count()
            )
        else:
            csv_source = read_csv(
                spark, f"{lake.raw}/{file_name}", list(specs_by_source[name].columns)
            )
        if not csv_source.records:
            return BronzeOutcome(name, SKIPPED, error=NO_RECORDS)
        raw_df = (
            with_file_row(csv_source.rows)
            if name in ordered_sources
            else csv_source.rows.drop(SOURCE_PART, PART_ROW)
        )
        return _collect_bronze_outcome(
            name,
            append_batch(
                nullify_missing_markers(raw_df),
                folder(lake.bronze, name),
                batch,
                file_name,
            ),
        )

    outcomes = run_with_error_isolation(
        spark, ingest_table, specs_by_source, BronzeOutcome
    )
    log_entries = [
        (
            outcome.name,
            source_file(outcome.name, source_files),
            outcome.rows,
            outcome.status,
            outcome.error,
            batch.id,
            batch.loaded_at,
        )
        for outcome in outcomes
    ]
    log_ingestion(INGESTION_LOG.lines(spark, log_entries), lake, batch.id)
    return finalize_stage(spark, lake, "bronze", outcomes)


def _collect_bronze_outcome(name: str, bronze_df: DataFrame) -> BronzeOutcome:
    source_cols = [
        column
        for column in bronze_df.columns
        if column not in (FILE_ROW, SOURCE_PART, *AUDIT_COLUMNS)
    ]
    counts = aggregate(
        bronze_df,
        rows="count(*)",
        cells=" + ".join(f"count({quoted(column)})" for column in source_cols),
    ).first()
    return BronzeOutcome(name, SUCCESS, counts.rows, filled_cells=counts.cells)


def audit_bronze(
    spark: SparkSession, lake: Lake, tables: Collection[str] = TABLES
) -> DataFrame:
    """Return each table's Bronze batch and row counts alongside its ingestion log totals, for reconciliation."""
    log_df = INGESTION_LOG.read(spark, lake).filter(is_in("table_name", tables))
    audit_dfs = [
        project(log_df, "table_name", "rows_ingested", batch_id="string(NULL)")
    ]
    for name in tables:
        if dates := list_ingestion_dates(spark, path := folder(lake.bronze, name)):
            bronze_df = read_dates(spark, path, dates, f"{FILE_ROW} BIGINT")
            audit_dfs.append(project(bronze_df, "batch_id", table_name=literal(name)))
    return aggregate(
        union_all(audit_dfs),
        ["table_name"],
        batches="count(DISTINCT batch_id)",
        bronze_rows="count(batch_id)",
        log_rows="count(rows_ingested)",
        logged_rows="coalesce(sum(rows_ingested), 0)",
    )


def ingest_deliveries(
    deliveries_df: DataFrame, lake: Lake, spec: TableSpec, batch: Batch | None = None
) -> DataFrame:
    """Append records from valid delivered files to the Bronze table `<table>_deliveries`, and log every file.

    Returns one status row per file. A malformed file is rejected in full without blocking the others. Records go
    to a separate table because each partition of the main table must be a full extract.
    """
    batch = batch or Batch.start()
    table = f"{spec.name}_deliveries"
    with cached(parse_files(deliveries_df)) as parsed_df:
        records_df = extract_records(
            parsed_df, list(spec.columns), ["file_id", "file_name"]
        )
        append_batch(
            records_df.withColumnRenamed("file_name", "source_file_name"),
            folder(lake.bronze, table),
            batch,
        )
        statuses_df = checkpoint(
            build_file_statuses(
                with_columns(parsed_df, records="size(body)"), "file_id", "file_name"
            )
        )
    log_file_statuses(statuses_df, lake, table, batch)
    return statuses_df


def build_file_statuses(
    validated_df: DataFrame, *passthrough_cols: str, **derived_cols: str
) -> DataFrame:
    """Derive each file's `status`, `rows_ingested` and `error_message` from its `defect` and `records` columns."""
    return project(
        validated_df,
        *passthrough_cols,
        **derived_cols,
        status=f"if(defect IS NULL, if(records > 0, '{SUCCESS}', '{SKIPPED}'), '{FAILED}')",
        rows_ingested="bigint(if(defect IS NULL, records, 0))",
        error_message=f"coalesce(defect, CASE WHEN records = 0 THEN '{NO_RECORDS}' END)",
    )


def log_file_statuses(
    statuses_df: DataFrame, lake: Lake, table: str, batch: Batch
) -> None:
    """Write one ingestion log entry per `file_name` with its status."""
    log_df = project(
        statuses_df,
        table_name=literal(table),
        source_file="file_name",
        rows_ingested="rows_ingested",
        status="status",
        error_message="error_message",
        batch_id=literal(batch.id),
        ingestion_timestamp=literal(batch.loaded_at),
    )
    log_ingestion(log_df, lake, batch.id)
