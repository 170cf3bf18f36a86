"""Bronze to Silver: clean each table, quarantine rows that fail validation, and write the data quality report."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.cleaner import clean_table
from marketlake.cleaning.foreign_keys import check_foreign_keys
from marketlake.cleaning.quality import RuleResult, count_rule_results, rule_results
from marketlake.cleaning.specs import ForeignKey, TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.functions.sql import literal, quoted
from marketlake.jobs.stages import (
    FAILED,
    SUCCESS,
    Outcome,
    run_with_error_isolation,
    finalize_stage,
)
from marketlake.operators.frames import with_columns, project, union_all
from marketlake.operators.reuse import cached
from marketlake.operators.rules import filter_failed, filter_passed
from marketlake.sources.bronze import renumber_by_arrival, read_latest, utc_now
from marketlake.sources.lake import Lake, folder
from marketlake.sources.logs import QUALITY_REPORT
from marketlake.sources.tables import read_table, write_tables

REJECTION_SCHEMA = (
    "dq_rule_id STRING, dq_failure_reason STRING, rejection_timestamp TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class SilverOutcome(Outcome):
    """Silver result for one table. Deduplication can make `rows` + `rejected_rows` less than `bronze_rows`."""

    bronze_rows: int = 0
    rule_results: Sequence[RuleResult] = ()


def run_silver(
    spark: SparkSession,
    lake: Lake,
    tables: Mapping[str, TableSpec] = TABLES,
    *,
    foreign_keys: bool = False,
    source: Callable[[TableSpec], DataFrame] | None = None,
    partial: bool = False,
) -> list[SilverOutcome]:
    """Overwrite the Silver and Rejected tables and the data quality report.

    Input comes from each table's latest Bronze partition, or from `source` if given. With `foreign_keys`, parent
    tables are written before their children and orphan rows are also quarantined. A low pass rate is reported but does
    not fail the run. If a table cannot be read or written, `StageFailed` is raised after all others have been
    attempted. A `partial` run preserves the report's rows for other tables.
    """
    started_at = utc_now()
    outcomes: dict[str, SilverOutcome] = {}

    def get_enforced_fks(name: str) -> Sequence[ForeignKey]:
        return tables[name].foreign_keys if foreign_keys else ()

    def read_parent(name: str) -> DataFrame:
        if name in outcomes and outcomes[name].status == FAILED:
            raise LookupError(f"its parent table {name} failed")
        return read_table(spark, folder(lake.silver, name))

    def process_table(name: str) -> SilverOutcome:
        spec = tables[name]
        df = (
            source(spec)
            if source
            else read_latest(spark, folder(lake.bronze, spec.source_name))
        )
        checked_df = clean_table(
            spec,
            renumber_by_arrival(df) if spec.ordered and not source else df,
            to_store=True,
        )
        if get_enforced_fks(name):
            checked_df = check_foreign_keys(spec, checked_df, read_parent, df)
        write_silver_and_rejected(checked_df, lake, name, started_at)
        rule_counts = count_rule_results(read_checked(spark, lake, spec))
        return SilverOutcome(
            name,
            SUCCESS,
            rule_counts[None],
            bronze_rows=df.count(),
            rejected_rows=rule_counts.total() - rule_counts[None],
            rule_results=rule_results(
                name, [*spec.rules, *get_enforced_fks(name)], rule_counts
            ),
        )

    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in get_enforced_fks(name)} & set(tables)
            for name in tables
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        outcomes.update(
            zip(
                ready,
                run_with_error_isolation(spark, process_table, ready, SilverOutcome),
            )
        )
        sorter.done(*ready)

    results = (result for name in tables for result in outcomes[name].rule_results)
    write_quality_report(spark, lake, results, started_at, tables if partial else None)
    return finalize_stage(spark, lake, "silver", [outcomes[name] for name in tables])


def build_quarantine_rows(checked_df: DataFrame, rejected_at: datetime) -> DataFrame:
    """Return the failed rows with a `rejection_timestamp`, matching the Rejected table schema."""
    return with_columns(
        filter_failed(checked_df), rejection_timestamp=literal(rejected_at)
    )


def write_silver_and_rejected(
    checked_df: DataFrame,
    lake: Lake,
    name: str,
    rejected_at: datetime,
    partition: str = "",
) -> None:
    """Overwrite a table or partition in Silver and Rejected together, even if one output is empty."""
    with cached(checked_df):
        dfs = {
            lake.silver: filter_passed(checked_df),
            lake.rejected: build_quarantine_rows(checked_df, rejected_at),
        }
        write_tables(
            {f"{folder(zone, name)}/{partition}": df for zone, df in dfs.items()}
        )


def write_quality_report(
    spark: SparkSession,
    lake: Lake,
    results: Iterable[RuleResult],
    run_at: datetime,
    tables: Collection[str] | None = None,
) -> None:
    QUALITY_REPORT.replace(
        spark, lake, [(*result, run_at) for result in results], tables
    )


def read_silver(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    return read_table(spark, folder(lake.silver, spec.name), spec.silver_schema)


def read_rejected(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    return read_table(
        spark,
        folder(lake.rejected, spec.name),
        f"{spec.silver_schema}, {REJECTION_SCHEMA}",
    )


def read_quarantine(
    spark: SparkSession, lake: Lake, tables: Mapping[str, TableSpec] = TABLES
) -> DataFrame:
    """Union the Rejected tables for triage, with each row's cleaned, non-null values as JSON in `record`."""
    return union_all(
        project(
            read_rejected(spark, lake, spec),
            table_name=literal(name),
            dq_rule_id="dq_rule_id",
            dq_failure_reason="dq_failure_reason",
            record=f"to_json(struct({', '.join(map(quoted, spec.columns))}))",
        )
        for name, spec in tables.items()
    )


def read_checked(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """Union a table's stored Silver and Rejected rows, matching the output schema of `clean_table`."""
    return union_all(
        [
            read_silver(spark, lake, spec),
            read_rejected(spark, lake, spec).drop("rejection_timestamp"),
        ]
    )
