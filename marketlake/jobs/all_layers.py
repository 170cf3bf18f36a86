"""End-to-end pipeline from CSV sources to Gold marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.functions.sql import is_in
from marketlake.jobs.bronze import run_bronze
from marketlake.jobs.gold import load_marts, run_gold
from marketlake.jobs.silver import run_silver
from marketlake.jobs.stages import Outcome, run_concurrently, run_pending_stages
from marketlake.operators.frames import from_rows
from marketlake.plans.marts import MARTS, Mart
from marketlake.sources import files
from marketlake.sources.bronze import Batch
from marketlake.sources.lake import Lake, folder
from marketlake.sources.logs import STAGE_TOTALS
from marketlake.sources.tables import read_table

STAGES = ("bronze", "silver", "gold")


def run_all_layers(
    spark: SparkSession,
    lake: Lake,
    batch: Batch | None = None,
    tables: Mapping[str, TableSpec] = TABLES,
    marts: Mapping[str, Mart] = MARTS,
    *,
    source_files: Mapping[str, str] | None = None,
    foreign_keys: bool = False,
    last_stage: str = "gold",
) -> dict[str, list[Outcome]]:
    """Run Bronze, Silver and Gold in order, each reading the previous stage's persisted output.

    A failed stage raises `StageFailed` and blocks downstream stages. Completed stages are recorded per batch, so
    rerunning the same batch resumes at the first incomplete stage. Returns the outcomes of the stages executed
    by this call.
    """
    batch = batch or Batch.start()
    jobs = {
        "bronze": lambda: run_bronze(spark, lake, batch, tables, source_files),
        "silver": lambda: run_silver(spark, lake, tables, foreign_keys=foreign_keys),
        "gold": lambda: run_gold(spark, lake, marts),
    }
    selected_jobs = {
        stage: jobs[stage] for stage in STAGES[: STAGES.index(last_stage) + 1]
    }
    outcomes = run_pending_stages(
        spark, batch.folder(folder(lake.logs, "finished_stages")), selected_jobs
    )
    if last_stage == "gold":
        load_marts(spark, lake, marts)
    return outcomes


def run_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the logged totals, one row per stage execution. Each Bronze load starts a new run number."""
    totals_df = STAGE_TOTALS.read(spark, lake).filter(is_in("stage", STAGES))
    return totals_df.selectExpr(
        "count_if(stage = 'bronze') OVER (ORDER BY finished_at) AS run_number", "*"
    )


def zone_counts(
    spark: SparkSession,
    lake: Lake,
    tables: Mapping[str, TableSpec] = TABLES,
    marts: Mapping[str, Mart] = MARTS,
) -> DataFrame:
    """Count rows per zone and table, returning 0 for tables without data. Only file footers are read."""
    zone_tables = {
        "bronze": tables,
        "silver": tables,
        "rejected": tables,
        "gold": marts,
    }
    paths = {
        (zone, name): folder(getattr(lake, zone), name)
        for zone in zone_tables
        for name in zone_tables[zone]
    }

    def count_rows(path: str) -> int:
        # A count works with any schema, so pass a placeholder to skip schema inference.
        return (
            read_table(spark, path, "unused INT").count()
            if files.has_data_files(spark, path)
            else 0
        )

    counts = run_concurrently(spark, count_rows, paths.values())
    rows = [(*table_key, counts[path]) for table_key, path in paths.items()]
    return from_rows(
        spark, rows, "zone_name STRING, table_name STRING, row_count BIGINT"
    )
