"""Reload late-arriving data for one source, rebuilding only its downstream tables and marts."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.functions.sql import literal
from marketlake.jobs.bronze import run_bronze
from marketlake.jobs.gold import load_marts, run_gold
from marketlake.jobs.silver import run_silver
from marketlake.jobs.stages import Outcome, run_pending_stages
from marketlake.operators.frames import aggregate, union_all
from marketlake.plans.marts import MARTS, Mart
from marketlake.sources.bronze import Batch
from marketlake.sources.lake import Lake, folder


def reload_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    batch: Batch,
    tables: Mapping[str, TableSpec] = TABLES,
    marts: Mapping[str, Mart] = MARTS,
    *,
    delivery: DataFrame | None = None,
    source_files: Mapping[str, str] | None = None,
    foreign_keys: bool = False,
) -> dict[str, list[Outcome]]:
    """Append one source to Bronze, then rebuild only the Silver tables and marts that depend on it.

    The source is the table's CSV file, or `delivery`, a DataFrame of raw strings. A batch with the table's latest
    ingestion date is added to that day's batches and ordered after them; a batch with a later date supersedes them.
    Other tables and their log entries are unchanged.

    Rerunning the same batch resumes at the first incomplete stage, and is a no-op once all are complete. Returns
    the outcomes of the stages executed by this call.
    """
    source_name = tables[table].source_name
    affected_tables = {
        name: spec for name, spec in tables.items() if spec.source_name == source_name
    }
    affected_marts = {
        name: mart
        for name, mart in marts.items()
        if any(map(mart.depends_on, affected_tables))
    }
    source = None if delivery is None else lambda _: delivery
    stages = {
        "bronze": lambda: run_bronze(
            spark, lake, batch, affected_tables, source_files, source=source
        ),
        "silver": lambda: run_silver(
            spark, lake, affected_tables, foreign_keys=foreign_keys, partial=True
        ),
    }
    if affected_marts:
        stages["gold"] = lambda: run_gold(spark, lake, affected_marts, partial=True)
    return run_pending_stages(
        spark,
        batch.folder(folder(folder(lake.logs, "finished_reloads"), source_name)),
        stages,
    )


def review_score_totals(
    spark: SparkSession, lake: Lake, rebuilt_marts: Collection[str]
) -> DataFrame:
    """Compute control totals after a reviews reload: each mart's row count and review score sum, if it has scores."""

    def compute_totals(name: str, mart_df: DataFrame) -> DataFrame:
        score_exprs = {
            "avg_review_score": "avg_review_score",
            "review_score": "review_score * review_count",
        }
        sum_exprs = (
            f"coalesce(sum({expr}), 0)"
            for column, expr in score_exprs.items()
            if column in mart_df.columns
        )
        return aggregate(
            mart_df,
            table_name=literal(name),
            rebuilt=literal(name in rebuilt_marts),
            rows_stored="count(*)",
            score_total=f"double({next(sum_exprs, 'NULL')})",
        )

    return union_all(
        compute_totals(name, mart_df)
        for name, mart_df in load_marts(spark, lake).items()
    )
