"""Shared orchestration for the layer jobs: attempt every table, record each outcome, and raise failures at the end."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from marketlake.sources import files
from marketlake.sources.bronze import utc_now
from marketlake.sources.lake import Lake
from marketlake.sources.logs import STAGE_TOTALS

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

# Spark config key for the maximum number of tables a job processes concurrently.
CONCURRENT_TABLES = "spark.marketlake.concurrentTables"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Result of processing one table. `rows` and `rejected_rows` are counts read back from storage."""

    name: str
    status: str
    rows: int = 0
    error: str | None = None
    rejected_rows: int = 0


class StageFailed(RuntimeError):
    """Raised when at least one table fails. `outcomes` holds every table's result, including successful ones."""

    def __init__(self, stage: str, outcomes: Sequence[Outcome]) -> None:
        causes = "; ".join(
            f"{outcome.name}: {outcome.error}"
            for outcome in outcomes
            if outcome.status == FAILED
        )
        super().__init__(f"{stage} failed for {causes}")
        self.stage = stage
        self.outcomes = list(outcomes)


Result = TypeVar("Result")
AnyOutcome = TypeVar("AnyOutcome", bound=Outcome)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Submit Spark jobs for independent tables concurrently, so small jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_TABLES, "9"))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def run_with_error_isolation(
    spark: SparkSession,
    func: Callable[[str], AnyOutcome],
    names: Iterable[str],
    outcome_cls: type[AnyOutcome],
) -> list[AnyOutcome]:
    """Run `func` for each name. An exception becomes a FAILED `outcome_cls` result and does not stop the others."""

    def try_run(name: str) -> AnyOutcome:
        try:
            outcome = func(name)
        except Exception as error:
            logger.error(
                "%s failed: %s",
                name,
                format_error(error),
                exc_info=logger.isEnabledFor(logging.DEBUG),
            )
            return outcome_cls(name, FAILED, error=format_error(error))
        logger.info("%s: %s, %d rows", name, outcome.status, outcome.rows)
        return outcome

    return list(run_concurrently(spark, try_run, names).values())


def finalize_stage(
    spark: SparkSession, lake: Lake, stage: str, outcomes: list[AnyOutcome]
) -> list[AnyOutcome]:
    """Log and store the stage totals, then return the outcomes. Raise `StageFailed` if any outcome is FAILED."""
    statuses = Counter(outcome.status for outcome in outcomes)
    table_counts = {status: statuses[status] for status in (SUCCESS, SKIPPED, FAILED)}
    rows = sum(outcome.rows for outcome in outcomes)
    rejected = sum(outcome.rejected_rows for outcome in outcomes)
    summary = ", ".join(f"{count} {status}" for status, count in table_counts.items())
    logger.info(
        "%s: %s; %d rows in all%s",
        stage,
        summary,
        rows,
        f", and {rejected} rejected" if rejected else "",
    )
    stage_status = FAILED if table_counts[FAILED] else SUCCESS
    STAGE_TOTALS.add(
        spark,
        lake,
        (stage, *table_counts.values(), rows, rejected, stage_status, utc_now()),
    )
    if stage_status == FAILED:
        raise StageFailed(stage, outcomes)
    return outcomes


def run_pending_stages(
    spark: SparkSession,
    marker_dir: str,
    stages: Mapping[str, Callable[[], list[Outcome]]],
) -> dict[str, list[Outcome]]:
    """Run the stages that have no completion marker in `marker_dir` in order, writing a marker as each finishes."""
    outcomes = {}
    for stage, job in stages.items():
        if not files.exists(spark, marker_path := f"{marker_dir}/{stage}"):
            outcomes[stage] = job()
            files.write_metadata(spark, marker_path, "")
    return outcomes


def format_error(error: Exception) -> str:
    """Format an exception as a single line, without the JVM stack trace."""
    message = " ".join(str(error).partition("\n\tat ")[0].split())
    return message or type(error).__name__
