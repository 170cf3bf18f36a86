"""Replay quarantined order items, payments and reviews into Silver once their late-arriving parents are available.

Cost scales with the size of the quarantine. Only the key columns of parent tables are scanned, and released rows are
appended to Silver as new files, so the target's existing rows are never read or rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.foreign_keys import check_foreign_keys
from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.functions.sql import literal, is_in
from marketlake.jobs.silver import read_rejected
from marketlake.jobs.stages import (
    SUCCESS,
    Outcome,
    run_with_error_isolation,
    finalize_stage,
)
from marketlake.operators.frames import aggregate, with_columns, union_all
from marketlake.operators.joins import among
from marketlake.operators.reuse import checkpoint
from marketlake.operators.rules import DQ_RESULT_COLUMNS, filter_failed, filter_passed
from marketlake.sources import files
from marketlake.sources.lake import Lake, folder
from marketlake.sources.tables import (
    recover_interrupted_replace,
    read_table,
    write_table,
)

ORDER_CHILDREN = TABLES.only("order_items", "payments", "reviews")
RELEASED = "released"


@dataclass(frozen=True)
class ReplayOutcome(Outcome):
    """Replay result for one table.

    `rows` counts released orphans and `rejected_rows` counts those still quarantined. `rechecked` holds all
    revalidated rows, with the previously failed rule in `old_rule_id`.
    """

    rechecked: DataFrame | None = None


@dataclass(frozen=True)
class _ReplayTransaction:
    """Moves rows from a Rejected table to its Silver table, using a single commit marker for both.

    Data is staged in the Silver table's directory, so a Silver run that overwrites the table also discards any
    interrupted transaction.
    """

    spark: SparkSession
    silver: str
    rejected: str

    def prepare(self, released: DataFrame, remaining: DataFrame) -> None:
        released.hint("rebalance").write.parquet(self._pending("released"), "overwrite")
        remaining.write.parquet(self._pending("remaining"), "overwrite")
        files.write_metadata(self.spark, self._pending("state"), "ready")

    def finish(self) -> None:
        """Apply the prepared transaction, if any. Idempotent and safe to retry after an interruption at any point."""
        recover_interrupted_replace(self.spark, self.silver)
        if files.read_metadata(self.spark, self._pending("state")):
            files.move_data(self.spark, self._pending("released"), self.silver)
            write_table(
                self.spark.read.parquet(self._pending("remaining")), self.rejected
            )
            files.write_metadata(self.spark, self._pending("state"), "")

    def _pending(self, name: str) -> str:
        return f"{self.silver}/_replay/{name}"


def replay_quarantine(
    spark: SparkSession, lake: Lake, tables: Mapping[str, TableSpec] = ORDER_CHILDREN
) -> list[ReplayOutcome]:
    """Revalidate rows quarantined for foreign key violations against the current Silver parent tables.

    Passing rows move to Silver unchanged. The rest stay quarantined, tagged with the first foreign key they now
    violate. Rows that failed a table's own rules are untouched. A table is only written if a validation result
    changes, and the next run completes an interrupted replay without losing or duplicating rows.
    """

    def replay_table(name: str) -> ReplayOutcome:
        spec = tables[name]
        txn = _ReplayTransaction(
            spark, folder(lake.silver, name), folder(lake.rejected, name)
        )
        txn.finish()
        rejected_df = read_rejected(spark, lake, spec)
        is_orphan = is_in("dq_rule_id", (fk.id for fk in spec.foreign_keys))
        rechecked_df = checkpoint(
            _revalidate_orphans(lake, spec, rejected_df.filter(is_orphan))
        )
        counts = aggregate(
            rechecked_df,
            released="count_if(dq_rule_id IS NULL)",
            staying="count(dq_rule_id)",
            changed="count_if(NOT dq_rule_id <=> old_rule_id)",
        ).first()
        if counts.changed:
            checked_df = rechecked_df.drop("old_rule_id")
            remaining_df = rejected_df.filter(f"NOT {is_orphan}").unionByName(
                filter_failed(checked_df)
            )
            txn.prepare(
                filter_passed(checked_df).drop("rejection_timestamp"), remaining_df
            )
            txn.finish()
        return ReplayOutcome(
            name,
            SUCCESS,
            counts.released,
            rejected_rows=counts.staying,
            rechecked=rechecked_df,
        )

    return finalize_stage(
        spark,
        lake,
        "replay",
        run_with_error_isolation(spark, replay_table, tables, ReplayOutcome),
    )


def _revalidate_orphans(lake: Lake, spec: TableSpec, orphans: DataFrame) -> DataFrame:
    join_keys = {fk.parent: fk.column for fk in spec.foreign_keys}

    def read_referenced_keys(name: str) -> DataFrame:
        schema = orphans.select(join_keys[name]).schema.toDDL()
        return among(
            read_table(orphans.sparkSession, folder(lake.silver, name), schema),
            orphans,
            join_keys[name],
        )

    unchecked_df = with_columns(
        orphans,
        old_rule_id="dq_rule_id",
        **dict.fromkeys(DQ_RESULT_COLUMNS, "string(NULL)"),
    )
    return check_foreign_keys(spec, unchecked_df, read_referenced_keys, orphans)


def outcomes_by_order(outcomes: Iterable[ReplayOutcome]) -> DataFrame:
    """Count revalidated rows by table, order, previous rule and `outcome` (released, or the rule that now fails)."""
    keys = ["table_name", "order_id", "old_rule_id", "outcome"]
    outcome_expr = f"coalesce(dq_rule_id, '{RELEASED}')"
    dfs = (
        with_columns(
            o.rechecked, table_name=literal(o.name), outcome=outcome_expr
        ).select(keys)
        for o in outcomes
    )
    return aggregate(union_all(dfs), keys, row_count="count(*)")
