"""Referential integrity checks: each foreign key must exist in its parent table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.cleaning.specs import TableSpec
from marketlake.functions.sql import literal, is_in
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import detect_skew, lookup
from marketlake.operators.rules import Rule, build_dq_expressions


def check_foreign_keys(
    spec: TableSpec,
    checked_df: DataFrame,
    read_silver: Callable[[str], DataFrame],
    raw_df: DataFrame,
) -> DataFrame:
    """Flag the first foreign key violation, if any, on each row that passed the table's own rules.

    Parent keys are deduplicated to prevent join fan-out. Skew is detected on `raw_df`, the raw input
    that `checked_df` was derived from.
    """
    joined_df, rules = checked_df, []
    for i, fk in enumerate(spec.foreign_keys):
        match_col = f"_has_parent_{i}"
        parent_df = with_columns(
            read_silver(fk.parent).select(fk.column).distinct(),
            **{match_col: f"{fk.column} IS NOT NULL"},
        )
        joined_df = lookup(
            joined_df,
            parent_df,
            fk.column,
            skew=detect_skew(raw_df, fk.column, spec.telling_columns),
        )
        rules.append(Rule(fk.id, fk.reason, match_col))
    dq_exprs = {
        name: f"coalesce({name}, {fk_expr})"
        for name, fk_expr in build_dq_expressions(rules).items()
    }
    return with_columns(joined_df, **dq_exprs).select(*checked_df.columns)


def count_orphan_keys(spec: TableSpec, rejected_df: DataFrame) -> DataFrame:
    """Count a table's quarantined rows by foreign key rule and missing parent key."""
    cases = " ".join(
        f"WHEN {literal(fk.id)} THEN {fk.column}" for fk in spec.foreign_keys
    )
    orphans_df = rejected_df.filter(
        is_in("dq_rule_id", (fk.id for fk in spec.foreign_keys))
    )
    keys_df = project(
        orphans_df,
        "dq_rule_id",
        table_name=literal(spec.name),
        missing_key=f"CASE dq_rule_id {cases} END",
    )
    return aggregate(
        keys_df, ["table_name", "dq_rule_id", "missing_key"], rejected_rows="count(*)"
    )
