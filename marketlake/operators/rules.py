"""Ordered data quality rules, evaluated in a single projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.operators.frames import with_columns

DQ_RESULT_COLUMNS = ("dq_rule_id", "dq_failure_reason")


@dataclass(frozen=True)
class Rule:
    """A data quality rule defined by the SQL predicate `passes`. A null result fails, so no row is silently lost."""

    id: str
    reason: str
    passes: str


def not_null(rule_id: str, column: str) -> Rule:
    return Rule(rule_id, f"{column} must not be null", f"{column} IS NOT NULL")


def build_dq_expressions(rules: Sequence[Rule]) -> dict[str, str]:
    """Build SQL expressions for the ID and reason of a row's first failed rule. Both are null if all rules pass."""

    def build_first_failure_expr(labels: list[str]) -> str:
        cases = [
            f"WHEN ({rule.passes}) IS NOT TRUE THEN {literal(label)}"
            for rule, label in zip(rules, labels)
        ]
        return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"

    return {
        "dq_rule_id": build_first_failure_expr([rule.id for rule in rules]),
        "dq_failure_reason": build_first_failure_expr([rule.reason for rule in rules]),
    }


def with_dq_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return with_columns(df, **build_dq_expressions(rules))


def filter_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all rules, for callers that do not need failure reasons."""
    return df.filter(" AND ".join(f"({rule.passes})" for rule in rules) or "true")


def filter_passed(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("dq_rule_id IS NULL").drop(*DQ_RESULT_COLUMNS)


def filter_failed(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("dq_rule_id IS NOT NULL")
