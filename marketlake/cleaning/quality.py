"""Data quality metrics: rule results, unparseable values, duplicate keys and dropped duplicates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketlake.cleaning.cleaner import cast_columns
from marketlake.cleaning.specs import ForeignKey, TableSpec
from marketlake.functions.cells import null_if_missing
from marketlake.functions.sql import literal, quoted
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import broadcast_if_small, detect_skew, lookup
from marketlake.operators.reuse import checkpoint
from marketlake.operators.rules import Rule, with_dq_results
from marketlake.sources.bronze import FILE_ROW

# Minimum pass rates, in percent, for the PASS and WARN statuses.
PASS_RATE = 99
WARN_RATE = 95


class RuleResult(NamedTuple):
    table_name: str
    rule_id: str
    rule_description: str
    total_records: int
    passed_records: int
    failed_records: int
    pass_rate_pct: float
    status: str


def count_rule_results(checked_df: DataFrame) -> Counter[str | None]:
    """Count rows by their first failed rule in a single pass. Valid rows are counted under None."""
    return Counter(
        dict(aggregate(checked_df, ["dq_rule_id"], rows="count(*)").collect())
    )


def rule_results(
    table_name: str, rules: Iterable[Rule | ForeignKey], counts: Counter[str | None]
) -> list[RuleResult]:
    """Build one result per rule. Each rule's total includes only the rows that passed all earlier rules."""
    results, evaluated = [], counts.total()
    for rule in rules:
        passed = evaluated - counts[rule.id]
        rate = float(round(Fraction(100 * passed, evaluated), 2)) if evaluated else 0.0
        status = (
            "PASS" if rate >= PASS_RATE else "WARN" if rate >= WARN_RATE else "FAIL"
        )
        results.append(
            RuleResult(
                table_name,
                rule.id,
                rule.reason,
                evaluated,
                passed,
                counts[rule.id],
                rate,
                status,
            )
        )
        evaluated = passed
    return results


def parsed_columns(spec: TableSpec) -> list[str]:
    """Return the non-string columns, whose values become null if parsing fails."""
    return [name for name, cell_type in spec.columns.items() if cell_type.is_parsed]


def profile_cells(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Count missing, parseable and unparseable raw values per numeric and timestamp column in a single scan."""

    def build_profile_expr(name: str) -> str:
        cell_type, cell = spec.columns[name], quoted(name)
        filled_count = f"count({null_if_missing(cell)})"
        parsed_count = f"count({cell_type.read(cell)})"
        return f"""struct(
            {literal(spec.name)} AS table_name, {literal(name)} AS column_name, {literal(cell_type.name)} AS value_type,
            count(*) AS total_cells, count(*) - {filled_count} AS missing_cells,
            {parsed_count} AS parsed_cells, {filled_count} - {parsed_count} AS unreadable_cells)"""

    profiles_df = aggregate(
        df,
        profiles=f"array({', '.join(map(build_profile_expr, parsed_columns(spec)))})",
    )
    return profiles_df.selectExpr("inline(profiles)")


def find_duplicate_key_candidates(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return raw rows whose cleaned primary key may be duplicated, as a prefilter for `find_duplicate_keys`.

    Only key hashes are shuffled. Hash collisions are harmless because they only add extra candidates.
    """
    key_exprs = ", ".join(
        spec.columns[name].value(quoted(name)) for name in spec.primary_key
    )
    hashed_df = with_columns(df, _key_hash=f"xxhash64({key_exprs})")
    duplicates_df = (
        aggregate(hashed_df, ["_key_hash"], rows="count(*)")
        .filter("rows > 1")
        .drop("rows")
    )
    return lookup(
        hashed_df,
        broadcast_if_small(checkpoint(duplicates_df)),
        "_key_hash",
        how="left_semi",
    ).drop("_key_hash")


def find_duplicate_keys(spec: TableSpec, silver_df: DataFrame) -> DataFrame:
    """Find duplicate Silver primary keys (an id plus an optional number), which would cause join fan-out."""
    versions_df = aggregate(silver_df, list(spec.columns), copies="count(*)")
    counts_df = aggregate(
        versions_df, spec.primary_key, row_count="sum(copies)", distinct_rows="count(*)"
    )
    key_text, key_number, *_ = *spec.primary_key, "bigint(NULL)"
    duplicates_df = with_columns(
        counts_df.filter("row_count > 1"),
        table_name=literal(spec.name),
        key_text=key_text,
        key_number=key_number,
    )
    return duplicates_df.select(
        "table_name", "key_text", "key_number", "row_count", "distinct_rows"
    )


def find_dropped_duplicates(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Compare each raw record dropped by deduplication with the record kept for its id.

    Null ids form one group. `differing_columns` lists the columns whose cleaned values differ, and is null if none
    do. `is_valid_but_lost` flags a valid record that was dropped in favor of an invalid first record.

    Duplicates are detected from the id column alone, so only their records are cast. Each is matched to the first
    record with a join instead of a window, so that a hot key can be distributed across tasks.
    """
    [key] = spec.first_per
    keyed_df = with_columns(df, record_id=spec.columns[key].value(quoted(key)))
    counts_df = aggregate(
        keyed_df, ["record_id"], kept_file_row=f"min({FILE_ROW})", records="count(*)"
    )
    duplicates_df = broadcast_if_small(
        checkpoint(counts_df.filter("records > 1").drop("records"))
    )
    skew = detect_skew(keyed_df, "record_id", [FILE_ROW])
    metadata_cols = [FILE_ROW, "record_id", "kept_file_row"]
    checked_df = with_dq_results(
        cast_columns(
            spec,
            lookup(keyed_df, duplicates_df, "record_id", skew=skew, how="inner"),
            metadata_cols,
        ),
        spec.rules,
    )
    versions_df = checkpoint(
        project(
            checked_df,
            *metadata_cols,
            "dq_rule_id",
            own=f"struct({', '.join(map(quoted, spec.columns))})",
        )
    )

    first_df = project(
        versions_df.filter(f"{FILE_ROW} = kept_file_row"),
        "record_id",
        kept="own",
        kept_rule_id="dq_rule_id",
    )
    diff_exprs = ", ".join(
        f"CASE WHEN NOT own.{quoted(name)} <=> kept.{quoted(name)} THEN {literal(name)} END"
        for name in sorted(spec.columns)
    )
    diff_df = with_columns(
        lookup(
            versions_df.filter(f"{FILE_ROW} > kept_file_row"),
            first_df,
            "record_id",
            skew=skew,
        ),
        table_name=literal(spec.name),
        differing_columns=f"nullif(concat_ws(',', {diff_exprs}), '')",
        is_valid_but_lost="dq_rule_id IS NULL AND kept_rule_id IS NOT NULL",
    )
    return diff_df.select(
        "table_name",
        *metadata_cols,
        "differing_columns",
        "dq_rule_id",
        "kept_rule_id",
        "is_valid_but_lost",
    )
