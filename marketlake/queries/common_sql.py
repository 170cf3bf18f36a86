"""DuckDB SQL helpers shared by the `_sql` modules, kept independent of the Spark code they verify."""

from __future__ import annotations

_NULL_MARKERS = (
    "'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',"
    " 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"


def with_ctes(body: str, **tables: str) -> str:
    """Wrap `body` in a self-contained query that defines each entry of `tables` as a CTE."""
    ctes = ",\n".join(f"{name} AS ({statement})" for name, statement in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({body})"


def union(*statements: str) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def cells(table: str) -> str:
    """Build a subquery over a raw table that replaces null markers with NULL."""
    return f"(SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ({_NULL_MARKERS}) THEN COLUMNS(*) END AS '\\0' FROM {table})"


def strip(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def number(cell: str) -> str:
    value = f"try_cast({strip(cell)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip(cell)}, '{_NUMBER}') AND isfinite({value}) THEN {value} END"


def whole(cell: str) -> str:
    return (
        f"CASE WHEN ({number(cell)}) % 1 = 0 THEN try_cast({strip(cell)} AS BIGINT) END"
    )


def timestamp(cell: str) -> str:
    is_valid_format = (
        f"regexp_full_match({strip(cell)}, '{_TIMESTAMP}') AND {strip(cell)} >= '0001'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_cast({strip(cell)} AS TIMESTAMP) END"


def zero_pad(cell: str) -> str:
    return f"CASE WHEN length({cell}) < 5 THEN lpad({cell}, 5, '0') ELSE {cell} END"


def normalize_for_comparison(*columns: str) -> str:
    """Normalize columns for full-row deduplication so that numeric strings compare by value."""
    return ", ".join(
        f"coalesce((({number(cell)}) + 0)::VARCHAR, {cell})" for cell in columns
    )


def money_sum(amount: str) -> str:
    """Build an exact decimal sum that returns 0 for empty input."""
    return f"coalesce(sum(({amount})::DECIMAL(28, 6)), 0)::VARCHAR::DOUBLE"


def round_half_up(value: str) -> str:
    return f"round(({value})::DECIMAL(28, 8), 2)::VARCHAR::DOUBLE"


def round_half_even(value: str) -> str:
    return f"round_even((({value})::DECIMAL(28, 8) * 100)::DOUBLE, 0) / 100"
