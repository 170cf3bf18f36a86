"""Helpers for rendering identifiers, literals and predicates as Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

Value = str | bytes | int | float | bool | date | datetime | None


def quoted(name: str) -> str:
    """Quote a column or table identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, int):
        return str(value)
    # Escape opening braces too, so Spark does not apply variable substitution to `${name}`.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate in which None matches NULL. Returns `false` if `values` is empty."""
    value_list = list(values)
    literals = ", ".join(literal(value) for value in value_list if value is not None)
    predicate = f"{expression} IN ({literals})" if literals else "false"
    return f"({expression} IS NULL OR {predicate})" if None in value_list else predicate
