"""Table specifications: column types, deduplication keys and data quality rules."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from marketlake.functions import cells
from marketlake.functions.sql import quoted
from marketlake.operators.rules import Rule
from marketlake.sources.bronze import FILE_ROW


@dataclass(frozen=True)
class CellType:
    """The logical type of a column, which defines how its raw text is parsed and compared.

    `read` parses a raw cell. `identity` takes the raw cell and its parsed value and returns the key expressions
    for full-row deduplication. If it is not set, values are compared by raw text.
    """

    name: str
    sql_type: str
    read: Callable[[str], str]
    identity: Callable[[str, str], list[str]] | None = None

    @property
    def is_parsed(self) -> bool:
        return self.sql_type != "STRING"

    def value(self, cell: str) -> str:
        """Like `read`, but map missing-value markers to null. Markers never parse, so only strings need the check."""
        return self.read(cell if self.is_parsed else cells.null_if_missing(cell))


def _value_or_text(cell: str, value: str) -> list[str]:
    return [value, f"CASE WHEN {value} IS NULL THEN {cell} END"]


ID = CellType("id", "STRING", lambda cell: cell)
TEXT = CellType("text", "STRING", cells.strip)
LOWER_TEXT = CellType("lower_text", "STRING", cells.lower_text)
UPPER_TEXT = CellType("upper_text", "STRING", cells.upper_text)
ZIP_PREFIX = CellType(
    "zip_prefix", "STRING", cells.zip_prefix, lambda cell, _: [cells.one_spelling(cell)]
)
NUMBER = CellType("number", "DOUBLE", cells.number, _value_or_text)
WHOLE_NUMBER = CellType(
    "whole_number",
    "BIGINT",
    cells.whole_number,
    lambda cell, value: _value_or_text(cells.one_spelling(cell), value),
)
TIMESTAMP = CellType("timestamp", "TIMESTAMP_NTZ", cells.timestamp)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that each value of `column` exists in the same-named column of the Silver table `parent`."""

    id: str
    column: str
    parent: str

    @property
    def reason(self) -> str:
        return f"{self.column} must exist in {self.parent}"


@dataclass(frozen=True)
class TableSpec:
    """The schema and cleaning configuration of a table.

    If `first_per` is set, the earliest record for each cleaned key is kept. Otherwise only full-row duplicates
    are removed, so `primary_key` may not be unique, and `keeps_order` controls whether the source row position
    is retained for downstream use. `source` names another table whose raw data this spec uses as input.
    """

    name: str
    columns: Mapping[str, CellType]
    rules: tuple[Rule, ...] = ()
    first_per: tuple[str, ...] = ()
    keeps_order: bool = False
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    source: str | None = None

    @property
    def source_name(self) -> str:
        """The source table name in the raw and Bronze zones."""
        return self.source or self.name

    @property
    def ordered(self) -> bool:
        """Whether the table includes `file_row`, the row's position in the source file."""
        return self.keeps_order or bool(self.first_per)

    @property
    def id_columns(self) -> list[str]:
        return [name for name, cell_type in self.columns.items() if cell_type is ID]

    @property
    def telling_columns(self) -> list[str]:
        """Columns that together distinguish most rows, making them suitable for salting hot keys."""
        return list(self.first_per) or [
            name
            for name, cell_type in self.columns.items()
            if cell_type is ID or cell_type.identity
        ]

    @property
    def required_columns(self) -> list[str]:
        """Columns referenced by the deduplication key or a rule. All other input columns are optional."""
        referenced = {
            *self.first_per,
            *(
                token
                for rule in self.rules
                for token in re.findall(r"\w+", rule.passes)
            ),
        }
        return [name for name in self.columns if name in referenced]

    @property
    def raw_schema(self) -> str:
        return self._schema(dict.fromkeys(self.columns, "STRING"))

    @property
    def silver_schema(self) -> str:
        return self._schema(
            {name: cell_type.sql_type for name, cell_type in self.columns.items()}
        )

    def _schema(self, types: Mapping[str, str]) -> str:
        order_field = {FILE_ROW: "BIGINT"} if self.ordered else {}
        return ", ".join(
            f"{quoted(name)} {sql_type}"
            for name, sql_type in {**order_field, **types}.items()
        )
