"""Report filters. There are no relationships between marts, so a slicer filters only its own mart."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.sql import Value, literal, is_in, quoted
from marketlake.plans.marts import MARTS


@dataclass(frozen=True)
class Slicer:
    """A filter predicate on a single mart column."""

    mart: str
    column: str
    predicate: str

    def __post_init__(self) -> None:
        if self.mart not in MARTS:
            raise ValueError(f"there is no mart {self.mart} to slice")

    @classmethod
    def among(cls, mart: str, column: str, *values: Value) -> Slicer:
        return cls(mart, column, is_in(quoted(column), values))

    @classmethod
    def other_than(cls, mart: str, column: str, *values: Value) -> Slicer:
        return cls(mart, column, f"({is_in(quoted(column), values)}) IS NOT TRUE")

    @classmethod
    def between(cls, mart: str, column: str, low: Value, high: Value) -> Slicer:
        return cls(
            mart, column, f"{quoted(column)} BETWEEN {literal(low)} AND {literal(high)}"
        )


def build_slicer_predicate(slicers: Iterable[Slicer]) -> str:
    """Combine the slicer predicates with AND, or return `true` if there are none."""
    return " AND ".join(f"({slicer.predicate})" for slicer in slicers) or "true"


def apply_slicers(df: DataFrame, mart: str, slicers: Iterable[Slicer]) -> DataFrame:
    """Filter `df` by the slicers that target `mart`."""
    return df.filter(
        build_slicer_predicate(slicer for slicer in slicers if slicer.mart == mart)
    )
