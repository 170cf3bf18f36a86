"""Binning of numeric values into labelled buckets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from marketlake.functions.sql import literal


@dataclass(frozen=True)
class Buckets:
    """Contiguous buckets. `above` is the exclusive lower bound; `up_to` maps labels to inclusive upper bounds."""

    above: int
    up_to: Mapping[str, int]

    @property
    def labels(self) -> list[str]:
        return list(self.up_to)

    def label(self, value: str) -> str:
        """Return the value's bucket label, or null if the value is null or out of range."""
        cases = " ".join(
            f"WHEN {value} <= {bound} THEN {literal(name)}"
            for name, bound in self.up_to.items()
        )
        return f"CASE WHEN {value} <= {self.above} THEN NULL {cases} END"

    def position(self, label: str) -> str:
        """Return the label's 1-based index, for sorting in bucket order instead of alphabetically."""
        return f"array_position(array({', '.join(map(literal, self.up_to))}), {label})"
