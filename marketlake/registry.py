"""Extensible registries of table and mart definitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Protocol, TypeVar

from marketlake.sources.lake import validate_name


class Named(Protocol):
    name: str


Entry = TypeVar("Entry", bound=Named)


class Registry(Mapping[str, Entry]):
    """Definitions keyed by name. Registries are immutable, so one user's additions cannot leak into another run."""

    def __init__(self, *entries: Entry) -> None:
        self._entries: dict[str, Entry] = {}
        for entry in entries:
            if entry.name in self._entries:
                raise ValueError(f"{entry.name} is already registered")
            self._entries[validate_name(entry.name)] = entry

    def register(self, *entries: Entry) -> Registry[Entry]:
        """Return a new registry with the given entries added."""
        return Registry(*self.values(), *entries)

    def only(self, *names: str) -> Registry[Entry]:
        """Return a new registry containing only the named entries."""
        return Registry(*(self[name] for name in names))

    def __getitem__(self, name: str) -> Entry:
        if name not in self._entries:
            raise KeyError(
                f"unknown name {name}; choose from {', '.join(self._entries)}"
            )
        return self._entries[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)
