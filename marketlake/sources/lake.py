"""Storage paths for data lake zones."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Lake:
    """The root of each zone, as any path or URI that Spark can access. Zones may use different storage systems."""

    raw: str
    bronze: str
    silver: str
    rejected: str
    gold: str
    reports: str
    logs: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with one folder per zone under a common root."""
        return cls(*(folder(root, zone.name) for zone in fields(cls)))


def validate_name(name: str) -> str:
    """Validate that a table or batch name is a plain folder name, to prevent path traversal outside its zone."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits, '_', '.' and '-'"
        )
    return name


def folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{validate_name(name)}"
