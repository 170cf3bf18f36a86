"""Generate a deliberately corrupted copy of the sample extracts. All injected data quality issues are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import ORDERS, TABLES
from marketlake.sources.bronze import FILE_ROW

_GENERIC_EDGE_CASES = [
    None,
    "",
    "NA",
    "null",
    " NA ",
    " ",
    "\t",
    "\xa0",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
]
_NUMERIC_EDGE_CASES = [
    "0",
    "-0.0",
    "3.0",
    "3.5",
    "3.50",
    "+2",
    "1e1",
    "2E-1",
    ".125",
    "7.",
    "\u20034\xa0",
    "1e999",
    "inf",
    "2d",
    "٣",
]
_TEXT_EDGE_CASES = [
    " sp",
    "RJ\u3000",
    "São Paulo",
    "SA\u0303O PAULO",
    "ÉVORA",
    "\U0001f600",
    "\uff5e",
    "Delivered ",
    "VOUCHER",
]
_EDGE_CASES_BY_TYPE = {
    "id": ["shared-id", "SHARED-ID", " shared-id"],
    "text": _TEXT_EDGE_CASES,
    "lower_text": [*_TEXT_EDGE_CASES, "unknown"],
    "upper_text": _TEXT_EDGE_CASES,
    "zip_prefix": ["7", "0007", "7.0", "1234567", " 123", "abc"],
    "number": [*_NUMERIC_EDGE_CASES, "1.005", "0.004", "-1", "90", "-180", "12,90"],
    "whole_number": [
        *_NUMERIC_EDGE_CASES,
        "10000",
        "10001",
        "9223372036854775807",
        "9223372036854775808",
        "1e-30",
    ],
    "timestamp": [
        "2024-02-29",
        "2023-02-29",
        "2024-03-10 02:30:00",
        "2023-11-05T01:30",
        "2024-06-30 23:59:59.999999",
        "2024-06-30 24:00:00",
        "2024-6-1",
        "2024-06-01 10",
        "2024-06-01 10:00:00Z",
        "2024-06-01 10:00:00.1234567",
        "\n2024-06-01 10:00\xa0",
        "1970-01-01",
        "0000-01-01",
        "01/06/2024",
    ],
}


def write_dirty_copy(
    source_dir: str, target_dir: Path, seed: int = 1, corruption_rate: float = 0.03
) -> str:
    rng = random.Random(seed)
    for name, spec in {
        **{f"raw_{name}": spec for name, spec in TABLES.items()},
        "order_extracts": ORDERS,
    }.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = _inject_dirty_data(table.to_pylist(), spec, rng, corruption_rate)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/review_files.parquet"),
        target_dir / "review_files.parquet",
    )
    return str(target_dir)


def _inject_dirty_data(
    rows: list[dict], spec: TableSpec, rng: random.Random, corruption_rate: float
) -> list[dict]:
    """Add near-duplicates, edge-case values and exact duplicates, then randomize `FILE_ROW` to differ from storage order."""
    rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
    for row in rows:
        for column, column_type in spec.columns.items():
            if rng.random() < corruption_rate:
                row[column] = rng.choice(
                    [
                        *_GENERIC_EDGE_CASES,
                        *_EDGE_CASES_BY_TYPE[column_type.name],
                        *[rng.choice(rows)[column]] * 8,
                    ]
                )
    rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
    if spec.ordered:
        for row, file_row in zip(
            rows, rng.sample(range(-len(rows), 10 * len(rows)), len(rows))
        ):
            row[FILE_ROW] = file_row
    return rows
