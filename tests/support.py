"""Helpers for building test data and comparing results."""

from __future__ import annotations

import itertools
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import ORDERS, TABLES
from marketlake.operators.frames import from_rows, union_all
from marketlake.plans.facts import Facts
from marketlake.sources.bronze import FILE_ROW, Batch, with_audit_columns


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_raw_rows(
    spark: SparkSession, spec: TableSpec, records: Iterable[dict[str, object]]
) -> DataFrame:
    """Build a raw DataFrame from partial records. Omitted columns are null, and `file_row` starts at 1."""
    columns = [FILE_ROW, *spec.columns] if spec.ordered else list(spec.columns)
    numbered_records = (
        {FILE_ROW: row_number, **record} for row_number, record in enumerate(records, 1)
    )
    return from_rows(
        spark,
        [[record.get(name) for name in columns] for record in numbered_records],
        spec.raw_schema,
    )


def make_facts(spark: SparkSession, **records: list[dict[str, object]]) -> Facts:
    """Build `Facts` from raw records keyed by table name. Omitted tables are empty."""
    return Facts(
        lambda name: make_raw_rows(spark, TABLES[name], records.get(name, [])),
        raw=TABLES,
    )


def order(
    order_id: str | None, purchased: str = "2024-01-10 12:00:00", **cells: object
) -> dict[str, object]:
    """Build a raw order with valid defaults, overridden by `cells`. The customer ID defaults to `c-<order id>`."""
    defaults = {
        "customer_id": f"c-{order_id}",
        "order_status": "delivered",
        "order_purchase_timestamp": purchased,
    }
    return {"order_id": order_id, **defaults, **cells}


def customer(
    order_id: str,
    unique_id: str | None,
    state: str | None = "SP",
    city: str | None = "santos",
) -> dict:
    address = {"customer_state": state, "customer_city": city}
    return {"customer_id": f"c-{order_id}", "customer_unique_id": unique_id, **address}


def payment(
    order_id: str | None, value: str | None, **cells: object
) -> dict[str, object]:
    defaults = {
        "payment_sequential": "1",
        "payment_type": "boleto",
        "payment_installments": "1",
    }
    return {"order_id": order_id, "payment_value": value, **defaults, **cells}


def item(order_id: str | None, price: str | None, **cells: object) -> dict[str, object]:
    defaults = {
        "order_item_id": "1",
        "product_id": "lamp",
        "seller_id": "shop",
        "freight_value": "0",
    }
    return {"order_id": order_id, "price": price, **defaults, **cells}


def order_extracts(
    spark: SparkSession, loads: dict[datetime, list[dict[str, object]]]
) -> DataFrame:
    """Build bronze orders with one batch per load time."""
    return union_all(
        with_audit_columns(
            make_raw_rows(spark, ORDERS, rows), Batch.start(load_time), "orders.csv"
        )
        for load_time, rows in loads.items()
    )


def write_file(path: str | Path, text: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def file_versions(path: str) -> dict[str, int]:
    """Map each data file under `path` to its modification time, to detect rewrites."""
    return {str(file): file.stat().st_mtime_ns for file in Path(path).rglob("part-*")}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` matches the query's columns, types and rows, ignoring row order and float rounding error."""
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in to_arrow_schema(df.schema)] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row}, expected {expected_row}"


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance to `points` by coarse-to-fine grid search, relying on the objective being convex."""
    center = np.median(points, axis=0)
    radius = np.ptp(points) + 1e-9
    offsets = np.array(list(itertools.product(np.linspace(-1, 1, 9), repeat=2)))
    for _ in range(70):
        candidates = center + radius * offsets
        distances = np.linalg.norm(candidates[:, None] - points, axis=2).mean(axis=1)
        center = candidates[distances.argmin()]
        radius = radius * 0.7
    return distances.min()


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's input and shuffle write metrics, populated from the event log on exit."""
    listener_bus = spark._jsc.sc().listenerBus()
    totals = Counter()
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as events:
        events.seek(0, os.SEEK_END)
        yield totals
        listener_bus.waitUntilEmpty()
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                task_metrics = json.loads(line)["Task Metrics"]
                totals["read_records"] += task_metrics["Input Metrics"]["Records Read"]
                totals["shuffled_records"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)
