"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.frames import with_columns, from_rows
from tests.support import sample_dir

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = "key row doc size epoch copy copies weight seed score part rank id vector words hit span label draw".split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(
        "".join(draw.choices(string.ascii_lowercase[:12], k=draw.randint(2, 6)))
        for _ in range(words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from `(doc_id, text)` or `(doc_id, text, source)` rows that Spark cannot constant-fold."""
    records = [
        (doc_id, text, "en", [*source, "web"][0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return from_rows(spark, records, DOCUMENTS_SCHEMA).coalesce(4)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return with_columns(
        df, **{name: "'kept'" for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def write_input_tables(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
