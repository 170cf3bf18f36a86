"""Read Parquet tables and overwrite them in full or by partition.

Spark clears the target folder before writing, so a failed overwrite would destroy the last good version of a table.
New data is therefore written to a staging folder and promoted only after the write completes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketlake.operators.frames import union_all
from marketlake.sources import files

_REPLACE = {"partitionOverwriteMode": "static"}


@dataclass(frozen=True)
class _StagedTable:
    """A staged version of the table at `table`. It becomes the current version as soon as it is marked ready."""

    spark: SparkSession
    table: str

    @property
    def path(self) -> str:
        parent, _, name = self.table.rstrip("/").rpartition("/")
        return f"{parent or '.'}/_next/{name}"

    def mark(self, step: str) -> None:
        files.write_metadata(self.spark, f"{self.path}/_{step}", "")

    def has_reached(self, step: str) -> bool:
        return files.is_committed(self.spark, self.path) and files.exists(
            self.spark, f"{self.path}/_{step}"
        )

    def take_over(self) -> None:
        """Promote the staged table if it is marked ready. Safe to retry after an interruption at any point."""
        if not self.has_reached("ready"):
            return
        if not self.has_reached("moving"):
            empty_df = self.spark.sql("SELECT 0 AS cell, 0 AS part LIMIT 0")
            empty_df.write.options(**_REPLACE, **files.OMIT_SUCCESS).parquet(
                self.table, "overwrite", "part"
            )
            self.mark("moving")
        files.move_table(self.spark, self.path, self.table)


def read_table(
    spark: SparkSession, path: str, schema: str | None = None, partitions: bool = False
) -> DataFrame:
    """Read a table, raising `FileNotFoundError` if it is missing or its first write never completed.

    Partition discovery is only enabled with `partitions`, so most callers need not know the storage layout.
    """
    reader = (spark.read.schema(schema) if schema else spark.read).option(
        "recursiveFileLookup", not partitions
    )
    if (staged := _StagedTable(spark, path)).has_reached("ready"):
        locations = (
            [staged.path, path] if staged.has_reached("moving") else [staged.path]
        )
        non_empty_locations = [
            location for location in locations if files.has_data_files(spark, location)
        ]
        return union_all(map(reader.parquet, non_empty_locations or locations))
    if not files.is_committed(spark, path):
        if files.exists(spark, f"{path}/_temporary"):
            raise FileNotFoundError(f"the table at {path} is only half written")
        if not files.has_data_files(spark, path):
            raise FileNotFoundError(f"no table at {path}")
    return reader.parquet(path)


def table_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, defaulting to Zstandard, which unlike Snappy compresses IDs."""
    codec = frame.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return frame.write.option("compression", codec or "zstd")


def write_tables(
    frames_by_path: Mapping[str, DataFrame], partition_by: str | None = None
) -> None:
    """Overwrite the table at each path. Existing tables stay unchanged until every DataFrame has been written."""
    staged_tables = []
    for path, frame in frames_by_path.items():
        staged = _StagedTable(frame.sparkSession, path)
        staged.take_over()
        writer = table_writer(frame).options(**_REPLACE, **files.MARK_SUCCESS)
        if files.exists(frame.sparkSession, path):
            writer.parquet(staged.path, "overwrite", partition_by)
            staged_tables.append(staged)
        else:
            writer.parquet(path, "overwrite", partition_by)
    for staged in staged_tables:
        staged.mark("ready")
    for staged in staged_tables:
        staged.take_over()


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back. An empty DataFrame produces a readable, empty table."""
    write_tables({path: frame})
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Complete an interrupted full-table overwrite. Call this before modifying individual partitions."""
    _StagedTable(spark, path).take_over()


def replace_partitions(
    frame: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the date or month partitions in `values` with `frame`, leaving other partitions untouched.

    Dynamic partition overwrite only replaces partitions that receive rows, so those that get none are cleared here.
    """
    existing_values = set(values).intersection(
        files.list_partition_values(frame.sparkSession, path, column)
    )
    table_writer(frame).option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=column
    )
    if existing_values:
        for value in existing_values.difference(
            collect_distinct_periods(frame, column)
        ):
            write_table(frame.drop(column).limit(0), f"{path}/{column}={value}")


def collect_distinct_periods(frame: DataFrame, period_expr: str) -> list[str]:
    """Return the distinct dates or months as sorted strings. Their low cardinality makes them safe to collect."""
    return sorted(
        row[0]
        for row in frame.selectExpr(f"string({period_expr})").distinct().collect()
    )
