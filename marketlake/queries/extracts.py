"""Reader for a directory of raw extracts stored as `raw_<table>.parquet`, with all source columns as strings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.cleaner import get_valid_rows
from marketlake.cleaning.specs import TableSpec
from marketlake.cleaning.tables import ORDERS, TABLES
from marketlake.sources.bronze import AUDIT_SCHEMA
from marketlake.sources.deliveries import DELIVERY_SCHEMA
from marketlake.sources.lake import folder


class Extracts:
    """Reads tables from an extract directory. Reads are memoized so each table's files are listed only once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._read = cache(
            lambda name, schema: spark.read.schema(schema).parquet(
                folder(path, f"{name}.parquet")
            )
        )

    def raw(self, spec: TableSpec) -> DataFrame:
        return self._read(f"raw_{spec.source_name}", spec.raw_schema)

    def silver(self, name: str, *, to_store: bool = False) -> DataFrame:
        """Compute the named Silver table on the fly from its raw extract."""
        return get_valid_rows(TABLES[name], self.raw(TABLES[name]), to_store=to_store)

    def order_extracts(self) -> DataFrame:
        """Read the incremental order batches, which already include the Bronze audit columns."""
        return self._read("order_extracts", f"{ORDERS.raw_schema}, {AUDIT_SCHEMA}")

    def review_files(self) -> DataFrame:
        """Read the delivered review CSV files, one row per file."""
        return self._read("review_files", DELIVERY_SCHEMA)
