"""Parquet tables partitioned by month, where a job overwrites only the partitions it changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.dates import month_of
from marketlake.functions.sql import is_in
from marketlake.operators.frames import with_columns
from marketlake.operators.joins import among
from marketlake.sources import files
from marketlake.sources.tables import (
    collect_distinct_periods,
    recover_interrupted_replace,
    read_table,
    replace_partitions,
    write_table,
    write_tables,
)

_MONTH = "month"


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the month of its `dated_by` column. Supports only one writer at a time.

    Overwriting multiple partitions is not atomic, so new data is fully staged and its months are marked as pending
    before any partition is modified. `recover` completes an interrupted overwrite.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str

    def write(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be derived from this table."""
        write_tables({self.path: self._by_month(rows)}, _MONTH)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        df = self._filed()
        return (df if months is None else df.filter(is_in(_MONTH, months))).drop(_MONTH)

    def months_holding(self, keys: DataFrame, key: str) -> list[str]:
        """Return the months containing a row whose `key` is in `keys`. Only the key column is scanned."""
        return collect_distinct_periods(
            among(self._filed().select(key, _MONTH), keys, key), _MONTH
        )

    def replace_months(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the given month partitions with `rows`, which may be derived from this table."""
        if self.is_unpartitioned():
            raise ValueError(
                f"{self.path} is not partitioned by month; run start_incremental first"
            )
        write_table(self._by_month(rows), self._staged_rows)
        files.write_metadata(self.spark, self._pending_months, " ".join(months))
        self.recover()

    def recover(self) -> None:
        """Complete any pending table or partition overwrite."""
        recover_interrupted_replace(self.spark, self.path)
        if months := files.read_metadata(self.spark, self._pending_months).split():
            staged_df = read_table(
                self.spark, self._staged_rows, f"{self.schema}, {_MONTH} STRING"
            )
            replace_partitions(staged_df, self.path, _MONTH, months)
            files.write_metadata(self.spark, self._pending_months, "")

    def is_unpartitioned(self) -> bool:
        """Return whether the table has data files but no month partitions, as it does after a full run."""
        return files.has_data_files(
            self.spark, self.path
        ) and not files.list_partition_values(self.spark, self.path, _MONTH)

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_months(self) -> str:
        return f"{self.path}/_pending/months"

    def _filed(self) -> DataFrame:
        return read_table(
            self.spark, self.path, f"{self.schema}, {_MONTH} STRING", partitions=True
        )

    def _by_month(self, rows: DataFrame) -> DataFrame:
        """Add the month column and rebalance on it to avoid small files while splitting large months across tasks."""
        return with_columns(rows, **{_MONTH: month_of(self.dated_by)}).hint(
            "rebalance", _MONTH
        )
