"""Parquet tables that support streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import with_columns
from marketlake.sources import files

_VERSION = "micro_batch"


def get_micro_batch_folder(spark: SparkSession, path: str, micro_batch_id: int) -> str:
    """Return the name of a micro-batch's output folder under `path`.

    Only the last micro-batch is ever replayed. If a later one exists, the stream has lost its checkpoint and
    restarted its batch IDs, so this raises `ValueError` to avoid overwriting earlier output.
    """
    if files.exists(spark, f"{path}/{_VERSION}={micro_batch_id + 1}"):
        raise ValueError(f"{path} was written from another checkpoint")
    return f"{_VERSION}={micro_batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves to the latest row for each combination of `keys`.

    An upsert writes only changed rows. Every `fan_in` folders in a tier are compacted into one folder in the next
    tier, which keeps write and read amplification logarithmic. Each tier cycles through `2 * fan_in` folder names,
    so superseded folders are overwritten instead of accumulating.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Return the table snapshot as of the last committed upsert."""
        committed_ids = files.list_partition_values(
            self.spark, self._finished, _VERSION
        )
        return self.before(max(map(int, committed_ids), default=-1) + 1)

    def before(self, micro_batch_id: int) -> DataFrame:
        """Return the table snapshot from just before the given micro-batch, even on replay."""
        paths, tier, write_count = [], 0, micro_batch_id
        while write_count:
            paths += self._folders(
                tier, write_count - write_count % self.fan_in, write_count
            )
            tier = tier + 1
            write_count = write_count // self.fan_in
        return self._newest(paths).drop(_VERSION)

    def upsert(self, changes_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert a micro-batch with one row per key. Must be called for every batch; committed ones are not rewritten."""
        commit_marker_path = f"{self._finished}/{get_micro_batch_folder(self.spark, self._finished, micro_batch_id)}"
        if files.exists(self.spark, commit_marker_path):
            # A stream commits its state only once all its rows have been computed.
            changes_df.write.format("noop").mode("append").save()
            return
        tier, write_count = 0, micro_batch_id + 1
        self._write(
            with_columns(changes_df, **{_VERSION: f"{micro_batch_id}L"}),
            tier,
            write_count,
        )
        while write_count % self.fan_in == 0:
            compacted_df = self._newest(
                self._folders(tier, write_count - self.fan_in, write_count)
            )
            tier = tier + 1
            write_count = write_count // self.fan_in
            self._write(compacted_df, tier, write_count)
        files.write_metadata(self.spark, commit_marker_path, "")

    @property
    def _finished(self) -> str:
        return f"{self.path}/finished"

    def _folders(self, tier: int, start: int, end: int) -> list[str]:
        return [
            f"{self.path}/tier-{tier}/{index % (2 * self.fan_in)}"
            for index in range(start, end)
        ]

    def _write(self, df: DataFrame, tier: int, write_count: int) -> None:
        df.write.parquet(
            self._folders(tier, write_count - 1, write_count)[0], "overwrite"
        )

    def _newest(self, paths: Sequence[str]) -> DataFrame:
        versions_df = self.spark.read.schema(
            f"{self.schema}, {_VERSION} BIGINT"
        ).parquet(*paths)
        return keep_first(versions_df, self.keys, [f"{_VERSION} DESC"])
