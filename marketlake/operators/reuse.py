"""Caching and checkpointing helpers for reusing a DataFrame while tolerating executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import unless_set
from marketlake.sources.files import create_temporary_folder

# Without this a cached DataFrame keeps every shuffle partition, and a small table is written as thousands of files.
_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(frame: DataFrame, *, for_joins: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed.

    `for_joins` leaves small partitions uncoalesced, so a join on the last shuffle key avoids another shuffle.
    """
    with unless_set(frame.sparkSession, {} if for_joins else _CACHED_PLAN_AQE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory and return the checkpointed result."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        create_temporary_folder(spark, f"file://{tempfile.gettempdir()}")
    )
    return sc.getCheckpointDir()
