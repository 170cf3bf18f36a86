"""Stage intermediate tables in the cluster's shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.sources.scratch import create_temp_dir


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Downstream steps get column pruning and size statistics. Losing an executor does not trigger recomputation, and
    nondeterministic values such as `monotonically_increasing_id()` can no longer change.
    """
    path = f"{create_temp_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
