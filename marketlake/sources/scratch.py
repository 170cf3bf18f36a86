"""Temporary lakes in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlake.operators.reuse import get_shared_folder
from marketlake.sources.files import create_temporary_folder
from marketlake.sources.lake import Lake


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty folder that exists for the lifetime of the Spark application."""
    return create_temporary_folder(spark, get_shared_folder(spark))


def create_temp_lake(spark: SparkSession) -> Lake:
    return Lake.under(create_temp_dir(spark))
