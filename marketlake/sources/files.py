"""File system operations that Spark's readers do not provide. They work on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Jobs rely on the _SUCCESS marker to detect committed writes, so they enable it regardless of the cluster default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
OMIT_SUCCESS = dict.fromkeys(MARK_SUCCESS, "false")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this exact folder has committed."""
    return exists(spark, f"{path}/_SUCCESS")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether the folder or its subfolders contain any file that Spark would read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def contains_data_file(parent: JavaObject) -> bool:
        visible_entries = (
            entry
            for entry in fs.listStatus(parent)
            if entry.getPath().getName()[0] not in "_."
        )
        return any(
            entry.isFile() or contains_data_file(entry.getPath())
            for entry in visible_entries
        )

    return fs.exists(hadoop_path) and contains_data_file(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the `column=value` partitions directly under `path`, without opening any files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )


def to_literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def move_table(spark: SparkSession, source: str, target: str) -> None:
    """Move committed data from `source` to `target`, moving the _SUCCESS marker last."""
    move_data(spark, source, target, "_SUCCESS")


def move_data(spark: SparkSession, source: str, target: str, *markers: str) -> None:
    """Move any remaining data from `source` to `target`, followed by the given marker files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    names = [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
    for name in [*(name for name in names if name[0] not in "_."), *markers]:
        if not fs.rename(
            _resolve_hadoop_path(spark, f"{source}/{name}")[1],
            _resolve_hadoop_path(spark, f"{target}/{name}")[1],
        ):
            raise OSError(f"cannot move {name} from {source} to {target}")


def write_metadata(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> str:
    """Return the text written by `write_metadata`, or an empty string if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    temp_path = f"{parent.rstrip('/')}/marketlake-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_path
