"""Tests for CSV sources stored as gzip-compressed part files."""

from __future__ import annotations

from marketlake.operators.frames import from_rows
from marketlake.sources.csv_files import read_csv, write_csv
from tests.support import values


def test_compressed_csv_round_trips_at_less_than_half_the_size(spark, tmp_path):
    # Synthetic edge-case values.
    texts = [
        'so "good"',
        "two\nlines",
        "two\r\nlines",
        " padded ",
        "a,b\\",
        None,
        "ação 📦",
        "ends in\r",
    ]
    df = from_rows(
        spark,
        [(str(index), text) for index, text in enumerate(texts * 100)],
        "id STRING, text STRING",
    )
    write_csv(df.coalesce(2), str(tmp_path / "plain"))
    write_csv(df.coalesce(2), str(tmp_path / "small"), compressed=True)
    plain_bytes, gzip_bytes = (
        sum(part.stat().st_size for part in tmp_path.glob(f"{name}/part-*"))
        for name in ("plain", "small")
    )
    assert gzip_bytes < plain_bytes / 2
    assert values(
        read_csv(spark, str(tmp_path / "small")).rows, "id", "text"
    ) == values(df)


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    write_csv(
        spark.range(600_000, numPartitions=1), str(tmp_path / "source"), compressed=True
    )
    assert len(list(tmp_path.glob("source/part-*.gz"))) == 3
