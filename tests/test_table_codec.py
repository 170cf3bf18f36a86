"""Test the compression codec used for stored tables."""

from __future__ import annotations

import pytest

from marketlake.sources.bronze import Batch, append_batch
from marketlake.sources.tables import write_table
from tests.shop import generate_shop_rows
from tests.support import values


def append(rows, path):
    return append_batch(rows, path, Batch.start(), "orders.csv")


@pytest.mark.parametrize("store", [write_table, append])
def test_default_codec_compresses_better_than_snappy_and_session_can_override_it(
    spark, configure, tmp_path, store
):
    orders_df = generate_shop_rows(spark, "orders")
    assert values(
        store(orders_df, str(tmp_path / "usual")), *orders_df.columns
    ) == values(orders_df)
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    store(orders_df, str(tmp_path / "chosen"))
    default_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("usual/**/part-*.parquet")
    )
    assert default_bytes < 0.7 * sum(
        part.stat().st_size for part in tmp_path.glob("chosen/**/part-*.snappy.parquet")
    )
