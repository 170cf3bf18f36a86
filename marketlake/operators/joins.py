"""Joins that handle skewed keys and growing dimension tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import Value, is_in, quoted
from marketlake.operators.bloom import bloom_might_contain
from marketlake.operators.frames import aggregate, with_columns, project, union_all
from marketlake.session import get_shuffle_partitions

BROADCAST_ROW_LIMIT = 500_000

# A key is hot if it has at least this share of the rows, or the share of two shuffle partitions if that is less. A
# column therefore has at most 50 hot keys, or one for every two partitions.
HOT_SHARE = 0.02
_HOT_PARTITIONS = 2
_SALTS_PER_PARTITION = 16

# Skew detection samples about this many bytes at a threshold of `HOT_SHARE`, and more at a lower threshold. It is
# skipped for tables small enough for a single task.
SAMPLE_BYTES = 2**18
HARMLESS_BYTES = 2**22
HARMLESS_ROWS = 2**16


@dataclass(frozen=True)
class KeySkew:
    """The hot values of a join key with their shares of the rows, and the columns hashed to salt those rows.

    Unlike a random salt, one derived from the row's values is deterministic across task retries.
    """

    hot: Mapping[Value, float]
    spread_by: Sequence[str]

    def salts(self, key: str, partitions: int) -> str:
        """Return SQL for a key's number of salt buckets: 1, or a power of two that grows with its share."""
        values_by_salt_count = defaultdict(list)
        for value, share in self.hot.items():
            values_by_salt_count[
                2 ** int(_SALTS_PER_PARTITION * partitions * share).bit_length()
            ].append(value)
        return f"CASE {' '.join(f'WHEN {is_in(key, values_by_salt_count[salt_count])} THEN {salt_count}' for salt_count in values_by_salt_count)} ELSE 1 END"


def detect_skew(rows: DataFrame, key: str, salt_cols: Sequence[str]) -> KeySkew | None:
    """Detect hot values of `key` in a materialised table.

    Scans one column. Sampling only affects how work is partitioned, never the result.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes <= HARMLESS_BYTES:
        return None
    min_share = min(
        HOT_SHARE, _HOT_PARTITIONS / get_shuffle_partitions(rows.sparkSession)
    )
    sample_df = rows.select(key).sample(
        min(1.0, SAMPLE_BYTES * HOT_SHARE / min_share / size_bytes), seed=0
    )
    shares_df = project(
        aggregate(sample_df, [key], rows="count(*)"),
        key,
        share="rows / sum(rows) OVER ()",
    )
    hot_rows = shares_df.filter(f"share >= {min_share}").collect()
    hot_keys = {
        bytes(value) if isinstance(value, bytearray) else value: share
        for value, share in hot_rows
    }
    return KeySkew(hot_keys, salt_cols) if hot_keys else None


def build_skew_predicate(rows: DataFrame, key: str) -> str | None:
    """Return a predicate for rows that a shuffle on `key` alone would put in a partition over twice the mean size.

    Returns None if no partition is skewed. The predicate is never null and is the same for all rows of a key.
    Scans one full column. Unlike `detect_skew` it needs no size estimate, so `rows` may be any plan.
    """
    partitions = get_shuffle_partitions(rows.sparkSession)
    partition_expr = f"pmod(hash({quoted(key)}), {partitions})"
    partition_sizes = dict(
        aggregate(
            project(rows, task=partition_expr), ["task"], size="count(*)"
        ).collect()
    )
    threshold = max(
        _HOT_PARTITIONS * sum(partition_sizes.values()) / partitions, HARMLESS_ROWS
    )
    skewed_partitions = sorted(
        partition_id
        for partition_id, size in partition_sizes.items()
        if size > threshold
    )
    return is_in(partition_expr, skewed_partitions) if skewed_partitions else None


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    *keys: str,
    skew: KeySkew | None = None,
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe join, left by default, that tolerates key skew in `rows`.

    Rows whose first join key is hot according to `skew` are salted, and only their dimension rows are replicated.

    Milder skew is left to adaptive query execution (AQE), which also broadcasts a dimension it finds to be small.
    AQE only splits a join whose inputs come directly from a shuffle and whose partitioning is not required
    downstream. Null-safe equality ensures both: Spark then shuffles on a derived key that no adjacent
    deduplication or aggregation shares.
    """
    if skew:
        salt_count_expr = skew.salts(keys[0], get_shuffle_partitions(rows.sparkSession))
        salted_df = with_columns(
            rows, _salt=f"pmod(hash({', '.join(skew.spread_by)}), {salt_count_expr})"
        )
        replicated_df = with_columns(
            dimension, _salt=f"explode(sequence(0, {salt_count_expr} - 1))"
        )
        return lookup(salted_df, replicated_df, *keys, "_salt", how=how).drop("_salt")
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(
        dimension.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def lookup_crowded(
    rows: DataFrame, dimension: DataFrame, key: str, skew: KeySkew | None = None
) -> DataFrame:
    """Perform a left `lookup` when the dimension is also skewed on the join key.

    AQE cannot split the right side of a left join, but can split both sides of an inner join. Unmatched rows are
    then recovered with a separate anti join.
    """
    matched_df = lookup(rows, dimension, key, skew=skew, how="inner")
    return union_all(
        [
            matched_df,
            lookup(
                rows, dimension.select(key).distinct(), key, skew=skew, how="left_anti"
            ),
        ]
    )


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count a narrow DataFrame that is materialised or cached, and add a broadcast hint if it is within `row_limit`.

    This avoids shuffling the other side of a join, which AQE would already have started by the time it knows the
    size. Above the limit, joins shuffle as usual.
    """
    return F.broadcast(df) if df.count() <= row_limit else df


def among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` with the materialised DataFrame `keys` on `key`, avoiding a shuffle of unmatched rows.

    A small key set is broadcast. A large one is joined after a Bloom filter drops most unmatched rows at the scan.
    """
    keys_df = keys.select(key)
    if (key_count := keys_df.count()) <= BROADCAST_ROW_LIMIT:
        return lookup(rows, F.broadcast(keys_df), key, how="left_semi")
    return lookup(
        rows.filter(bloom_might_contain(keys_df, key, key_count)),
        keys_df.distinct(),
        key,
        how="left_semi",
    )
