"""Look up event history for only the keys present in a micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.operators.frames import with_columns, project


def with_history(
    events_df: DataFrame, keys_df: DataFrame, key: str, num_salts: int
) -> DataFrame:
    """Return a stream of all events so far for each `key` in a micro-batch of `keys_df`, flagging new ones as `is_new`.

    Events are held in the state store of a stream-stream join, which each incoming key probes once. The cost of a
    micro-batch therefore depends on its input and the history of those keys, not on total state size. There is no
    watermark, so late data is never dropped. Each key's events are salted across `num_salts` tasks; this value must
    not change for an existing checkpoint.
    """
    salted_df = with_columns(
        events_df, _salt=f"pmod(hash(*), {num_salts})", _kept_at="current_timestamp()"
    )
    probe_df = project(keys_df, key, _asked_at="current_timestamp()").dropDuplicates()
    joined_df = salted_df.join(
        with_columns(probe_df, _salt=f"explode(sequence(0, {num_salts - 1}))"),
        [key, "_salt"],
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    return project(
        joined_df.filter("_asked_at = current_timestamp()"),
        *events_df.columns,
        is_new="_kept_at = _asked_at",
    )
