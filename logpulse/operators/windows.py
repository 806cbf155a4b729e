"""Tumbling time windows and the keyed count over them.

Windows are ``[offset + n*length, offset + (n+1)*length)`` seconds after the
epoch, so batch replays and streams agree on every edge. Counting uses the
built-in hash aggregate: partial counts per task, then one shuffle on the
(window, key) pair, which also absorbs a hot key such as status 200.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.config import WINDOW_SECONDS


def window_start(t: Column, length_s: int = WINDOW_SECONDS, offset_s: int = 0) -> Column:
    """Start of the tumbling window holding instant ``t``."""
    micros = F.unix_micros(t)
    size = length_s * 1_000_000
    off = offset_s * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(off), F.lit(size)))


def window_end(t: Column, length_s: int = WINDOW_SECONDS, offset_s: int = 0) -> Column:
    """End (exclusive) of the tumbling window holding ``t``: the metric stamp."""
    return window_start(t, length_s, offset_s) + F.make_dt_interval(secs=F.lit(length_s))


def windowed_count(
    records: DataFrame,
    key: str | Column,
    time_col: str = "event_time",
    length_s: int = WINDOW_SECONDS,
    offset_s: int = 0,
) -> DataFrame:
    """Rows per window and key value; a NULL key value is its own group.

    Output: ``key`` (the value as text), ``window_start``, ``window_end``, ``count``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    start = window_start(F.col(time_col), length_s, offset_s)
    return (
        records.where(F.col(time_col).isNotNull())
        .groupBy(key_col.cast("string").alias("key"), start.alias("window_start"))
        .count()
        .select(
            "key",
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(length_s))).alias("window_end"),
            "count",
        )
    )
