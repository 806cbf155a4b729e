"""What all six panels showed at each poll, from the store that the stream fills.

A poll at half past a minute shows counts of the window that ended 30 seconds
before it, as far as their lines had arrived by then. The store's changes say so for each
count, hence any number of polls is one query, and polls that were missed during a
stop are made up exactly. Only the charted series outlive their minute: a series with any
row of the last hour shows 0 where it has no fresh one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.config import POLL_AT_SECOND, POLL_SECONDS, RETENTION_SECONDS
from logpulse.operators.panels import SERIES_PANELS, SHARE_PANELS
from logpulse.session import instant_lit
from logpulse.streaming.versions import VersionedTable

POINT_SCHEMA = "polled_at timestamp, panel string, series_key string, count long"


def poll_times(first: dt.datetime, last: dt.datetime) -> tuple[dt.datetime, dt.datetime] | None:
    """The first and the last poll between two instants, both included; None if there is none."""
    begin = POLL_AT_SECOND + POLL_SECONDS * -(-(first.timestamp() - POLL_AT_SECOND) // POLL_SECONDS)
    end = POLL_AT_SECOND + POLL_SECONDS * ((last.timestamp() - POLL_AT_SECOND) // POLL_SECONDS)
    return (dt.datetime.fromtimestamp(begin, dt.timezone.utc), dt.datetime.fromtimestamp(end, dt.timezone.utc)) if begin <= end else None


def _orders_shown(changes: DataFrame, polls: DataFrame, first_order: int | None) -> DataFrame:
    """The polls at which orders have a fresh row, which is a 0 if need be.

    That is from the first checkout's window (``first_order``, in seconds, if no longer among the changes) through the last window of any line, as known at the poll.
    """
    checkout = (F.col("metric") == "orders") & (F.col("count") > 0)
    known = changes.groupBy(F.col("arrived_by").alias("at")).agg(F.min(F.when(checkout, F.col("timestamp"))).alias("first"), F.max("timestamp").alias("last"))
    so_far = Window.orderBy(F.unix_seconds("at")).rangeBetween(Window.unboundedPreceding, 0)  # a row for each half minute
    states = known.withColumn("polled_at", F.lit(None).cast("timestamp")).unionByName(polls.withColumn("at", F.col("polled_at")), allowMissingColumns=True)
    states = states.withColumn("first", F.least(F.min("first").over(so_far), F.timestamp_seconds(F.lit(first_order)))).withColumn("last", F.max("last").over(so_far))
    window = F.timestamp_seconds(F.unix_seconds("polled_at") - POLL_AT_SECOND)
    return states.where(window.between(F.col("first"), F.col("last"))).select("polled_at")


def panel_points(changes: DataFrame, series: DataFrame, regions: DataFrame, first: dt.datetime, last: dt.datetime, first_order: int | None = None) -> DataFrame:
    """polled_at, panel, series_key and count of every point shown by the polls from ``first`` to ``last``."""
    spark = changes.sparkSession
    after = F.make_dt_interval(secs=F.lit(POLL_AT_SECOND))
    every = F.make_dt_interval(secs=F.lit(POLL_SECONDS))
    first, last = instant_lit(first), instant_lit(last)
    polls = spark.range(1).select(F.explode(F.sequence(first, last, every)).alias("polled_at"))
    recent = changes.where((F.col("timestamp") > first - F.make_dt_interval(secs=F.lit(RETENTION_SECONDS))) & (F.col("timestamp") <= last))
    polled = F.col("timestamp") + after
    fresh = recent.where((F.col("arrived_by") <= polled) & polled.between(first, last)).groupBy(F.col("metric").alias("panel"), "series_key", polled.alias("polled_at")).agg(F.sum("count").alias("count"))

    orders = _orders_shown(changes, polls, first_order).join(fresh.where("panel = 'orders'"), "polled_at", "left").select("polled_at", F.lit("orders").alias("panel"), F.lit("0").alias("series_key"), "count")
    # A series is shown from the poll after its row arrived until the row expires.
    begin = F.unix_seconds(F.greatest("timestamp", "arrived_by", first))
    begin = begin + F.pmod(POLL_AT_SECOND - begin, F.lit(POLL_SECONDS))
    end = F.least(F.unix_seconds("timestamp") + RETENTION_SECONDS - 1, F.unix_seconds(last))
    listed = series.select(F.col("panel").alias("metric"), "series_key").where(F.col("metric").isin(*SERIES_PANELS))
    lives = recent.join(listed, ["metric", "series_key"], "left_semi").select("metric", "series_key", begin.alias("begin"), end.alias("end")).where("begin <= end").distinct()
    shown = lives.select(F.col("metric").alias("panel"), "series_key", F.explode(F.sequence("begin", "end", F.lit(POLL_SECONDS))).alias("at")).distinct()
    charted = shown.withColumn("polled_at", F.timestamp_seconds("at")).drop("at").join(fresh, ["panel", "series_key", "polled_at"], "left")

    mapped = fresh.where("panel = 'countries'").join(regions.select(F.col("country_code").alias("series_key")), "series_key", "left_semi")
    parts = [orders, charted, mapped, fresh.where(F.col("panel").isin(*SHARE_PANELS))]
    return reduce(DataFrame.unionByName, parts).select("polled_at", "panel", "series_key", F.coalesce("count", F.lit(0)).alias("count"))


def panel_history(spark: SparkSession, root: str) -> VersionedTable:
    """The history table under ``root``; its note ``polled`` is the last poll that it covers."""
    return VersionedTable(spark, f"{root}/panel_history", POINT_SCHEMA)


def append_polls(history: VersionedTable, changes: DataFrame, series: DataFrame, regions: DataFrame, first: dt.datetime, last: dt.datetime, first_order: int | None = None) -> int:
    """Append the points of all polls between two instants that the history lacks; returns the number of polls.

    Points and the note of the last poll are written in one step, so a restart repeats no poll and misses none.
    """
    polled = history.manifest()["notes"].get("polled")
    if polled is not None:
        first = max(first, dt.datetime.fromtimestamp(polled + 1, dt.timezone.utc))
    polls = poll_times(first, last)
    if polls is None:
        return 0
    history.append(panel_points(changes, series, regions, *polls, first_order).hint("rebalance"), polled=int(polls[1].timestamp()))
    return int((polls[1] - polls[0]).total_seconds()) // POLL_SECONDS + 1
