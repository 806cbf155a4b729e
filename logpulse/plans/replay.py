"""Dashboard replay: what every poll of every panel showed.

A poll is ``(poll_id, dashboard_id, panel, polled_at)``; its snapshot is the
panel evaluated with ``as_of = polled_at``. All polls are answered together
from the store's live intervals (see ``operators.replay``), then the same
panel builders as for a single snapshot run grouped by poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.clock import with_local_time
from logpulse.operators import panels as pn
from logpulse.operators.replay import latest_at_probes, live_intervals
from logpulse.session import use_utc
from logpulse.sources.tables import read_table

POLL_COLS = ("poll_id", "dashboard_id", "panel", "polled_at")


def _shown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(metric, series_key) pairs a panel can show, for the keyed dimensions.

    Search words are unbounded, so only the configured series and mapped
    countries are carried into the replay; the family metrics and orders
    have few keys and are kept whole.
    """
    cfg = read_table(spark, folder, "series_config").select(F.col("panel").alias("metric"), "series_key")
    regions = read_table(spark, folder, "map_regions").select(
        F.lit("countries").alias("metric"), F.col("country_code").alias("series_key")
    )
    return cfg.unionByName(regions)


def poll_latest(spark: SparkSession, folder: str, polls: DataFrame | None = None) -> DataFrame:
    """Latest rows as of every poll, restricted to keys its panel can show."""
    use_utc(spark)
    writes = read_table(spark, folder, "metric_writes")
    polls = polls if polls is not None else read_table(spark, folder, "panel_polls")
    intervals = live_intervals(writes)
    keyed = intervals.where(F.col("metric").isin("requests", "searches", "countries"))
    kept = keyed.join(_shown_keys(spark, folder), ["metric", "series_key"], "left_semi")
    other = intervals.where(~F.col("metric").isin("requests", "searches", "countries"))
    return latest_at_probes(
        kept.unionByName(other), polls, probe_time="polled_at", probe_metric="panel", probe_cols=POLL_COLS
    )


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll and point it showed, stamped with the poll time."""
    latest = poll_latest(spark, folder)
    series = read_table(spark, folder, "series_config")
    regions = read_table(spark, folder, "map_regions")
    points = pn.shown_points(latest.drop("panel"), series, regions, group=["poll_id", "dashboard_id", "polled_at"])
    return points.select("poll_id", "dashboard_id", "panel", "polled_at", "series_key", "count")


def stacked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked request and search series at every poll of those panels."""
    polls = read_table(spark, folder, "panel_polls").where(F.col("panel").isin(*pn.SERIES_PANELS))
    latest = poll_latest(spark, folder, polls)
    series = read_table(spark, folder, "series_config")
    return pn.stacked_points(latest, series, ["poll_id"])


def local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll time on the viewer's wall clock (NULL for an unknown zone)."""
    use_utc(spark)
    polls = read_table(spark, folder, "panel_polls")
    return with_local_time(polls, "polled_at", "viewer_zone").select("poll_id", "viewer_zone", "polled_at", "local_at")


def viewer_local_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed points with the poll time on the viewer's wall clock."""
    points = snapshot_history(spark, folder)
    zones = read_table(spark, folder, "panel_polls").select("poll_id", "viewer_zone")
    joined = points.join(zones, "poll_id", "left")
    return with_local_time(joined, "polled_at", "viewer_zone").select("poll_id", "panel", "series_key", "count", "local_at")
