"""Store and dashboard jobs over the metric store's write log.

Every job reads the store as of ``as_of`` (default ``config.DEFAULT_AS_OF``):
expiry first, then the latest row per key, then freshness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import DEFAULT_AS_OF, FRESHNESS_SECONDS, METRICS
from logpulse.operators import panels as pn
from logpulse.operators import store as st
from logpulse.session import instant, instant_lit, run_dir, stage_table, use_utc
from logpulse.sources.tables import read_table


def _writes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "metric_writes")


def _latest(spark: SparkSession, folder: str, as_of, metrics=None) -> DataFrame:
    writes = _writes(spark, folder)
    if metrics:
        writes = writes.where(F.col("metric").isin(*metrics))
    latest = st.latest_rows(st.live_rows(writes, as_of))
    return latest.withColumn("as_of", instant_lit(as_of))


def metric_retention(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rows alive at ``as_of``; the store is rewritten to ``out_dir`` without expired rows.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or f"{run_dir(spark, 'retained-store')}/store"
    live = st.live_rows(_writes(spark, folder), as_of)
    live.write.mode("overwrite").partitionBy("metric").parquet(out_dir)
    return spark.read.parquet(out_dir).select("metric", "series_key", "stamp", "count")


def metric_scan(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, metric: str = "requests", series_key: str | None = None
) -> DataFrame:
    """Live rows of one metric, whole or for one key."""
    writes = _writes(spark, folder).where(F.col("metric") == metric)
    if series_key is not None:
        writes = writes.where(F.col("series_key") == series_key)
    return st.live_rows(writes, as_of).select("metric", "series_key", "stamp", "count")


def latest_per_key(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest live row of each key of each metric, with that row's count."""
    return _latest(spark, folder, as_of).drop("as_of")


def latest_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newest live orders row, or no row."""
    writes = _writes(spark, folder).where((F.col("metric") == "orders") & (F.col("series_key") == "0"))
    live = st.live_rows(writes, as_of)
    return live.orderBy(F.desc("stamp")).limit(1).select("stamp", "count")


def metric_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each key's live rows, newest first, with ``position`` 1, 2, 3..."""
    from pyspark.sql import Window

    live = st.live_rows(_writes(spark, folder), as_of)
    order = Window.partitionBy("metric", "series_key").orderBy(F.desc("stamp"))
    return live.select(
        "metric", "series_key", "stamp", "count", F.row_number().over(order).alias("position")
    )


def fresh_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, freshness_s: int = FRESHNESS_SECONDS) -> DataFrame:
    """Latest rows at most ``freshness_s`` old at ``as_of``."""
    latest = _latest(spark, folder, as_of).drop("as_of")
    return st.fresh_rows(latest, as_of, freshness_s)


def zero_if_stale(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, freshness_s: int = FRESHNESS_SECONDS) -> DataFrame:
    """Every latest row; ``shown`` is 0 where it is stale."""
    latest = _latest(spark, folder, as_of).drop("as_of")
    return st.zero_if_stale(latest, as_of, freshness_s)


def tracked_series(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest request and search rows of the configured chart series."""
    latest = _latest(spark, folder, as_of, pn.SERIES_PANELS)
    series = read_table(spark, folder, "series_config")
    return pn.tracked_series(latest, series).select("panel", "series_key", "series_order", "stamp", "count")


def country_lookup(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest country rows of mapped countries, with region code and name."""
    latest = _latest(spark, folder, as_of, ["countries"])
    regions = read_table(spark, folder, "map_regions").withColumnRenamed("country_code", "series_key")
    return latest.join(regions, "series_key", "inner").select(
        F.col("series_key").alias("country_code"), "iso_a2", "region_name", "stamp", "count"
    )


def untracked_series_keys(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live request and search keys that no chart series shows, with their traffic."""
    writes = _writes(spark, folder).where(F.col("metric").isin(*pn.SERIES_PANELS))
    live = st.live_rows(writes, as_of)
    cfg = read_table(spark, folder, "series_config").select(F.col("panel").alias("metric"), "series_key")
    return (
        live.join(cfg, ["metric", "series_key"], "left_anti")
        .groupBy("metric", "series_key")
        .agg(F.count(F.lit(1)).alias("windows"), F.sum("count").alias("total"))
    )


def store_series_count(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Series, live rows and total count per metric."""
    live = st.live_rows(_writes(spark, folder), as_of)
    per_key = live.groupBy("metric", "series_key").agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("s"))
    return per_key.groupBy("metric").agg(
        F.count(F.lit(1)).alias("series"), F.sum("n").alias("rows"), F.sum("s").alias("total")
    )


def share_of_total(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, freshness_s: int = FRESHNESS_SECONDS) -> DataFrame:
    """Each fresh key's percentage of its metric's fresh total."""
    latest = _latest(spark, folder, as_of).drop("as_of")
    fresh = st.fresh_rows(latest, as_of, freshness_s)
    return st.share_of_total(fresh, ["metric"]).select("metric", "series_key", "count", "percent")


def panel_requests(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests chart: the listed status codes, stale at 0, stacked."""
    latest = _latest(spark, folder, as_of, ["requests"])
    return pn.series_panel(latest, read_table(spark, folder, "series_config"), "requests")


def panel_searches(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Searches chart: the listed words, stale at 0, stacked."""
    latest = _latest(spark, folder, as_of, ["searches"])
    return pn.series_panel(latest, read_table(spark, folder, "series_config"), "searches")


def panel_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders chart: the newest order count, only while fresh."""
    latest = _latest(spark, folder, as_of, ["orders"])
    return pn.orders_panel(latest)


def panel_countries(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Map: fresh latest request counts of mapped countries."""
    latest = _latest(spark, folder, as_of, ["countries"])
    return pn.countries_panel(latest, read_table(spark, folder, "map_regions"))


def panel_os(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """OS pie: each fresh family's count and percentage."""
    return pn.share_panel(_latest(spark, folder, as_of, ["os"]), "os")


def panel_browsers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Browser pie: each fresh family's count and percentage."""
    return pn.share_panel(_latest(spark, folder, as_of, ["browsers"]), "browsers")


FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _payload(df: DataFrame, key: str | None, panel: str) -> DataFrame:
    """One row: the panel's rows as a JSON array of objects sorted by ``key``."""
    cols = df.columns if key is None else [key] + [c for c in df.columns if c != key]
    items = F.sort_array(F.collect_list(F.struct(*cols)))
    return df.agg(
        F.lit(panel).alias("panel"),
        F.size(items).alias("rows"),
        F.to_json(items, {"timestampFormat": FEED_TIME_FORMAT, "ignoreNullFields": "false"}).alias("payload"),
    )


def feed_from_latest(latest: DataFrame, series: DataFrame, regions: DataFrame) -> DataFrame:
    """``(panel, rows, payload)`` for all six panels from one set of latest rows."""
    spark = latest.sparkSession
    parts = [
        _payload(pn.series_panel(latest, series, "requests"), "series_key", "requests"),
        _payload(pn.series_panel(latest, series, "searches"), "series_key", "searches"),
        _payload(pn.orders_panel(latest), None, "orders"),
        _payload(pn.countries_panel(latest, regions), "iso_a2", "countries"),
        _payload(pn.share_panel(latest, "os"), "os", "os"),
        _payload(pn.share_panel(latest, "browsers"), "browser", "browsers"),
    ]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    # collect_list over no rows gives an empty array, so every panel has a row.
    names = spark.createDataFrame([(m,) for m in METRICS], "panel string")
    return names.join(feed, "panel", "left").select(
        "panel",
        F.coalesce(F.col("rows"), F.lit(0)).cast("int").alias("rows"),
        F.coalesce(F.col("payload"), F.lit("[]")).alias("payload"),
    )


def panel_feed(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each panel's snapshot at ``as_of`` packed as one JSON payload.

    The live store is read once: its latest rows (one per key) are staged as
    a table in the shared checkpoint folder and all six panels read them.
    """
    latest = stage_table(_latest(spark, folder, as_of), "feed-latest")
    return feed_from_latest(latest, read_table(spark, folder, "series_config"), read_table(spark, folder, "map_regions"))


def dashboard_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Compute all six panels from one read of the live store and publish the feed.

    ``out_dir`` (JSON lines) keeps one feed record per panel and ``as_of``: a
    refresh replaces the records of its own ``as_of`` only, which it returns.
    """
    out_dir = out_dir or run_dir(spark, "dashboard-feed")
    at = instant(as_of).strftime("%Y%m%dT%H%M%S.%fZ")
    feed = panel_feed(spark, folder, as_of).withColumn("as_of", F.lit(at))
    feed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").json(out_dir)
    written = spark.read.schema("panel string, rows int, payload string, as_of string").json(out_dir)
    return written.where(F.col("as_of") == at).select("panel", "rows", "payload")
