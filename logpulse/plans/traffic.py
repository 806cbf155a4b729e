"""Traffic over longer times: alerts, lasting history, and how the counting job keeps up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.config import DEFAULT_AS_OF, WINDOW_SECONDS
from logpulse.operators import panels
from logpulse.operators.merge import read_if_exists, replace_partitions
from logpulse.operators.store import latest_rows
from logpulse.plans.counts import metric_rows
from logpulse.plans.store_jobs import BACKFILL_SCHEMA, backfill
from logpulse.plans.streams import stream_access_metrics
from logpulse.session import instant_lit, run_dir, stage_table, use_utc
from logpulse.sources.messages import landed_messages
from logpulse.sources.tables import read_table
from logpulse.streaming import jobs


def traffic_spikes(spark: SparkSession, folder: str, least: int = 10, times: int = 3, windows: int = 60) -> DataFrame:
    """Minute counts of at least ``least`` and over ``times`` the mean of the ``windows`` before.

    A missing minute counts as 0. The first hour of all has no full hour before it and is left out.
    """
    use_utc(spark)
    rows = stage_table(metric_rows(spark, folder), "minute-counts")
    begin = rows.agg(F.min("timestamp")).first()[0]
    before = Window.partitionBy("metric", "series_key").orderBy("at").rangeBetween(-windows * WINDOW_SECONDS, -1)
    total = F.coalesce(F.sum("count").over(before), F.lit(0))
    counted = rows.withColumn("at", F.unix_seconds("timestamp")).withColumn("total", total)
    full = F.col("at") >= F.unix_seconds(F.lit(begin).cast("timestamp")) + windows * WINDOW_SECONDS
    spikes = counted.where(full & (F.col("count") >= least) & (F.col("count") * windows > F.col("total") * times))
    return spikes.select("metric", "series_key", "timestamp", "count", (F.col("total") / windows).alias("baseline"))


HISTORY_SCHEMA = "metric string, series_key string, grain string, period_start timestamp, count long, peak_count long, peak_at timestamp, counted_to timestamp, day date"


def _period_totals(minutes: DataFrame) -> DataFrame:
    """Sums and peaks of minute counts per UTC hour and day."""
    begin = F.timestamp_seconds(F.unix_seconds("timestamp") - WINDOW_SECONDS)
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, begin).alias("period_start")) for g in ("hour", "day")]))
    peak = F.max(F.struct("count", (-F.unix_seconds("timestamp")).alias("before"))).alias("peak")
    periods = minutes.withColumn("p", grains).groupBy("metric", "series_key", "p.grain", "p.period_start").agg(F.sum("count").alias("count"), peak, F.max("counted_to").alias("counted_to"))
    return periods.select(
        "metric", "series_key", "grain", "period_start", "count",
        F.col("peak.count").alias("peak_count"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"), "counted_to", F.to_date("period_start").alias("day"),
    )


def traffic_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly and daily totals and peaks of all metrics, from the stream and the archive together.

    What each message and each archived file adds to a minute is kept under ``root`` and never expires. A run with the
    same ``root`` adds messages and files that are new, and computes anew only the days that they touch.
    """
    use_utc(spark)
    root = root or run_dir(spark, "traffic-history")
    rules = read_table(spark, folder, "agent_rules")
    streamed = jobs.access_metrics(spark, landed_messages(spark, folder), rules, f"{root}/streamed")["store"]
    backfill(spark, read_table(spark, folder, "log_archive"), rules, f"{root}/archived", f"{root}/rejects")
    parts = jobs.read_changes(spark, streamed), spark.read.schema(BACKFILL_SCHEMA).parquet(f"{root}/archived").where("file_name IS NOT NULL")
    day = F.to_date(F.timestamp_seconds(F.unix_seconds("timestamp") - WINDOW_SECONDS)).alias("day")
    streamed, archived = (part.select("metric", "series_key", "timestamp", "count", F.col("_metadata.file_modification_time").alias("counted_to"), day) for part in parts)
    counts = streamed.unionByName(archived).where("count > 0")

    table = f"{root}/history"
    history = read_if_exists(spark, table, HISTORY_SCHEMA)
    last = history.agg(F.max("counted_to")).first()[0] if history is not None else None
    if last is not None:
        # Files written at that very moment may have been missed, so their days are done again.
        days = counts.where(F.col("counted_to") >= F.lit(last)).select("day").distinct()
        counts = counts.join(days, "day", "left_semi")
    minutes = counts.groupBy("metric", "series_key", "timestamp").agg(F.sum("count").alias("count"), F.max("counted_to").alias("counted_to"))
    replace_partitions(spark, _period_totals(minutes), table, ("day",))
    return spark.read.schema(HISTORY_SCHEMA).parquet(table).drop("day", "counted_to")


def metric_store_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric and minute: seconds from the window's end to its first and its last write."""
    use_utc(spark)

    def lag(write):
        return (F.unix_micros(write) - F.unix_micros("window_end")) / 1_000_000

    commits = read_table(spark, folder, "window_commits").groupBy("metric", "window_end").agg(
        F.min("write_time").alias("first"), F.max("write_time").alias("last"),
        F.count("write_time").alias("writes"), F.count_if(F.col("write_time").isNull()).alias("failures"),
    )
    return commits.select("metric", F.col("window_end").alias("timestamp"), lag("first").alias("lag_s"), lag("last").alias("settled_s"), "writes", "failures")


def live_dashboard(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """All six panels at ``as_of``, from the store that the stream fills with the messages arrived by then.

    Called again with the same ``root`` and a later time, the stream goes on from its checkpoint.
    """
    use_utc(spark)
    now = instant_lit(as_of)
    store = stream_access_metrics(spark, folder, root, until=as_of)
    live = store.where((F.col("timestamp") <= now) & (now < F.col("expires_at"))).withColumnRenamed("timestamp", "stamp")
    latest = latest_rows(live).withColumn("as_of", now)
    return panels.shown_points(latest, read_table(spark, folder, "series_config"), read_table(spark, folder, "map_regions"), region_codes=False)
