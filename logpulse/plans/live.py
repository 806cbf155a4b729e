"""Jobs around the running stream: the panels' history, and late lines merged afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import RETRY_CLOCK_SECONDS, STREAM_LATENESS_SECONDS
from logpulse.operators.parse import parse_lines
from logpulse.schemas import METRIC_ROW_SCHEMA
from logpulse.session import ensure_dir, run_dir, use_utc
from logpulse.sources.messages import decode_value, landed_messages
from logpulse.sources.tables import read_table
from logpulse.streaming import jobs
from logpulse.streaming.panel_history import append_polls, panel_history
from logpulse.streaming.versions import VersionedTable

LATE_AFTER_SECONDS = 60
MERGED_SCHEMA = "metric string, series_key string, timestamp timestamp, count long, late_count long"


def live_panel_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All points that the six panels showed, one poll a minute while messages arrived.

    Called again with the same ``root``, it reads only new messages and appends only new polls.
    """
    use_utc(spark)
    root = root or run_dir(spark, "panel-history")
    paths = jobs.access_metrics(spark, landed_messages(spark, folder), read_table(spark, folder, "agent_rules"), root)
    history = panel_history(spark, root)
    arrived = spark.read.schema("arrival_time timestamp, outcome string").parquet(paths["parsed"])
    span = arrived.agg(*[F.unix_micros(f("arrival_time")) for f in (F.min, F.max)]).first()
    if span[0] is not None:
        first, last = (dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=t) for t in span)
        append_polls(history, jobs.read_changes(spark, paths["store"]), read_table(spark, folder, "series_config"), read_table(spark, folder, "map_regions"), first, last)
    return history.read()


def merge_late(spark: SparkSession, rules: DataFrame, paths: dict, merged: VersionedTable) -> None:
    """Put the complete counts, those of late lines included, in place of what ``merged`` held.

    Late lines are counted from their own table and never added to the published counts, so merging twice changes nothing.
    """
    late = jobs.count_changes(jobs.read_records(spark, paths["parsed"], "late"), rules)
    both = jobs.read_changes(spark, paths["store"]).withColumn("late_count", F.lit(0)).unionByName(late.withColumn("late_count", F.col("count")))
    sums = both.groupBy("metric", "series_key", "timestamp").agg(F.sum("count").alias("count"), F.sum("late_count").cast("long").alias("late_count"))
    merged.replace(sums.where("count > 0"))


def late_line_merge(spark: SparkSession, folder: str, lateness_s: int = LATE_AFTER_SECONDS, root: str | None = None) -> DataFrame:
    """Complete counts of all metrics per minute, and how many of them came too late for the first publication.

    The stream publishes counts without lines that arrive over ``lateness_s`` after their minute; those are set aside and merged afterwards.
    """
    use_utc(spark)
    root = root or run_dir(spark, "late-lines")
    rules = read_table(spark, folder, "agent_rules")
    paths = jobs.access_metrics(spark, landed_messages(spark, folder), rules, root, lateness_s=lateness_s)
    merged = VersionedTable(spark, f"{root}/merged", MERGED_SCHEMA)
    merge_late(spark, rules, paths, merged)
    return merged.read()


def requests_once(messages: DataFrame, lateness_s: int = STREAM_LATENESS_SECONDS) -> DataFrame:
    """Accepted records of a message stream, with repeated deliveries of the same bytes left out.

    Equal bytes have equal log times, so a line is forgotten when the stream has moved ``lateness_s`` past its time. A line dated
    over an hour after its arrival would have others forgotten too early; it is remembered by its arrival instead, so its repeats may count.
    """
    lines = messages.select(*jobs.RECORD_KEEP, F.sha2("msg_value", 256).alias("digest"), decode_value(F.col("msg_value")).alias("line"))
    records = parse_lines(lines, "line", keep=(*jobs.RECORD_KEEP, "digest")).where("reject_reason IS NULL")
    seen_at = F.least("event_time", F.col("arrival_time") + F.make_dt_interval(secs=F.lit(RETRY_CLOCK_SECONDS)))
    return records.withColumn("seen_at", seen_at).withWatermark("seen_at", f"{lateness_s} seconds").dropDuplicates(["seen_at", "digest"])


def metrics_without_retries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The six metrics per minute with each request counted once, however often its line was delivered.

    Called again with the same ``root``, it reads only new messages and still knows the lines seen before.
    """
    use_utc(spark)
    jobs.use_rocksdb_state(spark)
    root = root or run_dir(spark, "requests-once")
    ensure_dir(spark, f"{root}/store")
    jobs.count_metrics(requests_once(landed_messages(spark, folder)), read_table(spark, folder, "agent_rules"), f"{root}/store", f"{root}/checkpoint")
    return jobs.read_store(spark, f"{root}/store").where("count > 0").select(*METRIC_ROW_SCHEMA.names)
