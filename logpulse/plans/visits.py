"""Visits: each host's requests, cut where it paused for long.

Log lines carry no session id, so a visitor is a host. Its requests are first
joined within each hour, into at most two pieces with a pause of half an hour, and
only those pieces are put in order per host; a host that sends much of the
traffic is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.endpoint import SEARCH_PATH, is_checkout, is_search, path_of, query_param
from logpulse.session import run_dir, stage_table, use_utc
from logpulse.sources.logs import message_records
from logpulse.sources.messages import landed_messages
from logpulse.streaming.visits import PAUSE_SECONDS, read_visits, stream_visits


def _run_start(begins: str, ends: str, within: list[str], pause_s: int):
    """Start of the run that a row belongs to: rows of ``within`` no more than ``pause_s`` apart."""
    order = Window.partitionBy(*within).orderBy(begins)
    gap = F.unix_micros(begins) - F.unix_micros(F.lag(ends).over(order))
    return F.when(gap.isNull() | (gap > pause_s * 1_000_000), F.col(begins))


def visit_pieces(records: DataFrame, pause_s: int = PAUSE_SECONDS) -> DataFrame:
    """Records counted per host, moment and search word, with ``piece``: the start of their run within the hour."""
    endpoint = F.col("endpoint")
    word = F.when(path_of(endpoint) == SEARCH_PATH, query_param(endpoint, "name"))
    first = F.struct("event_time", "arrival_time", "topic_partition", "msg_offset", "endpoint")
    moments = records.groupBy("host", "event_time", word.alias("keyword")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.coalesce(is_search(endpoint), F.lit(False))).alias("searches"),
        F.count_if(F.coalesce(is_checkout(endpoint), F.lit(False))).alias("checkouts"),
        F.min(first).alias("first"),
    )
    moments = moments.withColumn("hour", F.date_trunc("hour", "event_time"))
    order = Window.partitionBy("host", "hour").orderBy("event_time")
    starts = moments.withColumn("start", _run_start("event_time", "event_time", ["host", "hour"], pause_s))
    return starts.withColumn("piece", F.max("start").over(order)).drop("start", "hour")


def joined_visits(pieces: DataFrame, pause_s: int = PAUSE_SECONDS) -> DataFrame:
    """One row per piece, with ``started_at``, the start of its visit."""
    rows = pieces.groupBy("host", "piece").agg(
        F.max("event_time").alias("piece_end"),
        F.max(F.when(F.col("checkouts") > 0, F.col("event_time"))).alias("last_checkout"),
        *[F.sum(c).alias(c) for c in ("requests", "searches", "checkouts")],
        F.min("first").alias("first"),
    )
    starts = rows.withColumn("start", _run_start("piece", "piece_end", ["host"], pause_s))
    order = Window.partitionBy("host").orderBy("piece")
    return starts.withColumn("started_at", F.max("start").over(order)).drop("start")


def in_visits(records: DataFrame, pause_s: int = PAUSE_SECONDS) -> DataFrame:
    """Every record with ``piece``, the start of its run within the hour, and ``started_at``, the start of its visit."""
    hourly = records.withColumn("hour", F.date_trunc("hour", "event_time"))
    starts = hourly.withColumn("start", _run_start("event_time", "event_time", ["host", "hour"], pause_s))
    order = Window.partitionBy("host", "hour").orderBy("event_time")
    placed = stage_table(starts.withColumn("piece", F.max("start").over(order)).drop("start", "hour"), "visit-records")
    pieces = placed.groupBy("host", "piece").agg(F.max("event_time").alias("piece_end"))
    pieces = pieces.withColumn("start", _run_start("piece", "piece_end", ["host"], pause_s))
    started = F.max("start").over(Window.partitionBy("host").orderBy("piece"))
    return placed.join(pieces.select("host", "piece", started.alias("started_at")), ["host", "piece"])


def visit_sessions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per visit: length, entry page, requests, searches and checkouts.

    A visit ends when its host sends nothing for more than 30 minutes of log time. The log is read as a stream;
    called again with the same ``root``, the job goes on with the messages that are new.
    """
    use_utc(spark)
    root = root or run_dir(spark, "visits")
    stream_visits(spark, landed_messages(spark, folder), root)
    return read_visits(spark, root)


def keyword_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per search word: visits that searched for it, and those that checked out at or after that search."""
    use_utc(spark)
    pieces = stage_table(visit_pieces(message_records(spark, folder)), "visit-pieces")
    visits = joined_visits(pieces)
    searched = pieces.where(F.col("keyword").isNotNull()).groupBy("host", "piece", "keyword").agg(F.min("event_time").alias("searched_at"))
    ends = visits.groupBy("host", "started_at").agg(F.max("last_checkout").alias("checkout_at"))
    per_visit = (
        searched.join(visits.select("host", "piece", "started_at"), ["host", "piece"])
        .groupBy("host", "started_at", "keyword")
        .agg(F.min("searched_at").alias("searched_at"))
        .join(ends, ["host", "started_at"])
    )
    bought = F.coalesce(F.col("checkout_at") >= F.col("searched_at"), F.lit(False))
    return per_visit.groupBy("keyword").agg(F.count("*").alias("visits"), F.count_if(bought).alias("converted"))
