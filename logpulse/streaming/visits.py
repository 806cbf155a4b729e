"""Visits counted while the log streams in.

A visit is a session window of a host's records: it grows as long as each record comes within
the pause after the one before. Once the stream has moved on so far that no record can join it, the visit
is written to the visits table and forgotten. Visits that may still grow are read from the
stream's checkpointed state, so the two together are all visits at any time, and a
stopped stream goes on where it was.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import STREAM_LATENESS_SECONDS
from logpulse.functions.endpoint import is_checkout, is_search
from logpulse.session import ensure_dir
from logpulse.streaming import jobs

PAUSE_SECONDS = 1800
VISIT_COLUMNS = ("host", "started_at", "ended_at", "requests", "searches", "checkouts", "entry_endpoint")
VISIT_SCHEMA = "host string, started_at timestamp, ended_at timestamp, requests long, searches long, checkouts long, entry_endpoint string"
FIRST = "struct<event_time: timestamp, arrival_time: timestamp, topic_partition: int, msg_offset: long, endpoint: string>"
#: A visit as the stream's state holds it: the group, then the aggregates in their order.
STATE = f"struct<host: string, session: struct<start: timestamp, end: timestamp>, requests: long, searches: long, checkouts: long, ended_at: timestamp, first: {FIRST}>"
#: A line dated later than this after its arrival would end all visits that the stream knows, so it is kept from it.
FAR_AHEAD = "INTERVAL 1 DAY"
#: What one task puts in order to join it to visits: a part of the records table of this size, then so many records of its hosts, about.
TASK_SIZE, TASK_RECORDS = "32m", 2_000_000


def visits_of(records: DataFrame, pause_s: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit, for batch and stream alike: no two records of a host over ``pause_s`` apart."""
    endpoint = F.col("endpoint")
    return records.groupBy("host", F.session_window("event_time", f"{pause_s} seconds").alias("session")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.coalesce(is_search(endpoint), F.lit(False))).alias("searches"),
        F.count_if(F.coalesce(is_checkout(endpoint), F.lit(False))).alias("checkouts"),
        F.max("event_time").alias("ended_at"),
        F.min(F.struct("event_time", "arrival_time", "topic_partition", "msg_offset", "endpoint")).alias("first"),
    )


def _rows(visits: DataFrame) -> DataFrame:
    return visits.withColumns({"started_at": F.col("first.event_time"), "entry_endpoint": F.col("first.endpoint")}).select(*VISIT_COLUMNS)


def stream_visits(spark: SparkSession, messages: DataFrame, root: str, available_now: bool = True, lateness_s: int = STREAM_LATENESS_SECONDS):
    """Parse messages and write each visit to ``root/visits`` once it is over."""
    jobs.use_rocksdb_state(spark)
    # A host that sends much of the traffic is put together within each task first.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    for folder in ("parsed", "visits"):
        ensure_dir(spark, f"{root}/{folder}")
    ingest = jobs.ingest_records(messages, f"{root}/parsed", f"{root}/checkpoints/ingest", available_now)
    parsed = spark.readStream.schema(jobs.parsed_messages(messages).schema).parquet(f"{root}/parsed")
    records = parsed.where("outcome = 'record'").where(f"event_time <= arrival_time + {FAR_AHEAD}")
    counted = _rows(visits_of(records.withWatermark("event_time", f"{lateness_s} seconds")))
    # The first run fixes for good to how many tasks hosts are dealt, so there must be enough of them for all that it finds.
    tasks = math.ceil(spark.read.schema(parsed.schema).parquet(f"{root}/parsed").count() / TASK_RECORDS)
    usual = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        for key, value in zip(usual, (str(max(tasks, int(usual["spark.sql.shuffle.partitions"]))), TASK_SIZE), strict=True):
            spark.conf.set(key, value)
        visits = jobs.append_stream(counted, f"{root}/visits", f"{root}/checkpoints/visits", available_now)
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    return ingest, visits


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits so far: those that are over, those that may still grow, and those of lines dated far ahead."""
    over = spark.read.schema(VISIT_SCHEMA).parquet(f"{root}/visits")
    state = spark.read.format("statestore").load(f"{root}/checkpoints/visits")
    growing = _rows(state.select(F.col("value").cast(STATE).alias("visit")).select("visit.*"))
    ahead = _rows(visits_of(jobs.read_records(spark, f"{root}/parsed").where(f"event_time > arrival_time + {FAR_AHEAD}")))
    return over.unionByName(growing).unionByName(ahead)
