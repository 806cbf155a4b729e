"""Streaming jobs run over a landed copy of the topic until it is consumed.

Each run gets its own folder under the shared checkpoint folder; the result
is read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.schemas import RECORD_COLUMNS
from logpulse.session import instant_lit, run_dir, use_utc
from logpulse.sources.messages import landed_messages
from logpulse.sources.tables import read_table
from logpulse.streaming import jobs


def log_stream_source(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every message once, decoded, as captured by a checkpointed stream."""
    use_utc(spark)
    root = root or run_dir(spark, "message-capture")
    jobs.capture_messages(landed_messages(spark, folder), f"{root}/messages", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages").select("topic", "topic_partition", "msg_offset", "arrival_time", "value")


def stream_access_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Records table written by the ingest stream (rejects go to its quarantine)."""
    use_utc(spark)
    root = root or run_dir(spark, "access-records")
    jobs.ingest_records(landed_messages(spark, folder), f"{root}/parsed", f"{root}/checkpoint")
    return jobs.read_records(spark, f"{root}/parsed").select("topic_partition", "msg_offset", *RECORD_COLUMNS)


def stream_access_metrics(spark: SparkSession, folder: str, root: str | None = None, until=None) -> DataFrame:
    """Store content after the metric stream has consumed the topic, or its messages that arrived by ``until``."""
    use_utc(spark)
    root = root or run_dir(spark, "access-metrics")
    rules = read_table(spark, folder, "agent_rules")
    messages = landed_messages(spark, folder)
    if until is not None:
        messages = messages.where(F.col("arrival_time") <= instant_lit(until))
    paths = jobs.access_metrics(spark, messages, rules, root)
    return jobs.read_store(spark, paths["store"])
