"""Publishing access records as plain log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import TOPIC
from logpulse.functions.pseudonym import hide_field, hide_user_ids
from logpulse.functions.render import format_line
from logpulse.session import run_dir, stage_table, use_utc
from logpulse.sources.logs import message_records


def export_lines(records: DataFrame, out_dir: str) -> None:
    """Write one UTF-8 line per record (newline-terminated, no header) as text files."""
    records.select(format_line().alias("value")).write.mode("overwrite").text(out_dir)


def publish_lines(records: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Publish one unkeyed message per record (needs the Spark Kafka connector)."""
    (
        records.select(format_line().alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def log_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the accepted records of ``log_messages`` to text files; returns the written lines."""
    use_utc(spark)
    out_dir = out_dir or f"{run_dir(spark, 'log-export')}/lines"
    export_lines(message_records(spark, folder), out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def anonymous_records(records: DataFrame, secret: str) -> DataFrame:
    """Records with pseudonyms for addresses and user ids, also for those inside URLs."""
    fields = {name: hide_field(F.col(name), secret) for name in ("host", "client_id", "user_id")}
    return records.withColumns(fields | {name: hide_user_ids(F.col(name), secret) for name in ("endpoint", "user_agent")})


def anonymous_log_export(spark: SparkSession, folder: str, out_dir: str | None = None, secret: str = "for trials only") -> DataFrame:
    """Export the log for others to analyse, without addresses and user ids; returns its records.

    Equal values get equal pseudonyms, so visits and counts stay as they are. Give a ``secret`` of your own for
    any real export, and the same one again for exports that belong together. ``out_dir`` gets a Parquet table with
    one log line per row: an agent may hold a line feed, which would break a line of a text file in two.
    """
    use_utc(spark)
    out_dir = out_dir or f"{run_dir(spark, 'anonymous-log')}/lines"
    records = stage_table(anonymous_records(message_records(spark, folder), secret), "anonymous-records")
    records.select("topic_partition", "msg_offset", format_line().alias("line")).write.mode("overwrite").parquet(out_dir)
    return records.drop("arrival_time", "date_time")
