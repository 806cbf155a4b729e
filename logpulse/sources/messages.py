"""The access-log message source, batch or stream.

A message carries an unused key and one UTF-8 log line as its value. The same
downstream code reads a landed Parquet copy of the topic, a live Kafka topic or
a folder that grows file by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import TOPIC
from logpulse.schemas import MESSAGE_SCHEMA
from logpulse.session import task_slots
from logpulse.sources.tables import spread


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed messages (Parquet with ``MESSAGE_SCHEMA``)."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def stream_messages(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Stream landed message files from a folder, oldest file first.

    The schema is declared, never inferred. A checkpointed query resumes after
    the last file it committed. A landed file is read by one task, so
    ``spread_to`` deals each micro-batch out to that many tasks before the
    parse, by the messages' positions; a topic with many partitions needs none.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(spread_to, "topic_partition", "msg_offset") if spread_to else stream


def landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``log_messages``, a file or a folder of files among other tables.

    It is named by a pattern, which lets a job resume with new messages from another folder.
    """
    return stream_messages(spark, f"{folder.rstrip('/')}/log_messages.*", spread_to=task_slots(spark))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC) -> DataFrame:
    """Subscribe to the topic from the earliest offsets.

    Kafka's columns are renamed to ``MESSAGE_SCHEMA`` so the rest of the job is
    the same as for landed files. Needs the Spark Kafka connector on the
    classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def decode_value(value: Column) -> Column:
    """UTF-8 text of a message value; each invalid byte becomes U+FFFD.

    ``try_validate_utf8`` keeps valid values as they are; only invalid ones
    take the slower, replacing path.
    """
    text = F.try_validate_utf8(value.cast("string"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(text, F.make_valid_utf8(value.cast("string")))
    )


def message_lines(messages: DataFrame) -> DataFrame:
    """Each message's position, arrival time and decoded line; the key is dropped."""
    return messages.select(
        "topic_partition",
        "msg_offset",
        "arrival_time",
        decode_value(F.col("msg_value")).alias("line"),
    )
