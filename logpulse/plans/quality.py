"""Input-quality reports over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.session import stage_table, use_utc
from logpulse.sources.logs import message_records, parsed_messages
from logpulse.sources.messages import read_messages
from logpulse.sources.tables import table_path


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per arrival hour and reason, with the hour's message count."""
    use_utc(spark)
    parsed = parsed_messages(spark, folder)
    per_reason = parsed.groupBy(F.date_trunc("hour", "arrival_time").alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    hour = Window.partitionBy("hour")
    return (
        per_reason.withColumn("messages", F.sum("rejected").over(hour))
        .where(F.col("reject_reason").isNotNull())
        .select("hour", "reject_reason", "rejected", "messages")
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once, with where each first appeared.

    Values are compared as bytes. The first copy is the earliest arrival,
    ties to the smaller partition, then offset. Hashes are counted first, so
    only values whose hash occurs again are grouped in full.
    """
    use_utc(spark)
    msgs = read_messages(spark, table_path(folder, "log_messages")).where(F.col("msg_value").isNotNull())
    first = F.min(F.struct("arrival_time", "topic_partition", "msg_offset")).alias("f")
    again = msgs.groupBy(F.xxhash64("msg_value").alias("_hash")).count().where("count > 1").select("_hash")
    suspects = msgs.withColumn("_hash", F.xxhash64("msg_value")).join(again, "_hash", "left_semi")
    grouped = suspects.groupBy("msg_value").agg(
        F.count(F.lit(1)).alias("copies"), first, F.max("arrival_time").alias("last_arrival")
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("f.topic_partition").alias("first_partition"),
        F.col("f.msg_offset").alias("first_offset"),
        "copies",
        F.col("f.arrival_time").alias("first_arrival"),
        "last_arrival",
    )


def _earlier_maximum(latest: DataFrame, at: str, value: str, widths: list[int]) -> DataFrame:
    """Per ``at`` (long, one row each): the greatest ``value`` of all rows with a smaller ``at``.

    A running maximum inside buckets of the first width, joined with that of
    the buckets before, which is found the same way with the next width; so
    no task holds more than one bucket.
    """
    if not widths:
        before = Window.orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        return latest.select(at, F.max(value).over(before).alias("earlier"))
    bucket = f"{at}_bucket"
    dealt = latest.select(at, value, F.floor(F.col(at) / F.lit(widths[0])).alias(bucket))
    buckets = dealt.groupBy(bucket).agg(F.max(value).alias(value))
    before = _earlier_maximum(buckets, bucket, value, widths[1:])
    inside = Window.partitionBy(bucket).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    both = dealt.withColumn("_inside", F.max(value).over(inside)).join(before, bucket)
    return both.select(at, F.greatest("_inside", "earlier").alias("earlier"))


def late_lines(records: DataFrame, lateness_s: int = 7200) -> DataFrame:
    """Records an event-time stream with ``lateness_s`` allowed lateness would drop.

    ``W`` is the greatest event time among records that arrived strictly
    earlier; a record is late when ``event_time < W - lateness``. Records are
    first reduced to one maximum per arrival instant, then ``W`` is found
    within each second, hour and the whole. Callers should pass a
    materialised input (``late_line_report`` stages the four columns it
    needs) rather than one that parses the log text again per read.
    """
    arrived = records.withColumn("_at", F.unix_micros("arrival_time"))
    latest = arrived.groupBy("_at").agg(F.max("event_time").alias("_latest"))
    joined = arrived.join(_earlier_maximum(latest, "_at", "_latest", [1_000_000, 3600]), "_at")
    mark = F.col("earlier") - F.make_dt_interval(secs=F.lit(lateness_s))
    return joined.where(F.col("event_time") < mark).select(
        "topic_partition",
        "msg_offset",
        "event_time",
        "arrival_time",
        mark.alias("watermark"),
        (F.unix_seconds("earlier") - F.unix_seconds("event_time")).alias("lateness_s"),
    )


def late_line_report(spark: SparkSession, folder: str, lateness_s: int = 7200) -> DataFrame:
    """Records that arrived later than ``lateness_s`` behind the event time already seen.

    The parse runs once: the four columns the report needs (about 32 bytes a
    record) are staged as a table in the shared checkpoint folder, which is
    far cheaper than parsing the log text a second time.
    """
    use_utc(spark)
    cols = ("topic_partition", "msg_offset", "event_time", "arrival_time")
    records = stage_table(message_records(spark, folder).select(*cols), "late-lines-input")
    return late_lines(records, lateness_s)
