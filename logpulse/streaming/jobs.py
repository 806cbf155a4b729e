"""The continuous jobs.

* ``capture_messages`` -- topic to a message table, every message once.
* ``ingest_records``   -- messages to a table of records, with rejected lines and, if asked for, late ones set aside.
* ``count_metrics``    -- records to the six per-minute metrics.
* ``access_metrics``   -- the whole pipeline.

Counting keeps no state. Each micro-batch appends what its own records add to
each count, in which minute's window and by when they had arrived, and the sum of
these changes is the store. So a line is counted however late it comes, a line dated far
ahead disturbs no other, and the store can be read as it was at any earlier time.
Every record also adds a 0 to the orders of its minute: zero orders are in the store as soon as the minute is.

Offsets are checkpointed and sinks are exactly once, so a restart neither loses nor
repeats a line. With ``available_now=True`` a run consumes what is there and
stops (replays, backfills, tests); otherwise it runs every ``TRIGGER_INTERVAL``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import ARRIVAL_SECONDS, RETENTION_SECONDS, TRIGGER_INTERVAL, WINDOW_SECONDS
from logpulse.functions.agents import with_families
from logpulse.operators.metrics import ORDER_KEY, metric_pairs, metric_rows_with_order_zeros
from logpulse.operators.parse import parse_lines
from logpulse.operators.windows import window_end
from logpulse.schemas import RECORD_COLUMNS
from logpulse.session import ensure_dir, write_side_by_side
from logpulse.sources.messages import decode_value

RECORD_KEEP = ("topic_partition", "msg_offset", "arrival_time")
CHANGE_KEY = ("metric", "series_key", "timestamp", "arrived_by")
CHANGE_SCHEMA = "metric string, series_key string, timestamp timestamp, arrived_by timestamp, count long"
OUTCOMES = ("record", "reject", "late")
#: Records in a file at most, so that tasks can share the records of a long log.
FILE_RECORDS = 500_000
#: Rows that a task reads before it adds them up, and sums that it keeps open.
SUM_ROWS = 100_000


def _trigger(writer, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=TRIGGER_INTERVAL)


def _finish(query, available_now: bool):
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_stream(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool, keep: str | None = None):
    """Append a stream's rows to a table, each once. With ``keep`` (such as ``2h``) the table forgets files written longer ago."""
    writer = rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    if keep:
        writer = writer.option("retention", keep)
    return _finish(_trigger(writer.outputMode("append"), available_now).start(), available_now)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB with changelog checkpoints.

    Hours of visits and of seen lines stay off the JVM heap, and each
    micro-batch checkpoints only the changed keys.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def capture_messages(messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Decoded messages (key dropped) appended to ``out_dir``."""
    rows = messages.select(
        "topic", "topic_partition", "msg_offset", "arrival_time", decode_value(F.col("msg_value")).alias("value")
    )
    return append_stream(rows, out_dir, checkpoint, available_now)


def parsed_messages(messages: DataFrame, lateness_s: int | None = None) -> DataFrame:
    """Messages parsed, with ``outcome``: ``record``, ``reject`` or ``late``.

    A record is late if it arrived more than ``lateness_s`` after the end of its minute; without a limit none is.
    """
    lines = messages.select(*RECORD_KEEP, decode_value(F.col("msg_value")).alias("line"))
    outcome = F.when(F.col("reject_reason").isNotNull(), F.lit("reject"))
    if lateness_s is not None:
        outcome = outcome.when(F.col("arrival_time") > window_end(F.col("event_time")) + F.make_dt_interval(secs=F.lit(lateness_s)), F.lit("late"))
    return parse_lines(lines, "line", keep=RECORD_KEEP).withColumn("outcome", outcome.otherwise(F.lit("record")))


def ingest_records(messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, lateness_s: int | None = None):
    """Parse messages into ``out_dir``, one folder for each outcome. Only rejects keep their raw line; a record's fields hold all of it."""
    write_side_by_side(messages.sparkSession, len(OUTCOMES))
    parsed = parsed_messages(messages, lateness_s)
    writer = (
        parsed.withColumn("raw", F.when(F.col("outcome") == "reject", F.col("raw"))).writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", FILE_RECORDS)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return _finish(_trigger(writer, available_now).start(), available_now)


def read_records(spark: SparkSession, parsed_dir: str, outcome: str = "record") -> DataFrame:
    """The records table written by ``ingest_records`` (batch read), or its late lines."""
    return spark.read.parquet(parsed_dir).where(F.col("outcome") == outcome).select(*RECORD_KEEP, *RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, parsed_dir: str) -> DataFrame:
    """The quarantined lines written by ``ingest_records`` (batch read)."""
    return spark.read.parquet(parsed_dir).where(F.col("outcome") == "reject").select(*RECORD_KEEP, "raw", "reject_reason")


def _sums(batches):
    """Counts of equal keys added up, within each task, which holds a bounded number of rows."""
    held, rows = [], 0

    def summed():
        table = pa.Table.from_batches(held).group_by(list(CHANGE_KEY)).aggregate([("count", "sum")])
        return table.select([*CHANGE_KEY, "count_sum"]).rename_columns([*CHANGE_KEY, "count"]).cast(held[0].schema).to_batches()

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SUM_ROWS:
            held, rows = summed(), 0
            if sum(map(len, held)) >= SUM_ROWS:
                yield from held
                held = []
    if held:
        yield from summed()


def count_changes(records: DataFrame, rules: DataFrame) -> DataFrame:
    """What these records add to each count of the six metrics; works on a stream without any state.

    ``arrived_by`` is the end of the half minute in which they arrived. Records without a checkout add 0 to orders.
    """
    classified = with_families(records, rules)
    micros = F.unix_micros("arrival_time")
    events = classified.select(
        window_end(F.col("event_time"), WINDOW_SECONDS).alias("timestamp"),
        F.timestamp_micros(micros + F.pmod(-micros, F.lit(ARRIVAL_SECONDS * 1_000_000))).alias("arrived_by"),
        F.explode(F.array(*metric_pairs(classified))).alias("e"),
    )
    counted = F.col("e.series_key").isNotNull()
    return events.where(counted | (F.col("e.metric") == "orders")).select(
        "e.metric", F.coalesce("e.series_key", F.lit(ORDER_KEY)).alias("series_key"), "timestamp", "arrived_by", counted.cast("long").alias("count")
    ).mapInArrow(_sums, CHANGE_SCHEMA)


def count_metrics(records: DataFrame, rules: DataFrame, store: str, checkpoint: str, available_now: bool = True, keep: str | None = None):
    """Append the changes that a stream of records makes to the store; for ``keep`` see ``append_stream``."""
    return append_stream(count_changes(records, rules), store, checkpoint, available_now, keep)


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """All changes in the store, from batches that were completed."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(store)


def store_rows(changes: DataFrame, retention_s: int = RETENTION_SECONDS, first_order: int | None = None) -> DataFrame:
    """The store's content: metric, series_key, timestamp, count and expires_at (window end plus retention).

    Orders start with the first checkout (see ``order_series``) and have a 0 for each minute without one.
    """
    sums = changes.groupBy("metric", "series_key", "timestamp").agg(F.sum("count").alias("count"))
    rows = metric_rows_with_order_zeros(sums, first_order=first_order)
    return rows.withColumn("expires_at", F.col("timestamp") + F.make_dt_interval(secs=F.lit(retention_s)))


def read_store(spark: SparkSession, store: str, retention_s: int = RETENTION_SECONDS) -> DataFrame:
    """Store content; readers at a given time filter on ``expires_at``."""
    return store_rows(read_changes(spark, store), retention_s)


def access_metrics(
    spark: SparkSession,
    messages: DataFrame,
    rules: DataFrame,
    root: str,
    available_now: bool = True,
    lateness_s: int | None = None,
    record_files_per_trigger: int | None = None,
    keep: str | None = None,
) -> dict:
    """Run ingest and counting under ``root``; returns the folders used.

    ``root/parsed`` holds records, rejects and late lines, ``root/store`` the
    changes of the counts, ``root/checkpoints`` both queries' offsets. Late lines are set aside, not counted.
    ``record_files_per_trigger`` caps the record files each counting micro-batch takes; for ``keep`` see ``count_metrics``.
    """
    paths = {"parsed": f"{root}/parsed", "store": f"{root}/store"}
    for folder in paths.values():
        ensure_dir(spark, folder)
    ingest = ingest_records(messages, paths["parsed"], f"{root}/checkpoints/ingest", available_now, lateness_s)
    reader = spark.readStream.schema(parsed_messages(messages).schema)
    if record_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(record_files_per_trigger))
    records = reader.parquet(paths["parsed"]).where(F.col("outcome") == "record")
    counting = count_metrics(records, rules, paths["store"], f"{root}/checkpoints/count", available_now, keep)
    if not available_now:
        paths["queries"] = (ingest, counting)
    return paths
