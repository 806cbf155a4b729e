"""Streams equal batch, across micro-batches and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.operators.metrics import metric_rows, metric_rows_with_order_zeros
from logpulse.operators.parse import parse_lines, split_rejects
from logpulse.plans.live import MERGED_SCHEMA, merge_late
from logpulse.session import run_dir
from logpulse.sources.messages import message_lines, stream_messages
from logpulse.streaming import jobs
from logpulse.streaming.versions import VersionedTable
from tests.lines import BASE, T0, messages


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_metric_stream_resumes_and_equals_batch(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/log_messages.parquet")
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    root = run_dir(spark, "stream-resume")
    inbox = f"{root}/inbox"
    cut = msgs.agg(F.percentile_approx("arrival_time", 0.5)).first()[0]
    land(msgs.where(F.col("arrival_time") < cut), inbox)
    jobs.access_metrics(spark, stream_messages(spark, inbox), rules, f"{root}/job")
    land(msgs.where(F.col("arrival_time") >= cut), inbox)
    paths = jobs.access_metrics(spark, stream_messages(spark, inbox), rules, f"{root}/job")
    first = sorted(tuple(r) for r in jobs.read_store(spark, paths["store"]).collect())
    jobs.access_metrics(spark, stream_messages(spark, inbox), rules, f"{root}/job")
    again = sorted(tuple(r) for r in jobs.read_store(spark, paths["store"]).collect())
    assert again == first

    recs = split_rejects(parse_lines(message_lines(msgs), "line"))
    batch = metric_rows_with_order_zeros(metric_rows(recs, rules))
    stream = jobs.read_store(spark, paths["store"]).drop("expires_at")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
    quarantine = jobs.read_quarantine(spark, paths["parsed"]).count()
    records = jobs.read_records(spark, paths["parsed"]).count()
    assert quarantine + records == msgs.count()


def test_late_line_is_set_aside_and_merged(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    root = run_dir(spark, "stream-late")
    inbox, job = f"{root}/inbox", f"{root}/job"
    merged = VersionedTable(spark, f"{root}/merged", MERGED_SCHEMA)

    def run_and_merge():
        paths = jobs.access_metrics(spark, stream_messages(spark, inbox), rules, job, lateness_s=3600)
        merge_late(spark, rules, paths, merged)
        requests = merged.read().where("metric = 'requests'")
        return jobs.read_store(spark, paths["store"]).where("metric = 'requests'").count(), sorted((r.timestamp.hour, r["count"], r.late_count) for r in requests.collect())

    # The same line in time, an hour after its minute, and long after it.
    for hours, step in ((0, 1), (1, 53), (12, 1)):
        land(messages(spark, [BASE], start=T0 + dt.timedelta(hours=hours, seconds=step + 7)), inbox)
    assert run_and_merge() == (1, [(0, 3, 1)])
    assert run_and_merge() == (1, [(0, 3, 1)])


def test_record_stream_is_exactly_once(spark, sf001):
    from logpulse.plans import streams

    out = streams.stream_access_records(spark, sf001)
    batch = split_rejects(parse_lines(message_lines(spark.read.parquet(f"{sf001}/log_messages.parquet")), "line", keep=("topic_partition", "msg_offset")), keep=("topic_partition", "msg_offset"))
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0


def test_counting_keeps_no_state(spark, sf0001):
    msgs = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    rules = spark.read.parquet(f"{sf0001}/agent_rules.parquet")
    root = run_dir(spark, "stream-no-state")
    land(msgs, f"{root}/inbox")
    records = jobs.parsed_messages(stream_messages(spark, f"{root}/inbox")).where("outcome = 'record'")
    query = jobs.count_metrics(records, rules, f"{root}/store", f"{root}/checkpoint")
    progress = [p for p in query.recentProgress if p["numInputRows"] > 0][0]
    assert not progress["stateOperators"]
    assert jobs.read_store(spark, f"{root}/store").count() > 0


def test_line_dated_far_ahead_stops_nothing(spark, sf0001):
    rules = spark.read.parquet(f"{sf0001}/agent_rules.parquet")
    root = run_dir(spark, "stream-ahead")
    order = BASE.replace("/store/search?name=boots", "/store/checkout")
    land(messages(spark, [order, BASE.replace("2024", "9999")]), f"{root}/inbox")
    jobs.access_metrics(spark, stream_messages(spark, f"{root}/inbox"), rules, f"{root}/job")
    land(messages(spark, [order.replace("00:00:07", "00:03:07")]), f"{root}/inbox")
    paths = jobs.access_metrics(spark, stream_messages(spark, f"{root}/inbox"), rules, f"{root}/job")
    orders = jobs.read_store(spark, paths["store"]).where("metric = 'orders' and timestamp < '2024-01-01 00:06:00'")
    assert [r["count"] for r in orders.orderBy("timestamp").collect()] == [1, 0, 0, 1, 0]


def test_windows_counted_across_micro_batches_add_up(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/log_messages.parquet")
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    root = run_dir(spark, "stream-batches")
    inbox = f"{root}/inbox"
    # Three files in arrival order; one file per micro-batch, so windows spanning files are counted in several batches.
    cuts = msgs.agg(F.percentile_approx("arrival_time", [1 / 3, 2 / 3])).first()[0]
    t = F.col("arrival_time")
    for part in (t < cuts[0], (t >= cuts[0]) & (t < cuts[1]), t >= cuts[1]):
        land(msgs.where(part), inbox)
    paths = jobs.access_metrics(
        spark, stream_messages(spark, inbox, max_files_per_trigger=1), rules, f"{root}/job", record_files_per_trigger=1
    )
    changes = jobs.read_changes(spark, paths["store"])
    assert changes.groupBy("metric", "series_key", "timestamp").count().where("count > 1").count() > 0
    recs = split_rejects(parse_lines(message_lines(msgs), "line"))
    batch = metric_rows_with_order_zeros(metric_rows(recs, rules))
    stream = jobs.read_store(spark, paths["store"]).drop("expires_at")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_continuous_mode_counts_while_running(spark, sf0001):
    import time

    msgs = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    rules = spark.read.parquet(f"{sf0001}/agent_rules.parquet")
    recs = split_rejects(parse_lines(message_lines(msgs), "line"))
    expected = metric_rows_with_order_zeros(metric_rows(recs, rules)).count()
    root = run_dir(spark, "stream-continuous")
    land(msgs, f"{root}/inbox")
    paths = jobs.access_metrics(spark, stream_messages(spark, f"{root}/inbox"), rules, f"{root}/job", available_now=False)
    ingest, counting = paths["queries"]
    try:
        deadline = time.time() + 180
        while time.time() < deadline and jobs.read_store(spark, paths["store"]).count() < expected:
            time.sleep(2)
    finally:
        ingest.stop()
        counting.stop()
    assert jobs.read_store(spark, paths["store"]).count() == expected


def test_stop_while_running_then_resume_equals_batch(spark, sf001):
    import time

    msgs = spark.read.parquet(f"{sf001}/log_messages.parquet")
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    root = run_dir(spark, "stream-stop")
    inbox = f"{root}/inbox"
    cuts = msgs.agg(F.percentile_approx("arrival_time", [0.25, 0.5, 0.75])).first()[0]
    t = F.col("arrival_time")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = msgs
        if lo is not None:
            part = part.where(t >= lo)
        if hi is not None:
            part = part.where(t < hi)
        land(part, inbox)
    source = stream_messages(spark, inbox, max_files_per_trigger=1)
    paths = jobs.access_metrics(spark, source, rules, f"{root}/job", available_now=False, record_files_per_trigger=1)
    ingest, counting = paths["queries"]
    deadline = time.time() + 120
    while time.time() < deadline and not [p for p in counting.recentProgress if p["numInputRows"] > 0]:
        time.sleep(0.5)
    ingest.stop()
    counting.stop()
    paths = jobs.access_metrics(spark, stream_messages(spark, inbox, max_files_per_trigger=1), rules, f"{root}/job")
    recs = split_rejects(parse_lines(message_lines(msgs), "line"))
    batch = metric_rows_with_order_zeros(metric_rows(recs, rules))
    stream = jobs.read_store(spark, paths["store"]).drop("expires_at")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
