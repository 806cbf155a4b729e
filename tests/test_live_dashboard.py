"""The panels over the store that the stream fills."""

from pyspark.sql import functions as F

from logpulse.operators.metrics import metric_rows
from logpulse.plans.traffic import live_dashboard
from logpulse.sources.logs import message_records


def test_panels_show_what_the_stream_counted(spark, sf001):
    as_of = "2025-03-30 10:15:30"
    shown = {(r.panel, r.series_key): r["count"] for r in live_dashboard(spark, sf001).collect()}
    arrived = message_records(spark, sf001).where(F.col("arrival_time") <= as_of)
    counts = metric_rows(arrived, spark.read.parquet(f"{sf001}/agent_rules.parquet"))
    fresh = counts.where((F.col("timestamp") <= as_of) & (F.col("timestamp") >= F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 60 SECONDS")))
    fresh = {(r.metric, r.series_key): r["count"] for r in fresh.collect()}
    assert any(panel == "browsers" for panel, _ in shown)
    for panel in ("browsers", "os"):
        assert {k: n for k, n in shown.items() if k[0] == panel} == {k: n for k, n in fresh.items() if k[0] == panel}
    assert all(n == fresh.get(k, 0) for k, n in shown.items())


def test_no_messages_show_nothing(spark, sf0001):
    assert live_dashboard(spark, sf0001, as_of="2020-01-01T00:00:00Z").count() == 0
