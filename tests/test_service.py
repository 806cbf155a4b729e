"""The continuous job: live table, panel history, and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.plans.live import live_panel_history
from logpulse.plans.traffic import live_dashboard
from logpulse.session import run_dir
from logpulse.sources.messages import stream_messages
from logpulse.streaming import jobs
from logpulse.streaming.panel_history import panel_history
from logpulse.streaming.service import keep_running, live_table
from logpulse.streaming.versions import VersionedTable

DIMENSIONS = ("agent_rules", "series_config", "map_regions")


def test_history_shows_what_the_dashboard_shows(spark, sf0001):
    history = live_panel_history(spark, sf0001).cache()
    polls = [r[0] for r in history.select("polled_at").distinct().orderBy("polled_at").collect()]
    assert all(p.second == 30 and p.microsecond == 0 for p in polls)
    for poll in (polls[0], polls[len(polls) // 2], polls[-1]):
        shown = live_dashboard(spark, sf0001, as_of=poll.replace(tzinfo=dt.timezone.utc)).collect()
        assert sorted(history.where(F.col("polled_at") == F.lit(poll)).drop("polled_at").collect()) == sorted(shown)


def test_stops_and_restarts_leave_the_same_history_and_live_table(spark, sf0001):
    msgs = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    dims = [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in DIMENSIONS]
    root = run_dir(spark, "service-test")
    cut = msgs.agg(F.percentile_approx("arrival_time", 0.5)).first()[0]
    for part in (F.col("arrival_time") < cut, F.col("arrival_time") >= cut):
        msgs.where(part).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        while True:
            keep_running(spark, stream_messages(spark, f"{root}/inbox"), *dims, f"{root}/job", rounds=1, every_s=8)
            counted = jobs.read_changes(spark, f"{root}/job/store").where("metric = 'requests'").agg(F.sum("count")).first()[0]
            if counted == spark.read.parquet(f"{root}/job/parsed").where("outcome = 'record'").count():
                break
    keep_running(spark, stream_messages(spark, f"{root}/inbox"), *dims, f"{root}/job", rounds=1, every_s=1)
    points = panel_history(spark, f"{root}/job").read()
    at_once = live_panel_history(spark, sf0001)
    assert points.exceptAll(at_once).count() == 0 and at_once.exceptAll(points).count() == 0

    live, store = live_table(spark, f"{root}/job").read(), jobs.read_store(spark, f"{root}/job/store")
    newest = jobs.read_changes(spark, f"{root}/job/store").agg(F.max("arrived_by")).first()[0]
    expected = store.where(F.col("expires_at") > F.lit(newest))
    assert 0 < live.count() == expected.count() < store.count() and live.exceptAll(expected).count() == 0
    assert live.where("metric = 'orders' and count = 0").count() > 0


def test_readers_keep_their_version(spark):
    table = VersionedTable(spark, run_dir(spark, "versions-test"), "id long")
    assert table.read().count() == 0
    table.replace(spark.range(3), upto=3)
    reader = table.read()
    table.replace(spark.range(5))
    assert reader.count() == 3 and table.read().count() == 5
    table.append(spark.range(2), upto=9)
    assert table.read().count() == 7 and table.manifest()["notes"] == {"upto": 9}
    again = VersionedTable(spark, table.root, "id long")
    again.replace(spark.range(1))
    assert again.read().count() == 1 and again.manifest()["version"] == 4
