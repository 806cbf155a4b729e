"""Histories that add up: parts in any order, repeated runs and restarts give the rows of one run over everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.plans.live import metrics_without_retries
from logpulse.plans.oracles import reference_sql
from logpulse.plans.traffic import traffic_history
from logpulse.plans.visitors import visitor_history, visitors_between
from logpulse.plans.visits import visit_sessions
from logpulse.session import run_dir
from logpulse.sources.logs import message_records
from tests.compare import duckdb_rows, rows_multiset
from tests.lines import BASE, T0, messages

HALF = "arrival_time < '2025-03-30 06:00:00'"


@pytest.fixture(scope="module")
def halves(spark, sf0001):
    """Two folders of tables: each has half of the messages and of the archived files."""
    root = run_dir(spark, "halves")
    msgs, archive = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("log_messages", "log_archive"))
    for name, keep in (("a", True), ("b", False)):
        msgs.where(F.expr(HALF) == keep).write.parquet(f"{root}/{name}/log_messages.parquet")
        archive.where((F.crc32("file_name") % 2 == 0) == keep).write.parquet(f"{root}/{name}/log_archive.parquet")
        spark.read.parquet(f"{sf0001}/agent_rules.parquet").write.parquet(f"{root}/{name}/agent_rules.parquet")
    return f"{root}/a", f"{root}/b"


@pytest.mark.parametrize("job", [traffic_history, visit_sessions, metrics_without_retries])
def test_halves_add_up_and_repeats_change_nothing(spark, sf0001, halves, job):
    whole = rows_multiset(job(spark, sf0001).collect())
    root = run_dir(spark, "halves-job")
    job(spark, halves[0], root).collect()
    assert rows_multiset(job(spark, halves[1], root).collect()) == whole
    assert rows_multiset(job(spark, halves[1], root).collect()) == whole


def test_visits_are_written_once_they_are_over(spark, sf0001, halves):
    root = run_dir(spark, "visits-over")
    visit_sessions(spark, halves[0], root)
    over = spark.read.parquet(f"{root}/visits")
    newest = message_records(spark, halves[0]).agg(F.max("event_time")).first()[0]
    assert 0 < over.count() and over.agg(F.max("ended_at")).first()[0] < newest - dt.timedelta(hours=6)


def test_visitors_are_near_the_exact_numbers(spark, sf001):
    _, exact = duckdb_rows(sf001, reference_sql("exact_visitors.part"))
    exact = {row[:3]: row[3] for row in rows_multiset(exact)}
    got = {row[:3]: row[3] for row in rows_multiset(visitor_history(spark, sf001).select("grain", "period_start", "country_code", "visitors").collect())}
    assert set(got) == set(exact) and all(abs(got[k] / n - 1) < 0.05 for k, n in exact.items())


def test_visitors_of_any_span_from_merged_sketches(spark, sf0001, halves):
    table = f"{run_dir(spark, 'visitors-test')}/minutes"
    for folder in (*halves, halves[0]):
        visitor_history(spark, folder, table)
    start, end = "2025-03-29T22:17:00Z", "2025-03-30T09:41:00Z"
    got = {r.country_code: r.visitors for r in visitors_between(spark, table, start, end).collect()}
    archived = spark.read.parquet(f"{sf0001}/log_archive.parquet")
    from logpulse.plans.store_jobs import archive_parse

    records = message_records(spark, sf0001).select("country_code", "host", "event_time").unionByName(archive_parse(archived).where("reject_reason IS NULL").select("country_code", "host", "event_time"))
    within = records.where("event_time >= '2025-03-29 22:17:00' AND event_time < '2025-03-30 09:41:00'")
    exact = {r.country_code: r.n for r in within.groupBy("country_code").agg(F.countDistinct("host").alias("n")).collect()}
    exact[""] = within.select("host").distinct().count()
    assert set(got) == set(exact) and all(abs(got[k] / n - 1) < 0.05 for k, n in exact.items())


def test_visit_ends_after_more_than_half_an_hour(spark):
    root = run_dir(spark, "pause-test")
    lines = [BASE, BASE.replace("00:00:07", "00:30:07"), BASE.replace("00:00:07", "01:00:08"), BASE.replace("2024", "9999")]
    messages(spark, lines, start=T0).write.parquet(f"{root}/log_messages.parquet")
    rows = visit_sessions(spark, root, f"{root}/job").orderBy("started_at").collect()
    assert [(r.requests, r.searches, r.checkouts) for r in rows] == [(2, 2, 0), (1, 1, 0), (1, 1, 0)]
