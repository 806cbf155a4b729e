"""What stream tasks hold and write stays small however much they read."""

import pyarrow as pa

from logpulse.plans.store_jobs import backfill
from logpulse.session import run_dir
from logpulse.sources.messages import stream_messages
from logpulse.streaming import jobs, visits
from tests.lines import BASE, messages


def test_equal_keys_become_one_sum():
    rows = 100_000
    batch = pa.RecordBatch.from_pydict({"metric": ["os"] * rows, "series_key": ["Linux"] * rows, "timestamp": [60] * rows, "arrived_by": [90] * rows, "count": [1] * rows})
    sums = [r for out in jobs._sums([batch] * 12) for r in out.to_pylist()]
    assert sums == [{"metric": "os", "series_key": "Linux", "timestamp": 60, "arrived_by": 90, "count": 12 * rows}]


def test_outcomes_are_written_without_a_sort(spark):
    root = run_dir(spark, "stream-outcomes")
    messages(spark, [BASE, "not a log line"]).write.parquet(f"{root}/inbox")
    jobs.ingest_records(stream_messages(spark, f"{root}/inbox"), f"{root}/parsed", f"{root}/checkpoint")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 3
    assert jobs.read_records(spark, f"{root}/parsed").count() == jobs.read_quarantine(spark, f"{root}/parsed").count() == 1


def test_archive_lines_are_written_without_a_sort(spark, sf0001):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    root = run_dir(spark, "archive-outcomes")
    archive = spark.createDataFrame([("a.log", 1, BASE), ("a.log", 2, "not a log line")], "file_name string, line_no long, line string")
    backfill(spark, archive, spark.read.parquet(f"{sf0001}/agent_rules.parquet"), f"{root}/counts", f"{root}/rejects")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2
    assert spark.read.parquet(f"{root}/rejects").count() == 1


def test_messages_are_dealt_out_without_a_sort(spark, capsys):
    stream_messages(spark, run_dir(spark, "stream-spread"), spread_to=4).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(topic_partition" in plan and "RoundRobin" not in plan


def test_only_rejects_keep_their_line(spark):
    root = run_dir(spark, "stream-lines")
    messages(spark, [BASE, "not a log line"]).write.parquet(f"{root}/inbox")
    jobs.ingest_records(stream_messages(spark, f"{root}/inbox"), f"{root}/parsed", f"{root}/checkpoint")
    lines = {r.outcome: r.raw for r in spark.read.parquet(f"{root}/parsed").collect()}
    assert lines == {"record": None, "reject": "not a log line"}


def test_no_file_of_records_is_large(spark, monkeypatch):
    monkeypatch.setattr(jobs, "FILE_RECORDS", 5)
    root = run_dir(spark, "stream-files")
    messages(spark, [BASE] * 20).coalesce(1).write.parquet(f"{root}/inbox")
    jobs.ingest_records(stream_messages(spark, f"{root}/inbox"), f"{root}/parsed", f"{root}/checkpoint")
    files = spark.read.parquet(f"{root}/parsed").groupBy("_metadata.file_name").count().collect()
    assert [f["count"] for f in files] == [5] * 4


def test_visits_are_dealt_to_more_tasks_if_there_are_more_records(spark, monkeypatch):
    monkeypatch.setattr(visits, "TASK_RECORDS", 2)
    usual, root = spark.conf.get("spark.sql.shuffle.partitions"), run_dir(spark, "stream-visits")
    messages(spark, [BASE.replace(BASE.split()[1], f"10.0.0.{i}") for i in range(40)]).write.parquet(f"{root}/inbox")
    visits.stream_visits(spark, stream_messages(spark, f"{root}/inbox"), f"{root}/job")
    assert spark.read.format("state-metadata").load(f"{root}/job/checkpoints/visits").first()["numPartitions"] == 20
    assert visits.read_visits(spark, f"{root}/job").count() == 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
