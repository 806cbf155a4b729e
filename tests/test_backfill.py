"""Backfill is idempotent and gives the same counts for any split of the files."""

from pyspark.sql import functions as F

from logpulse.plans import store_jobs
from logpulse.session import run_dir


def frozen(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_rerun_and_split_give_the_same_counts(spark, sf001):
    archive = spark.read.parquet(f"{sf001}/log_archive.parquet")
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    whole = run_dir(spark, "backfill-whole")
    store_jobs.backfill(spark, archive, rules, f"{whole}/counts", f"{whole}/quarantine")
    expected = frozen(spark, store_jobs.backfill_view(spark, f"{whole}/counts"))

    files = sorted(r.file_name for r in archive.select("file_name").distinct().collect())
    store_jobs.backfill(spark, archive.where(F.col("file_name").isin(files[:7])), rules, f"{whole}/counts", f"{whole}/quarantine")
    rerun = frozen(spark, store_jobs.backfill_view(spark, f"{whole}/counts"))
    assert rerun.exceptAll(expected).count() == 0 and expected.exceptAll(rerun).count() == 0

    split = run_dir(spark, "backfill-split")
    for part in (files[::2], files[1::2]):
        store_jobs.backfill(spark, archive.where(F.col("file_name").isin(part)), rules, f"{split}/counts", f"{split}/quarantine")
    parts = frozen(spark, store_jobs.backfill_view(spark, f"{split}/counts"))
    assert parts.exceptAll(expected).count() == 0 and expected.exceptAll(parts).count() == 0

    lines = archive.where(~F.col("line").rlike("^\\x{FEFF}?#")).count()
    rejects = spark.read.parquet(f"{split}/quarantine").count()
    counted = expected.where("metric = 'requests'").agg(F.sum("count")).first()[0]
    assert counted + rejects == lines


def test_headers_and_marks_are_stripped(spark):
    from logpulse.sources.logs import clean_archive_lines

    # Made-up archive lines: a byte-order mark, a header and a carriage return.
    df = spark.createDataFrame(
        [("f", 1, "\ufeff#Version: 1.0"), ("f", 2, "us x\r"), ("f", 3, "x\r\r")], "file_name string, line_no long, line string"
    )
    got = [(r.line, r.is_header) for r in clean_archive_lines(df).orderBy("line_no").collect()]
    assert got == [("#Version: 1.0", True), ("us x", False), ("x\r", False)]


def test_corrected_files_leave_nothing_behind(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    root = run_dir(spark, "backfill-corrected")

    def load(*lines):
        # Made-up archive lines of one file.
        rows = [("access.log.2025-03-29", i, line) for i, line in enumerate(lines)]
        archive = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        store_jobs.backfill(spark, archive, rules, f"{root}/counts", f"{root}/quarantine")
        counts = {(r.metric, r.series_key): r["count"] for r in store_jobs.backfill_view(spark, f"{root}/counts").collect()}
        rejects = spark.read.schema("file_name string, raw string").parquet(f"{root}/quarantine").where("file_name is not null")
        return counts, [r.raw for r in rejects.collect()]

    line = 'fr 10.0.0.1 - - [29/Mar/2025:12:00:00 +0000] "GET {} HTTP/1.1" 200 5 "x"'
    first, rejects = load(line.format("/store/checkout"), "garbled")
    assert first[("orders", "0")] == 1 and rejects == ["garbled"]
    second, rejects = load(line.format("/"))
    assert ("orders", "0") not in second and second[("requests", "200")] == 1 and rejects == []
    assert load("garbled") == ({}, ["garbled"])


def test_archives_without_rejects_or_lines(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    archive = spark.createDataFrame([], "file_name string, line_no long, line string")
    root = run_dir(spark, "backfill-empty")
    store_jobs.backfill(spark, archive, rules, f"{root}/counts", f"{root}/quarantine")
    assert store_jobs.backfill_view(spark, f"{root}/counts").count() == 0


def test_merging_no_writes(spark, sf001):
    table = f"{run_dir(spark, 'upsert-empty')}/store"
    writes = spark.read.parquet(f"{sf001}/metric_writes.parquet")
    store_jobs.upsert_writes(spark, writes.limit(0), table)
    assert store_jobs.store_view(spark, table).count() == 0
    store_jobs.upsert_writes(spark, writes, table)
    expected = store_jobs.store_view(spark, table).count()
    store_jobs.upsert_writes(spark, writes.limit(0), table)
    assert store_jobs.store_view(spark, table).count() == expected > 0
