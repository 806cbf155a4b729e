"""The command line lists and runs jobs."""

from logpulse.__main__ import jobs, main


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"metric_rows", "panel_feed", "snapshot_history", "stream_access_metrics"} <= set(listed)
    assert set(listed) == set(jobs())
    assert "landed_messages" not in listed  # an endless source has no result to show


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "rows")
    assert main(["requests_per_window", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
