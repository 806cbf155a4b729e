"""Physical-plan properties the jobs rely on at scale."""

import io
from contextlib import redirect_stdout

from logpulse.functions.logline import LINE_PATTERN
from logpulse.plans import counts, dashboard, quality, replay


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_metric_rows_is_one_partial_aggregate_without_python(spark, sf001):
    text = plan_text(counts.metric_rows(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert text.count("HashAggregate") >= 2
    assert text.count(LINE_PATTERN[:40]) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(dashboard.panel_requests(spark, sf001))
    assert "EqualTo(metric,requests)" in text
    assert "ReadSchema: struct<metric:string,series_key:string,stamp:timestamp,hits:int,write_time:timestamp,ttl_s:int>" in text


def test_replay_and_reports_form_no_cross_product(spark, sf001):
    for df in (replay.snapshot_history(spark, sf001), quality.late_line_report(spark, sf001), counts.orders_per_window(spark, sf001)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(counts.top_keywords_per_window(spark, sf001))
    assert "WindowGroupLimit" in text
