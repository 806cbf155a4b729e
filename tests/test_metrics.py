"""Window edges, the orders zero grid and agreement between metrics."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.operators import metrics as m
from logpulse.operators.parse import parse_lines, split_rejects
from logpulse.operators.windows import windowed_count
from logpulse.sources.messages import message_lines
from tests.lines import BASE, messages


def records(spark, lines):
    return split_rejects(parse_lines(message_lines(messages(spark, lines)), "line"))


def at(hms):
    return BASE.replace("00:00:07", hms)


def test_window_edges(spark):
    recs = records(spark, [at("00:00:59"), at("00:01:00")])
    got = sorted(r.timestamp for r in m.key_per_window(recs, "response_code", "response_code").collect())
    assert got == [dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 2)]


def test_windowed_count_offset_and_null_keys(spark):
    recs = records(spark, [at("00:00:10"), at("00:00:40"), at("00:01:20")])
    rows = windowed_count(recs, F.lit(None).cast("string"), length_s=60, offset_s=30).collect()
    assert sorted((r.window_start, r["count"]) for r in rows) == [
        (dt.datetime(2023, 12, 31, 23, 59, 30), 1),
        (dt.datetime(2024, 1, 1, 0, 0, 30), 2),
    ]
    assert all(r.key is None for r in rows)


def test_orders_zero_grid(spark):
    checkout = BASE.replace("/store/search?name=boots", "/store/checkout?itemId=1")
    lines = [at("00:00:05"), checkout.replace("00:00:07", "00:01:05"), at("00:02:05"),
             checkout.replace("00:00:07", "00:03:05"), at("00:04:05")]
    got = sorted((r.timestamp.minute, r["count"]) for r in m.orders_per_window(records(spark, lines)).collect())
    assert got == [(2, 1), (3, 0), (4, 1), (5, 0)]


def test_no_checkout_gives_no_orders_rows(spark):
    assert m.orders_per_window(records(spark, [at("00:00:05")])).count() == 0


def test_status_and_country_totals_agree_per_window(spark, sf001):
    from logpulse.plans import counts

    req = counts.requests_per_window(spark, sf001).groupBy("timestamp").agg(F.sum("count").alias("a"))
    cc = counts.countries_per_window(spark, sf001).groupBy("timestamp").agg(F.sum("count").alias("b"))
    assert req.join(cc, "timestamp", "full").where("a is null or b is null or a != b").count() == 0


def test_results_ignore_partitioning(spark, sf001):
    from logpulse.sources.logs import message_records

    rules = spark.read.parquet(f"{sf001}/agent_rules.parquet")
    recs = message_records(spark, sf001)
    a = m.metric_rows(recs, rules)
    b = m.metric_rows(recs.repartition(3, "host"), rules)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_family_totals_agree_with_records_per_window(spark, sf001):
    from logpulse.plans import counts

    req = counts.requests_per_window(spark, sf001).groupBy("timestamp").agg(F.sum("count").alias("a"))
    for fam in (counts.browsers_per_window(spark, sf001), counts.os_per_window(spark, sf001)):
        tot = fam.groupBy("timestamp").agg(F.sum("count").alias("b"))
        assert req.join(tot, "timestamp", "full").where("a is null or b is null or a != b").count() == 0
