"""Endpoint fields, user-agent families, the log time alone and numeric fields."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.functions import logtime
from logpulse.functions.agents import with_families
from logpulse.functions.endpoint import query_param, search_keyword
from logpulse.operators.parse import numeric_fields
from tests.lines import BASE


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).collect()[0].out


def test_search_keyword_keeps_raw_text(spark):
    assert _one(spark, "/store/search?name=boots&page=2", search_keyword) == "boots&page"
    assert _one(spark, "/store/search?name=Red%20Hat", search_keyword) == "Red%20Hat"
    assert _one(spark, "/store/search?name=", search_keyword) == ""


def test_query_param(spark):
    def item(v):
        return _one(spark, v, lambda c: query_param(c, "itemId"))

    assert item("/store/checkout?userId=1&itemId=42") == "42"
    assert item("/store/checkout?itemId=42#top") == "42"
    assert item("/store/checkout?xitemId=7&itemId=8") == "8"
    assert item("/store/checkout?xitemId=7") is None
    assert item("/store/checkout?itemId=") is None
    assert _one(spark, "/store/search?page=2&name=boots", lambda c: query_param(c, "name")) == "boots"


def test_family_rules_first_match_wins(spark):
    # A made-up rule table and agents, in the shape of the real ones.
    rules = spark.createDataFrame(
        [
            (1, "browser", 10, "Mobile Safari/537.36", "Chrome Mobile"),
            (2, "browser", 20, "Chrome/", "Chrome"),
            (3, "browser", 30, "Safari/", "Safari"),
            (4, "os", 10, "Android", "Android"),
            (5, "os", 20, "iPhone OS", "iOS"),
            (6, "os", 30, "Mac OS X", "Mac OS X"),
            (7, "os", 40, "Linux", "Linux"),
        ],
        "rule_id int, facet string, rule_order int, match_text string, family string",
    )
    agents = spark.createDataFrame(
        [
            ("Mozilla/5.0 (Linux; Android 10; Pixel 3) AppleWebKit/537.36 Chrome/86.0 Mobile Safari/537.36",),
            ("Mozilla/5.0 (iPhone; CPU iPhone OS 14_0 like Mac OS X) Version/14.0 Mobile/15E148 Safari/604.1",),
            ("",),
            ("-",),
        ],
        "user_agent string",
    )
    got = {r.user_agent: (r.browser, r.os) for r in with_families(agents, rules).collect()}
    assert list(got.values()) == [("Chrome Mobile", "Android"), ("Safari", "iOS"), ("Other", "Other"), ("Other", "Other")]


def test_rule_tables_of_any_size(spark):
    # Made-up rules: only the last of 600 matches.
    rules = [(i, facet, i, f"agent-{i}.", f"family {i}") for facet in ("browser", "os") for i in range(600)]
    rules = spark.createDataFrame(rules, "rule_id int, facet string, rule_order int, match_text string, family string")
    agents = spark.createDataFrame([("x agent-599. y",), ("agent-600.",)], "user_agent string")
    got = {tuple(r) for r in with_families(agents, rules).collect()}
    assert got == {("x agent-599. y", "family 599", "family 599"), ("agent-600.", "Other", "Other")}


def test_log_time_alone(spark):
    def parse(text):
        df = spark.createDataFrame([(text,)], "t string")
        return df.select(logtime.parse_time_text(F.col("t")).alias("r")).collect()[0].r

    ok = parse("29/Mar/2025:07:00:12 -0500")
    assert ok.valid and ok.event_time == dt.datetime(2025, 3, 29, 12, 0, 12)
    assert tuple(ok.date_time) == (2025, 3, 29, 7, 0, 12)
    for bad in ("30/Feb/2025:07:00:12 -0500", "29/Foo/2025:07:00:12 +0000", "29/Mar/2025:24:00:00 +0000", "29/Mar/2025:07:00:12"):
        r = parse(bad)
        assert not r.valid and r.event_time is None and r.date_time is None
    assert parse("29/FEB/2024:23:59:59 +0000").valid


def test_bracket_text(spark):
    df = spark.createDataFrame([("a ] b [x] [y]",), ("no brackets",), ("[open",)], "l string")
    got = [r.t for r in df.select(logtime.bracket_text(F.col("l")).alias("t")).collect()]
    assert got == ["x", None, None]


def test_numeric_fields(spark):
    lines = [BASE, BASE.replace(" 200 5012 ", " - - "), BASE.replace(" 5012 ", " 0042 "), BASE.replace(" 5012 ", " 99999999999999999999 ")]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: (r.response_code, r.content_size) for r in numeric_fields(df, "line", keep=("i",)).collect()}
    assert got == {0: (200, 5012), 1: (None, 0), 2: (200, 42), 3: (200, None)}


def test_time_frame_equals_time_column(spark, sf001):
    from logpulse.plans.records import parse_log_time
    from logpulse.sources.messages import message_lines, read_messages

    frame = parse_log_time(spark, sf001)
    lines = message_lines(read_messages(spark, f"{sf001}/log_messages.parquet"))
    texts = lines.select("topic_partition", "msg_offset", logtime.bracket_text(F.col("line")).alias("time_text"))
    column = texts.where(F.col("time_text").isNotNull()).select(
        "topic_partition", "msg_offset", "time_text", logtime.parse_time_text(F.col("time_text")).alias("t")
    ).select("topic_partition", "msg_offset", "time_text", "t.valid", "t.date_time", "t.event_time")
    assert frame.exceptAll(column).count() == 0 and column.exceptAll(frame).count() == 0
    assert frame.where("valid").count() > 0 and frame.where("not valid").count() > 0


def test_visitor_counts_exact_and_sketch_agree(spark, sf001):
    from logpulse.plans.counts import approx_visitors_per_country

    exact = approx_visitors_per_country(spark, sf001)
    sketch = approx_visitors_per_country(spark, sf001, method="hll")
    joined = exact.alias("e").join(sketch.alias("s"), ["country_code", "timestamp"], "full")
    assert joined.where("e.visitors is null or s.visitors is null or abs(e.visitors - s.visitors) > 0.05 * e.visitors").count() == 0
