"""Rendering and parsing are inverse; synthetic traffic has the planned mix."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.functions.render import format_line
from logpulse.operators.parse import parse_lines
from logpulse.plans import records as record_jobs
from logpulse.plans.synth import synthesize_requests
from logpulse.schemas import RECORD_COLUMNS
from logpulse.sources.logs import message_records


def test_format_then_parse_gives_the_records_back(spark, sf001):
    recs = message_records(spark, sf001).select("topic_partition", "msg_offset", *RECORD_COLUMNS)
    lines = recs.select("topic_partition", "msg_offset", format_line().alias("line"))
    back = parse_lines(lines, "line", keep=("topic_partition", "msg_offset")).drop("raw", "reject_reason")
    assert back.exceptAll(recs).count() == 0 and recs.exceptAll(back).count() == 0


token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126, blacklist_characters='"'), min_size=1, max_size=12)
agent = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126, blacklist_characters='"'), max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    tokens=st.lists(token, min_size=4, max_size=4),
    when=st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    offset_min=st.integers(min_value=-14 * 60, max_value=14 * 60),
    request=st.lists(token, min_size=1, max_size=3),
    status=st.integers(min_value=0, max_value=999),
    size=st.integers(min_value=0, max_value=2**63 - 1),
    ua=agent,
)
def test_parse_of_rendered_record_is_the_record(spark, tokens, when, offset_min, request, status, size, ua):
    when = when.replace(microsecond=0)
    method, endpoint, protocol = (request + [None, None])[:3]
    event = when - dt.timedelta(minutes=offset_min)
    row = (*tokens, (when.year, when.month, when.day, when.hour, when.minute, when.second), method, endpoint,
           protocol, status, size, ua, event.replace(tzinfo=dt.timezone.utc))
    schema = (
        "country_code string, host string, client_id string, user_id string, "
        "date_time struct<year:int,month:int,day:int,hour:int,minute:int,second:int>, method string, "
        "endpoint string, protocol string, response_code int, content_size bigint, user_agent string, event_time timestamp"
    )
    df = spark.createDataFrame([row], schema)
    line = df.select(format_line().alias("line"))
    back = parse_lines(line, "line").collect()[0]
    assert back.reject_reason is None
    assert tuple(back[c] for c in RECORD_COLUMNS) == tuple(df.collect()[0])


def test_synthetic_traffic_has_the_planned_mix(spark, sf001):
    lines = synthesize_requests(spark.read.parquet(f"{sf001}/events.parquet"), ["tent", "stove"], ["fr", "zz"])
    parsed = parse_lines(lines, "line", keep=("event_id",))
    ok = parsed.where(F.col("reject_reason").isNull())
    total = ok.count()
    assert (total, parsed.count() - total) == (9897, 103)
    shares = {r.response_code: 100 * r["count"] / total for r in ok.groupBy("response_code").count().collect()}
    assert set(shares) == {200, 304, 404, 503}
    assert all(abs(shares[code] - planned) < 2 for code, planned in ((200, 85), (304, 7), (404, 5), (503, 3)))
    words = ok.select(F.regexp_extract("endpoint", "name=(.*)", 1).alias("w")).distinct().collect()
    assert {r.w for r in words} == {"", "tent", "stove"}


def test_exported_lines_are_the_rendered_records(spark, sf001):
    from logpulse.plans.export import log_export

    exported = log_export(spark, sf001)
    rendered = record_jobs.format_log_lines(spark, sf001).select("line")
    assert exported.exceptAll(rendered).count() == 0 and rendered.exceptAll(exported).count() == 0
