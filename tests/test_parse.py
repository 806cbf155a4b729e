"""The line grammar on hand-written lines, each changing one part of a good line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.operators.parse import parse_lines
from logpulse.sources.messages import message_lines
from tests.lines import BASE, messages


def parse_one(spark, line):
    df = message_lines(messages(spark, [line]))
    return parse_lines(df, "line").collect()[0]


def with_part(old, new):
    assert old in BASE
    return BASE.replace(old, new)


# Made-up damaged lines, one change each to the well-formed line.
@pytest.mark.parametrize(
    "line, reason",
    [
        (with_part(" 5012 ", " 99999999999999999999 "), "bad_size"),
        (with_part(" 200 ", " - "), "bad_status"),
        (with_part(" 200 ", " 20 "), "no_match"),
        (BASE[len("se "):], "no_match"),
        ("", "no_match"),
        (None, "no_match"),
        (with_part('"GET /store/search?name=boots HTTP/1.1"', '"GET /a b HTTP/1.1"'), "no_match"),
        (with_part("Jan", "Foo"), "bad_time"),
        (with_part("01/Jan/2024", "31/Feb/2024"), "bad_time"),
        (with_part("00:00:07", "25:00:07"), "bad_time"),
        (with_part('"Firefox/81.0"', '"Mozilla "beta" build"'), "no_match"),
        (BASE[:40], "no_match"),
    ],
)
def test_rejects(spark, line, reason):
    row = parse_one(spark, line)
    assert row.reject_reason == reason
    assert row.country_code is None and row.event_time is None


def test_well_formed_line(spark):
    row = parse_one(spark, BASE)
    assert row.reject_reason is None
    assert (row.country_code, row.host, row.client_id, row.user_id) == ("se", "10.0.0.8", "-", "-")
    assert tuple(row.date_time) == (2024, 1, 1, 0, 0, 7)
    assert (row.method, row.endpoint, row.protocol) == ("GET", "/store/search?name=boots", "HTTP/1.1")
    assert (row.response_code, row.content_size, row.user_agent) == (200, 5012, "Firefox/81.0")
    assert row.event_time == dt.datetime(2024, 1, 1, 0, 0, 7)


def test_dash_size_is_zero(spark):
    assert parse_one(spark, with_part(" 5012 ", " - ")).content_size == 0


def test_lower_case_month_is_accepted(spark):
    row = parse_one(spark, with_part("Jan", "jan"))
    assert row.reject_reason is None and row.date_time.month == 1


def test_offset_applies_to_event_time_only(spark):
    row = parse_one(spark, with_part("+0000", "+0200"))
    assert tuple(row.date_time) == (2024, 1, 1, 0, 0, 7)
    assert row.event_time == dt.datetime(2023, 12, 31, 22, 0, 7)


def test_short_requests_keep_nulls(spark):
    two = parse_one(spark, with_part('"GET /store/search?name=boots HTTP/1.1"', '"GET /index.html"'))
    assert (two.method, two.endpoint, two.protocol) == ("GET", "/index.html", None)
    one = parse_one(spark, with_part('"GET /store/search?name=boots HTTP/1.1"', '"GET"'))
    assert one.reject_reason is None and (one.method, one.endpoint, one.protocol) == ("GET", None, None)


def test_agent_fields(spark):
    assert parse_one(spark, with_part(' "Firefox/81.0"', "")).user_agent == ""
    referer = parse_one(spark, with_part('"Firefox/81.0"', '"http://a.example/" "Firefox/81.0"'))
    assert referer.reject_reason is None and referer.user_agent == "http://a.example/"


def test_invalid_utf8_is_replaced_per_byte(spark):
    # Deliberately corrupted bytes, made up for this test.
    raw = BASE.encode().replace(b"10.0.0.8", b"10.0\xff\xfe.8")
    row = parse_one(spark, raw)
    assert row.reject_reason is None
    assert row.host == raw.decode("utf-8", "replace").split(" ")[1]
    assert row.raw == raw.decode("utf-8", "replace")


def test_accepted_plus_rejected_is_input(spark, sf001):
    from logpulse.sources.logs import parsed_messages

    parsed = parsed_messages(spark, sf001)
    total = spark.read.parquet(f"{sf001}/log_messages.parquet").count()
    accepted = parsed.where(F.col("reject_reason").isNull()).count()
    rejected = parsed.where(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == total


@pytest.mark.parametrize("part", ["10.0.0.8", "name=boots", "Firefox"])
def test_control_bytes_stay_in_their_field(spark, part):
    # Made-up line: a client sends U+0001 inside one field.
    odd = part[:3] + "\x01" + part[3:]
    row, plain = parse_one(spark, with_part(part, odd)).asDict(), parse_one(spark, BASE).asDict()
    changed = [k for k in row if row[k] != plain[k] and k not in ("line", "raw")]
    assert changed and all(odd in str(row[k]).replace("\\x01", "\x01") for k in changed)


def test_referer_before_the_agent(spark):
    # Made-up endings of a log line, with the referer and agent that each stands for.
    endings = {
        ' "Firefox/81.0"': (None, "Firefox/81.0"),
        ' "https://shop.example/a b" "Firefox/81.0 (X11)"': ("https://shop.example/a b", "Firefox/81.0 (X11)"),
        ' "-" "-"': ("-", "-"),
        ' "" "Firefox/81.0"': ("", "Firefox/81.0"),
        ' "Firefox/81.0" " "': (None, "Firefox/81.0"),
        " Firefox/81.0 unquoted": (None, "Firefox/81.0 unquoted"),
        ' "first"second': ("first", "second"),
        "": (None, ""),
    }
    start = BASE[: BASE.rindex(' "')]
    lines = message_lines(messages(spark, [start + ending for ending in endings]))
    plain = parse_lines(lines, "line", keep=("msg_offset",)).orderBy("msg_offset").collect()
    told = parse_lines(lines, "line", keep=("msg_offset",), has_referer=True).orderBy("msg_offset").collect()
    assert [(r.referer, r.user_agent) for r in told] == list(endings.values())
    assert all(r.reject_reason is None for r in told)
    assert all(p.user_agent == (r.user_agent if r.referer is None else r.referer) for p, r in zip(plain, told, strict=True))
