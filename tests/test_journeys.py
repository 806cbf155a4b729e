"""Items bought together, page flow and the anonymous export, on lines written for the test."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logpulse.operators.parse import parse_lines, split_rejects
from logpulse.plans.export import anonymous_log_export
from logpulse.plans.journeys import bought_together, page_flow
from logpulse.session import run_dir
from logpulse.sources.logs import message_records
from tests.lines import T0, messages


def line(minute, path, host="10.0.0.8", user="-", agent="Firefox/81.0"):
    """A made-up access line."""
    at = (T0 + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'se {host} - {user} [{at}] "GET{path and " " + path} HTTP/1.1" 200 5012 "{agent}"'


def folder_of(spark, lines):
    folder = run_dir(spark, "made-up-log")
    messages(spark, lines).write.parquet(f"{folder}/log_messages.parquet")
    return folder


def buy(minute, item, host="10.0.0.8"):
    return line(minute, f"/store/checkout?itemId={item}", host)


def test_items_of_one_visit(spark):
    # The third visit orders c only; the first goes on past the full hour, and repeats an order.
    lines = [buy(50, "a"), buy(75, "b"), buy(76, "b"), buy(76, "b"), buy(120, "a"), buy(121, "b", "h2"), buy(121, "c", "h3"), buy(122, "", "h4")]
    got = {(r.item_id, r.other_item_id): (r.visits_both, r.share, r.lift) for r in bought_together(spark, folder_of(spark, lines)).collect()}
    assert got == {("a", "b"): (1, 0.5, 1.0), ("b", "a"): (1, 0.5, 1.0)}


def test_steps_go_on_past_the_hour_and_repeats_count_once(spark):
    lines = [line(50, "/a?x=1"), line(50, "/a?x=1"), line(65, "/b#top"), line(66, "/b"), line(200, "/a"), None, "damaged"]
    rows = {(r.from_page, r.to_page): (r.steps, r.visits, r.share) for r in page_flow(spark, folder_of(spark, lines)).collect()}
    assert rows == {
        ("visit start", "/a"): (2, 2, 1.0), ("/a", "/b"): (1, 1, 0.5), ("/b", "/b"): (1, 1, 0.5),
        ("/b", "visit end"): (1, 1, 0.5), ("/a", "visit end"): (1, 1, 0.5),
    }


def test_every_page_has_as_many_steps_in_as_out(spark, sf0001):
    flow = page_flow(spark, sf0001).collect()
    pages = {r.to_page for r in flow} - {"visit end"}
    assert pages and all(sum(r.steps for r in flow if r.from_page == p) == sum(r.steps for r in flow if r.to_page == p) for p in pages)


def test_pseudonyms_stand_wherever_the_value_stood(spark):
    agent = "Bot (http://x.example/?userId=u7&b=1 http://x.example/?userId=&userId=u8 x)"
    folder = folder_of(spark, [line(1, "/a?userId=u7#userId=k", "u7", "u8", agent), line(2, "/a", "u9")])
    out = f"{run_dir(spark, 'anonymous')}/lines"
    first, second = anonymous_log_export(spark, folder, out, "s1").orderBy("msg_offset").collect()
    u7, u8 = first.host, first.user_id
    assert re.fullmatch("[a-z0-9]{32}", u7) and len({u7, u8, second.host}) == 3
    assert first.client_id == second.user_id == "-"
    assert first.endpoint == f"/a?userId={u7}#userId=k"
    assert first.user_agent == agent.replace("u7", u7).replace("u8", u8)
    again = anonymous_log_export(spark, folder, None, "s1").orderBy("msg_offset").collect()
    assert again == [first, second]
    assert anonymous_log_export(spark, folder, None, "s2").orderBy("msg_offset").first().host != u7


@pytest.mark.parametrize("counted", [("country_code",), ("response_code",)])
def test_exported_lines_parse_again_and_keep_counts(spark, sf0001, counted):
    out = f"{run_dir(spark, 'anonymous')}/lines"
    rows = anonymous_log_export(spark, sf0001, out)
    parsed = split_rejects(parse_lines(spark.read.parquet(out), "line", keep=("topic_partition", "msg_offset")), keep=("topic_partition", "msg_offset"))
    assert parsed.select(rows.columns).exceptAll(rows).count() == 0 == rows.exceptAll(parsed.select(rows.columns)).count()

    def counts(df):
        return sorted(df.groupBy(F.window("event_time", "1 minute").start, *counted).count().collect())

    assert counts(rows) == counts(message_records(spark, sf0001))
