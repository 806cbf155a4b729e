"""Metric-store semantics on small hand-built write logs."""

import datetime as dt

import numpy as np

from logpulse.operators import store as st
from logpulse.operators.replay import latest_at_probes, live_intervals
from logpulse.plans.store_jobs import store_view, upsert_writes, zero_fill_orders
from logpulse.operators.store import resolve_writes
from logpulse.schemas import METRIC_WRITE_SCHEMA
from logpulse.session import run_dir

T = dt.datetime(2025, 3, 30, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes=0, seconds=0):
    return T + dt.timedelta(minutes=minutes, seconds=seconds)


def writes(spark, rows):
    """A made-up store write log; rows: (metric, key, stamp, hits, write_time, ttl)."""
    return spark.createDataFrame(rows, METRIC_WRITE_SCHEMA)


def latest(spark, rows, as_of):
    return {(r.metric, r.series_key): (r.stamp, r["count"]) for r in st.latest_rows(st.live_rows(writes(spark, rows), as_of)).collect()}


def test_latest_is_newest_not_largest(spark):
    rows = [("requests", "200", at(1), 9, at(1, 1), 3600), ("requests", "200", at(2), 2, at(2, 1), 3600)]
    assert latest(spark, rows, at(2, 30))[("requests", "200")][1] == 2


def test_freshness_bound_is_inclusive(spark):
    rows = [("os", "Linux", at(1), 5, at(1), 3600)]
    fresh = st.fresh_rows(st.latest_rows(st.live_rows(writes(spark, rows), at(2))), at(2)).count()
    stale = st.fresh_rows(st.latest_rows(st.live_rows(writes(spark, rows), at(2, 1))), at(2, 1)).count()
    assert (fresh, stale) == (1, 0)


def test_expiry_bound(spark):
    rows = [("requests", "200", at(1), 5, at(1), 3600)]
    assert latest(spark, rows, at(60, 59)) != {}
    assert latest(spark, rows, at(61)) == {}
    never = [("requests", "200", at(1), 5, at(1), None)]
    assert latest(spark, never, at(10_000)) != {}


def test_later_write_replaces_and_resets_expiry(spark):
    rows = [
        ("searches", "tent", at(1), 3, at(1), 3600),
        ("searches", "tent", at(1), 4, at(50), 3600),
    ]
    assert latest(spark, rows, at(70))[("searches", "tent")][1] == 4
    assert latest(spark, rows, at(30))[("searches", "tent")][1] == 3


def test_null_hits_deletes_and_ties_go_to_larger_hits(spark):
    deleted = [("os", "iOS", at(1), 3, at(1), 3600), ("os", "iOS", at(1), None, at(2), 3600)]
    assert latest(spark, deleted, at(3)) == {}
    tie = [("os", "iOS", at(1), 3, at(1), 3600), ("os", "iOS", at(1), 7, at(1), 3600)]
    assert latest(spark, tie, at(3))[("os", "iOS")][1] == 7


def test_writes_after_as_of_do_not_exist_yet(spark):
    rows = [("orders", "0", at(1), 3, at(1), 3600), ("orders", "0", at(2), 5, at(5), 3600)]
    assert latest(spark, rows, at(3))[("orders", "0")][1] == 3


def test_empty_store_gives_empty_snapshots(spark):
    empty = writes(spark, [])
    assert st.latest_rows(st.live_rows(empty, at(0))).count() == 0


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [
        ("requests", "200", at(1), 5, at(1), 3600),
        ("requests", "200", at(1), None, at(3), 3600),
        ("requests", "404", at(1), 1, at(1), None),
        ("requests", "404", at(1), 2, at(2), 3600),
        ("requests", "404", at(1), 2, at(2), 3600),
    ]
    once = run_dir(spark, "upsert-once")
    upsert_writes(spark, writes(spark, rows), once)
    expected = sorted(tuple(r) for r in store_view(spark, once).collect())
    upsert_writes(spark, writes(spark, rows), once)
    assert sorted(tuple(r) for r in store_view(spark, once).collect()) == expected
    split = run_dir(spark, "upsert-split")
    upsert_writes(spark, writes(spark, rows[1:2]), split)
    upsert_writes(spark, writes(spark, rows[2:]), split)
    upsert_writes(spark, writes(spark, rows[:1]), split)
    assert sorted(tuple(r) for r in store_view(spark, split).collect()) == expected
    assert [(r.series_key, r["count"]) for r in store_view(spark, once).collect()] == [("404", 2)]


def test_replay_matches_snapshots_at_each_probe(spark):
    rows = [
        ("requests", "200", at(1), 9, at(1, 1), 120),
        ("requests", "200", at(2), 2, at(2, 1), 3600),
        ("requests", "200", at(2), None, at(4), 3600),
        ("requests", "500", at(3), 1, at(3, 1), None),
    ]
    w = writes(spark, rows)
    probes = spark.createDataFrame(
        [(i, "requests", at(0, 30 * i)) for i in range(14)], "poll int, metric string, t timestamp"
    )
    replayed = latest_at_probes(live_intervals(w), probes, probe_time="t", probe_cols=["poll"]).collect()
    got = {(r.poll, r.series_key): (r.stamp, r["count"]) for r in replayed}
    for i in range(14):
        direct = latest(spark, rows, at(0, 30 * i))
        for (m, k), v in direct.items():
            assert got.pop((i, k)) == v
    assert not got


def test_order_zero_fill_covers_writer_gaps(spark):
    rows = [
        ("orders", "0", at(1, 0.4), 3, at(1, 0.6), 3600),
        ("orders", "0", at(4, 0.5), 2, at(4, 0.7), 3600),
        ("orders", "0", at(5, 0.2), 1, at(5, 0.3), 3600),
    ]
    zeros = zero_fill_orders(resolve_writes(writes(spark, rows))).collect()
    assert [(z.stamp, z.hits) for z in zeros] == [(at(2, 0.4).replace(tzinfo=None), 0), (at(3, 0.4).replace(tzinfo=None), 0)]


def test_metric_tables_restore_key_types(spark, sf0001):
    from logpulse.plans import counts

    tables = st.metric_tables(counts.metric_rows(spark, sf0001))
    assert set(tables) == {"searches", "orders", "countries", "requests", "os", "browsers"}
    assert dict(tables["requests"].dtypes)["response_code"] == "int"
    assert spark.sql("SELECT DISTINCT id FROM metric_orders").collect()[0].id == 0


def test_write_order_round_trips_and_orders(spark):
    from pyspark.sql import functions as F

    rows = [
        (at(0, 0.123456), 5, 3600),
        (dt.datetime(1960, 1, 1, tzinfo=dt.timezone.utc), None, None),
        (dt.datetime(2099, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), -(2**31), 2**31 - 1),
        (at(0, 0.123456), 5, None),
        (at(0, 0.123456), None, 7200),
    ]
    df = spark.createDataFrame(rows, "w timestamp, h int, t int")
    order = st.write_order(F.col("w"), F.col("h"), F.col("t"))
    d = st.decode_write_order(order)
    out = df.select("w", "h", "t", order.alias("k"), d["write_time"].alias("w2"), d["hits"].alias("h2"), d["ttl_s"].alias("t2")).collect()
    assert all((r.w, r.h, r.t) == (r.w2, r.h2, r.t2) for r in out)
    by_key = [(r.w, r.h is None, r.h, r.t is None, r.t) for r in sorted(out, key=lambda r: r.k)]
    assert by_key == sorted(by_key, key=lambda x: (x[0], not x[1], x[2] or 0, not x[3], x[4] or 0))


def test_rows_that_never_expire_are_replayed_like_others(spark):
    # Made-up writes over two years: most never expire, some last an hour, some are replaced or deleted.
    rng = np.random.default_rng(4)
    begin = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows, instants = [], []
    for stamp, late, ttl, hits in zip(rng.integers(0, 2 * 365 * 1440, 400), rng.integers(0, 4000, 400), rng.random(400), rng.integers(0, 9, 400), strict=True):
        at = begin + dt.timedelta(minutes=int(stamp))
        for again in range(1 + int(late % 3 == 0)):
            rows.append(("os", f"k{late % 3}", at, int(hits) + again if hits else None, at + dt.timedelta(seconds=int(late) + 90 * again), None if ttl < 0.7 else 3600))
        instants.append(rows[-1][4] + dt.timedelta(seconds=int(stamp % 5) * 900))
    writes = spark.createDataFrame(rows, METRIC_WRITE_SCHEMA)
    probes = spark.createDataFrame([("os", t) for t in instants[:25] + instants[:1]], "metric string, t timestamp")
    got = [(r.as_of, r.series_key, r.stamp, r["count"]) for r in latest_at_probes(live_intervals(writes), probes, probe_time="t").collect()]
    want = []
    for probe in probes.collect():
        latest = st.latest_rows(st.live_rows(writes, probe.t.replace(tzinfo=dt.timezone.utc)))
        want += [(probe.t, r.series_key, r.stamp, r["count"]) for r in latest.collect()]
    assert sorted(got) == sorted(want) and len(want) > 50
