"""Feed payloads carry exactly the panel rows, sorted by the panel's key."""

import datetime as dt
import json

from logpulse.plans import dashboard

PANELS = {
    "requests": (dashboard.panel_requests, "series_key"),
    "searches": (dashboard.panel_searches, "series_key"),
    "orders": (dashboard.panel_orders, None),
    "countries": (dashboard.panel_countries, "iso_a2"),
    "os": (dashboard.panel_os, "os"),
    "browsers": (dashboard.panel_browsers, "browser"),
}


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return v


def test_payloads_match_panels(spark, sf001):
    feed = {r.panel: r for r in dashboard.panel_feed(spark, sf001).collect()}
    assert set(feed) == set(PANELS)
    for panel, (job, key) in PANELS.items():
        rows = [{k: _plain(v) for k, v in r.asDict().items()} for r in job(spark, sf001).collect()]
        if key:
            rows.sort(key=lambda r: r[key])
        assert json.loads(feed[panel].payload) == rows
        assert feed[panel].rows == len(rows)


def test_empty_store_gives_six_empty_payloads(spark, tmp_path):
    # Made-up tables: an empty store, one chart series and one region.
    folder = str(tmp_path)
    schema = "metric string, series_key string, stamp timestamp, hits int, write_time timestamp, ttl_s int"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/metric_writes.parquet")
    spark.createDataFrame([("requests", "200", 1, 1)], "panel string, series_key string, series_order int, series_id int").write.parquet(f"{folder}/series_config.parquet")
    spark.createDataFrame([("us", "US", "United States")], "country_code string, iso_a2 string, region_name string").write.parquet(f"{folder}/map_regions.parquet")
    rows = dashboard.dashboard_refresh(spark, folder).collect()
    assert sorted((r.panel, r.rows, r.payload) for r in rows) == sorted((p, 0, "[]") for p in PANELS)


def test_a_repeated_refresh_replaces_its_records(spark, sf0001):
    from logpulse.plans.dashboard import dashboard_refresh
    from logpulse.session import run_dir

    out = run_dir(spark, "feed-test")
    for _ in range(2):
        assert dashboard_refresh(spark, sf0001, out_dir=out).count() == 6
    assert dashboard_refresh(spark, sf0001, as_of="2025-03-30T10:00:00Z", out_dir=out).count() == 6
    assert spark.read.json(out).count() == 12
