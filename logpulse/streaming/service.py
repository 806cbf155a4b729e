"""The continuous job: count the log, keep the live store small, and record what the panels show.

The streams append to the records table and to the store's changes without end. Once a minute the
changes are added up into a fresh version of the live table, which holds one row for each count that has
not expired, zero orders included, and the polls that have become due are appended to the panels' history.
Files of changes that no live count needs are forgotten by the store. All of it resumes where it was after a stop.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import ARRIVAL_SECONDS, POLL_SECONDS
from logpulse.session import instant_lit, use_utc
from logpulse.streaming import jobs
from logpulse.streaming.panel_history import append_polls, panel_history
from logpulse.streaming.versions import VersionedTable

LIVE_SCHEMA = "metric string, series_key string, timestamp timestamp, count long, expires_at timestamp"
#: The store's changes are kept this long after they were written: a count expires after an hour, and lines come late.
KEEP_CHANGES = "2h"


def live_table(spark: SparkSession, root: str) -> VersionedTable:
    """The counts that have not expired, for panels and other readers."""
    return VersionedTable(spark, f"{root}/live", LIVE_SCHEMA)


def refresh(spark: SparkSession, store: str, live: VersionedTable, history: VersionedTable, series: DataFrame, regions: DataFrame) -> None:
    """Publish the live counts as of the newest line, and append the polls since the last refresh."""
    changes = jobs.read_changes(spark, store)
    orders = F.when((F.col("metric") == "orders") & (F.col("count") > 0), F.unix_seconds("timestamp"))
    begin, now, first_order = changes.agg(*[F.unix_seconds(f("arrived_by")) for f in (F.min, F.max)], F.min(orders)).first()
    if now is None:
        return
    # The first checkout may be long gone from the store, but orders count from it on.
    first_order = min((t for t in (first_order, live.manifest()["notes"].get("first_order")) if t is not None), default=None)
    begin, end, now = (dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (begin, now - ARRIVAL_SECONDS, now))
    rows = jobs.store_rows(changes, first_order=first_order).where(F.col("expires_at") > instant_lit(now))
    live.replace(rows.coalesce(1), first_order=first_order)
    append_polls(history, changes, series, regions, begin, end, first_order)


def keep_running(spark: SparkSession, messages: DataFrame, rules: DataFrame, series: DataFrame, regions: DataFrame, root: str, rounds: int | None = None, every_s: float = POLL_SECONDS) -> None:
    """Run the streams under ``root`` and refresh live table and history every ``every_s`` seconds, for so many rounds or until stopped."""
    use_utc(spark)
    live, history = live_table(spark, root), panel_history(spark, root)
    paths = jobs.access_metrics(spark, messages, rules, root, available_now=False, keep=KEEP_CHANGES)
    try:
        while rounds is None or rounds > 0:
            time.sleep(every_s)
            for query in paths["queries"]:
                if query.exception() is not None:
                    raise query.exception()
            refresh(spark, paths["store"], live, history, series, regions)
            rounds = rounds and rounds - 1
    finally:
        for query in paths["queries"]:
            query.stop()
