"""The six per-minute metrics and the long metric-row table.

Every record is unpivoted once into ``(metric, series_key)`` pairs (a search
word, the constant order key ``0``, its country code, its status as text, its
browser and OS family) and counted in one aggregate, instead of six separate
passes over the records. Keys with no traffic in a window get no row; only
orders is filled with zero rows, from its first checkout window to the last
window holding any record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.config import WINDOW_SECONDS
from logpulse.functions.agents import with_families
from logpulse.functions.endpoint import is_checkout, is_search, search_keyword
from logpulse.operators.windows import window_end
from logpulse.session import task_slots

ORDER_KEY = "0"


def metric_pairs(records: DataFrame) -> list:
    """One struct per metric: its name and the record's key, NULL if it does not count.

    Needs ``browser`` and ``os`` columns (see ``with_families``).
    """
    endpoint = F.col("endpoint")
    keyword = search_keyword(endpoint)
    searched = is_search(endpoint) & (keyword != "")

    def pair(metric, key):
        return F.struct(F.lit(metric).alias("metric"), key.alias("series_key"))

    return [
        pair("searches", F.when(searched, keyword)),
        pair("orders", F.when(is_checkout(endpoint), F.lit(ORDER_KEY))),
        pair("countries", F.col("country_code")),
        pair("requests", F.col("response_code").cast("string")),
        pair("browsers", F.col("browser")),
        pair("os", F.col("os")),
    ]


def metric_events(
    records: DataFrame, rules: DataFrame, time_col: str = "event_time", length_s: int = WINDOW_SECONDS
) -> DataFrame:
    """``(metric, series_key, timestamp)`` per counted record and metric."""
    with_fam = with_families(records, rules)
    return (
        with_fam.select(
            window_end(F.col(time_col), length_s).alias("timestamp"),
            F.explode(F.array(*metric_pairs(with_fam))).alias("e"),
        )
        .where(F.col("e.series_key").isNotNull() & F.col("timestamp").isNotNull())
        .select("e.metric", "e.series_key", "timestamp")
    )


def metric_rows(
    records: DataFrame, rules: DataFrame, time_col: str = "event_time", length_s: int = WINDOW_SECONDS
) -> DataFrame:
    """Counts of all six metrics per key and window end: one long table."""
    return (
        metric_events(records, rules, time_col, length_s)
        .groupBy("metric", "series_key", "timestamp")
        .agg(F.count(F.lit(1)).alias("count"))
    )


#: Windows that one row stands for while empty windows are dealt out to the tasks.
GRID_BLOCK = 1440


def order_series(per_window: DataFrame, length_s: int = WINDOW_SECONDS, first_order: int | None = None) -> DataFrame:
    """Checkouts of every window from the first one with a checkout on, 0 for windows without any.

    ``per_window`` has timestamp and count (checkouts, maybe 0) for each window that holds any record, and
    ``first_order`` is the first checkout's window (in seconds) if it is no longer among them. Each of
    them also stands for the empty windows up to the next one. Long gaps are cut into blocks and dealt to all tasks before
    they turn into rows, so a line dated thousands of years ahead costs time but no memory.
    """
    order = Window.orderBy("at")  # a row for each minute with traffic, however much there was
    windows = per_window.select(F.unix_seconds("timestamp").alias("at"), F.col("count").cast("long").alias("count"))
    begun = windows.select(
        "at", "count", F.max("count").over(order).alias("most"), (F.coalesce(F.lead("at").over(order), F.col("at") + length_s) - length_s).alias("last")
    ).where((F.col("most") > 0) | F.coalesce(F.col("at") >= F.lit(first_order), F.lit(False)))
    blocks = begun.select("at", "count", "last", F.explode(F.sequence("at", "last", F.lit(length_s * GRID_BLOCK))).alias("start"))
    end = F.least(F.col("last"), F.col("start") + length_s * (GRID_BLOCK - 1))
    every = blocks.repartition(task_slots(per_window.sparkSession)).select("at", "count", F.explode(F.sequence("start", end, F.lit(length_s))).alias("window"))
    return every.select(F.timestamp_seconds("window").alias("timestamp"), F.when(F.col("window") == F.col("at"), F.col("count")).otherwise(0).alias("count"))


def order_rows(rows: DataFrame, length_s: int = WINDOW_SECONDS, first_order: int | None = None) -> DataFrame:
    """The orders rows of a table of metric rows, with a 0 for each window without a checkout after the first one."""
    checkouts = F.sum(F.when(F.col("metric") == "orders", F.col("count")).otherwise(0))
    series = order_series(rows.groupBy("timestamp").agg(checkouts.alias("count")), length_s, first_order)
    return series.select(F.lit("orders").alias("metric"), F.lit(ORDER_KEY).alias("series_key"), "timestamp", "count")


def order_zero_rows(rows: DataFrame, length_s: int = WINDOW_SECONDS) -> DataFrame:
    """Zero orders rows for windows with no checkout; ``rows`` are metric rows of all metrics."""
    return order_rows(rows, length_s).where("count = 0")


def metric_rows_with_order_zeros(rows: DataFrame, length_s: int = WINDOW_SECONDS, first_order: int | None = None) -> DataFrame:
    """Metric rows plus the orders zero rows."""
    return rows.where("metric != 'orders'").unionByName(order_rows(rows, length_s, first_order))


def searches_per_window(records: DataFrame, time_col="event_time", length_s=WINDOW_SECONDS) -> DataFrame:
    endpoint = F.col("endpoint")
    keyword = search_keyword(endpoint)
    return (
        records.where(is_search(endpoint))
        .select(keyword.alias("keyword"), window_end(F.col(time_col), length_s).alias("timestamp"))
        .where(F.col("keyword") != "")
        .groupBy("keyword", "timestamp")
        .count()
    )


def key_per_window(records: DataFrame, key, name: str, time_col="event_time", length_s=WINDOW_SECONDS) -> DataFrame:
    """Records per window and one key column (country, status or a family)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return (
        records.select(key_col.alias(name), window_end(F.col(time_col), length_s).alias("timestamp"))
        .groupBy(name, "timestamp")
        .count()
    )


def orders_per_window(records: DataFrame, time_col="event_time", length_s=WINDOW_SECONDS) -> DataFrame:
    """Checkouts per window, zero-filled; ``id`` is always 0."""
    stamped = records.select(
        window_end(F.col(time_col), length_s).alias("timestamp"),
        is_checkout(F.col("endpoint")).alias("checkout"),
    )
    per_window = stamped.groupBy("timestamp").agg(F.count_if("checkout").alias("count"))
    return order_series(per_window, length_s).select(F.lit(0).alias("id"), "timestamp", "count")
