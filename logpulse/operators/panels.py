"""The six dashboard panels, computed from latest store rows.

Each builder takes latest rows with an ``as_of`` column and a list of
grouping columns: empty for one snapshot, the poll columns for a replay of
many polls. Freshness is always judged against that row's ``as_of``.

* requests, searches -- the configured series; a stale series shows 0;
  stacked with the first-listed series on top.
* orders             -- the newest orders row, only while fresh.
* countries          -- fresh rows of mapped countries, by region code.
* os, browsers       -- fresh rows with their share of the fresh total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.config import FRESHNESS_SECONDS
from logpulse.operators.metrics import ORDER_KEY
from logpulse.operators.store import share_of_total, stack

SERIES_PANELS = ("requests", "searches")
SHARE_PANELS = {"os": "os", "browsers": "browser"}


def _fresh(latest: DataFrame, freshness_s: int = FRESHNESS_SECONDS):
    return F.col("stamp") + F.make_dt_interval(secs=F.lit(freshness_s)) >= F.col("as_of")


def tracked_series(latest: DataFrame, series: DataFrame, panel: str | None = None) -> DataFrame:
    """Latest rows of the charted series, matched on exact key text.

    ``series`` is the chart configuration (panel, series_key, series_order). Unlisted keys are dropped.
    """
    cfg = series.select("panel", "series_key", "series_order")
    if panel is not None:
        cfg = cfg.where(F.col("panel") == panel)
    rows = latest.where(F.col("metric").isin(*SERIES_PANELS))
    return rows.join(
        cfg, (rows["metric"] == cfg["panel"]) & (rows["series_key"] == cfg["series_key"]), "inner"
    ).drop(cfg["series_key"])


def series_panel(latest: DataFrame, series: DataFrame, panel: str, group=(), freshness_s=FRESHNESS_SECONDS) -> DataFrame:
    """Stacked chart rows for ``requests`` or ``searches``; a stale series shows 0."""
    matched = tracked_series(latest.where(F.col("metric") == panel), series, panel)
    shown = matched.withColumn(
        "count", F.when(_fresh(matched, freshness_s), F.col("count")).otherwise(F.lit(0).cast("long"))
    )
    stacked = stack(shown, [*group, "panel"])
    return stacked.select(
        *group, "series_key", "series_order", "count", "stack_lower", "stack_upper", "stack_total"
    )


def orders_panel(latest: DataFrame, group=(), freshness_s=FRESHNESS_SECONDS) -> DataFrame:
    """The newest orders row while it is fresh."""
    rows = latest.where((F.col("metric") == "orders") & (F.col("series_key") == ORDER_KEY))
    return rows.where(_fresh(rows, freshness_s)).select(*group, "stamp", "count")


def countries_panel(latest: DataFrame, regions: DataFrame, group=(), freshness_s=FRESHNESS_SECONDS) -> DataFrame:
    """Fresh latest country rows of mapped countries (exact, case-sensitive codes)."""
    rows = latest.where(F.col("metric") == "countries")
    rows = rows.where(_fresh(rows, freshness_s))
    reg = regions.select(F.col("country_code").alias("series_key"), "iso_a2")
    return rows.join(reg, "series_key", "inner").select(*group, "iso_a2", "count")


def share_panel(latest: DataFrame, panel: str, group=(), freshness_s=FRESHNESS_SECONDS) -> DataFrame:
    """Fresh rows of ``os`` or ``browsers`` with their percentage of the fresh total."""
    rows = latest.where(F.col("metric") == panel)
    rows = rows.where(_fresh(rows, freshness_s))
    shared = share_of_total(rows, [*group, "metric"])
    return shared.select(*group, F.col("series_key").alias(SHARE_PANELS[panel]), "count", "percent")


def _classified(latest: DataFrame, series: DataFrame, regions: DataFrame, freshness_s: int) -> DataFrame:
    """Latest rows (one panel per group) with what each panel makes of them.

    Adds ``series_order`` (configured series), ``iso_a2`` (mapped country),
    ``fresh`` and ``shows`` -- in one pass with two lookups, so the
    latest rows are computed once for all panels instead of once per panel.
    """
    cfg = series.select(F.col("panel").alias("_cp"), F.col("series_key").alias("_ck"), "series_order")
    reg = regions.select(F.col("country_code").alias("_rc"), "iso_a2")
    metric = F.col("metric")
    rows = latest.join(
        cfg, (metric == F.col("_cp")) & (F.col("series_key") == F.col("_ck")), "left"
    ).join(reg, (metric == F.lit("countries")) & (F.col("series_key") == F.col("_rc")), "left")
    fresh = _fresh(rows, freshness_s)
    shows = (
        F.when(metric.isin(*SERIES_PANELS), F.col("_cp").isNotNull())
        .when(metric == "orders", fresh & (F.col("series_key") == ORDER_KEY))
        .when(metric == "countries", fresh & F.col("_rc").isNotNull())
        .when(metric.isin(*SHARE_PANELS), fresh)
        .otherwise(F.lit(False))
    )
    return rows.withColumn("fresh", fresh).withColumn("shows", shows).drop("_cp", "_ck", "_rc")


def shown_points(
    latest: DataFrame, series: DataFrame, regions: DataFrame, group=(), freshness_s=FRESHNESS_SECONDS, region_codes: bool = True
) -> DataFrame:
    """Every panel's points as ``(group..., panel, series_key, count)``.

    A series panel shows each configured series (0 when stale), orders its
    fresh row, the map each fresh mapped country (by region code, or by its key
    without ``region_codes``), the pies each fresh family.
    """
    group = list(group)
    rows = _classified(latest, series, regions, freshness_s).where(F.col("shows"))
    count = F.when(F.col("metric").isin(*SERIES_PANELS) & ~F.col("fresh"), F.lit(0).cast("long")).otherwise(
        F.col("count")
    )
    key = F.when((F.col("metric") == "countries") & F.lit(region_codes), F.col("iso_a2")).otherwise(F.col("series_key"))
    return rows.select(*group, F.col("metric").alias("panel"), key.alias("series_key"), count.alias("count"))


def stacked_points(latest: DataFrame, series: DataFrame, group, freshness_s=FRESHNESS_SECONDS) -> DataFrame:
    """Stacked series rows of the request and search charts, per group (one chart each)."""
    rows = latest.where(F.col("metric").isin(*SERIES_PANELS))
    cfg = series.select(F.col("panel").alias("metric"), "series_key", "series_order")
    matched = rows.join(cfg, ["metric", "series_key"], "inner")
    shown = matched.withColumn(
        "count", F.when(_fresh(matched, freshness_s), F.col("count")).otherwise(F.lit(0).cast("long"))
    )
    return stack(shown, list(group)).select(
        *group, "series_key", "series_order", "count", "stack_lower", "stack_upper", "stack_total"
    )
