"""The expiring metric store, read as of a point in time.

The store receives writes ``(metric, series_key, stamp, hits, write_time,
ttl_s)``. For each ``(metric, series_key, stamp)`` it keeps the last write
(greatest ``write_time``, ties to the larger ``hits``); a write with NULL hits
removes the row, and a row expires ``ttl_s`` seconds after its write (never,
for NULL ``ttl_s``). Readers see it as of an instant ``as_of``:

* ``live_rows``    -- rows alive at ``as_of`` (only writes up to ``as_of`` count);
* ``latest_rows``  -- per key, the live row with the greatest stamp and *its* count;
* ``fresh``        -- whether a latest row is at most the freshness limit old.

Everything is a hash or sort aggregate with partial aggregation per task, so
a hot key (status 200, the single orders key) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.config import FRESHNESS_SECONDS
from logpulse.session import instant_lit

STORE_KEY = ("metric", "series_key", "stamp")


def _seconds(col) -> Column:
    return F.make_dt_interval(secs=col)


# Radix of the packed write order: a 32-bit value shifted by 2**31 + 1 lies
# in [1, 2**32], and 0 stands for NULL.
_RADIX = 2**33


def _rank(value: Column) -> Column:
    return F.when(value.isNull(), F.lit(0).cast("long")).otherwise(value.cast("long") + (2**31 + 1))


def _dec(n: int) -> Column:
    import decimal

    return F.lit(decimal.Decimal(n)).cast("decimal(38,0)")


def write_order(write_time: Column, hits: Column, ttl_s: Column) -> Column:
    """One exact ``decimal(38,0)`` that orders writes like ``(write_time, hits, ttl_s)``, NULLs lowest.

    ``write_time`` (microseconds), ``hits`` and ``ttl_s`` are the digits of a
    mixed-radix number, so ``max`` of it is the last write, decided the way
    the store decides (greatest write time, ties to the larger count). A
    single decimal keeps the aggregate a hash aggregate; a ``max`` over a
    struct would fall back to sorting.
    """
    wt = F.unix_micros(write_time).cast("decimal(38,0)")
    return (wt * _dec(_RADIX) + _rank(hits)) * _dec(_RADIX) + _rank(ttl_s)


def _unrank(digit: Column) -> Column:
    return F.when(digit == 0, F.lit(None).cast("int")).otherwise((digit - (2**31 + 1)).cast("int"))


def decode_write_order(order: Column) -> dict:
    """``write_time``, ``hits`` and ``ttl_s`` back from ``write_order``."""
    low = F.pmod(order, _dec(_RADIX))
    pair = F.pmod(order, _dec(_RADIX * _RADIX))
    hits = ((pair - low) / _dec(_RADIX)).cast("long")
    micros = ((order - pair) / _dec(_RADIX * _RADIX)).cast("long")
    return {
        "hits": _unrank(hits),
        "write_time": F.timestamp_micros(micros),
        "ttl_s": _unrank(low.cast("long")),
    }


def resolve_writes(writes: DataFrame, as_of=None) -> DataFrame:
    """The last write per (metric, series_key, stamp), among writes up to ``as_of``.

    Output: metric, series_key, stamp, hits, write_time, ttl_s. Exact repeats
    collapse into one write.
    """
    if as_of is not None:
        writes = writes.where(F.col("write_time") <= instant_lit(as_of))
    last = F.max(write_order(F.col("write_time"), F.col("hits"), F.col("ttl_s"))).alias("_order")
    decoded = decode_write_order(F.col("_order"))
    return writes.groupBy(*STORE_KEY).agg(last).select(
        *STORE_KEY, decoded["hits"].alias("hits"), decoded["write_time"].alias("write_time"), decoded["ttl_s"].alias("ttl_s")
    )


def with_expiry(resolved: DataFrame) -> DataFrame:
    """Add ``expires_at``: write time plus ttl, NULL for rows that never expire."""
    return resolved.withColumn(
        "expires_at",
        F.when(F.col("ttl_s").isNotNull(), F.col("write_time") + _seconds(F.col("ttl_s"))),
    )


def live_rows(writes: DataFrame, as_of) -> DataFrame:
    """Rows of the store alive at ``as_of``: metric, series_key, stamp, count, write_time, expires_at."""
    t = instant_lit(as_of)
    resolved = with_expiry(resolve_writes(writes, as_of))
    alive = F.col("hits").isNotNull() & (F.col("expires_at").isNull() | (t < F.col("expires_at")))
    return resolved.where(alive).select(
        *STORE_KEY,
        F.col("hits").cast("long").alias("count"),
        "write_time",
        "expires_at",
    )


def latest_rows(live: DataFrame) -> DataFrame:
    """Per (metric, series_key): the live row with the greatest stamp and that row's count.

    A key has one live row per stamp, so ``max_by`` over the stamp is exact.
    """
    return live.groupBy("metric", "series_key").agg(
        F.max("stamp").alias("stamp"), F.max_by("count", "stamp").alias("count")
    )


def is_fresh(stamp: Column, as_of, freshness_s: int = FRESHNESS_SECONDS) -> Column:
    """A row is fresh while ``stamp + freshness >= as_of`` (inclusive)."""
    return stamp + _seconds(F.lit(freshness_s)) >= instant_lit(as_of)


def fresh_rows(latest: DataFrame, as_of, freshness_s: int = FRESHNESS_SECONDS) -> DataFrame:
    """Latest rows that are fresh at ``as_of``; stale keys are dropped."""
    return latest.where(is_fresh(F.col("stamp"), as_of, freshness_s))


def zero_if_stale(latest: DataFrame, as_of, freshness_s: int = FRESHNESS_SECONDS) -> DataFrame:
    """Every latest row, with ``shown`` = its count when fresh, else 0."""
    return latest.withColumn(
        "shown",
        F.when(is_fresh(F.col("stamp"), as_of, freshness_s), F.col("count")).otherwise(F.lit(0).cast("long")),
    )


def share_of_total(rows: DataFrame, group_cols=("metric",)) -> DataFrame:
    """Add ``percent``: 100 x count / the group's total, rounded half up to one decimal.

    The totals are one aggregate (a row per group) joined back, not a window
    over a whole metric, so a metric with millions of keys is not sorted in
    one task. NULL when the total is 0.
    """
    group_cols = list(group_cols)
    totals = rows.groupBy(*group_cols).agg(F.sum("count").alias("_total"))
    pct = F.round(F.try_divide(F.col("count").cast("double") * 100.0, F.col("_total").cast("double")), 1)
    return rows.join(totals, group_cols, "inner").withColumn(
        "percent", F.when(F.col("_total") != 0, pct)
    ).drop("_total")


def stack(rows: DataFrame, group_cols, order_col: str = "series_order") -> DataFrame:
    """Stack series within each group: the first-listed series ends on top.

    ``stack_lower`` sums the counts of series with a greater ``order_col``;
    ``stack_upper`` adds the series' own count; ``stack_total`` sums them all.
    A group is one chart at one time, a handful of rows.
    """
    from pyspark.sql import Window

    group_cols = list(group_cols)
    at_or_after = (
        Window.partitionBy(*group_cols)
        .orderBy(F.col(order_col).desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = Window.partitionBy(*group_cols, order_col)
    everything = Window.partitionBy(*group_cols)
    lower = F.sum("count").over(at_or_after) - F.sum("count").over(same)
    return (
        rows.withColumn("stack_lower", lower.cast("long"))
        .withColumn("stack_upper", (F.col("stack_lower") + F.col("count")).cast("long"))
        .withColumn("stack_total", F.sum("count").over(everything).cast("long"))
    )


def metric_tables(rows: DataFrame, time_col: str = "timestamp") -> dict:
    """The long metric table as six typed tables, registered as temporary views.

    ``rows`` has ``metric``, ``series_key``, a time column and ``count``. Each
    view restores its metric's key name and type (``requests.response_code``
    and ``orders.id`` are integers) and is named after the metric, prefixed
    ``metric_`` (``metric_orders`` does not clash with an ``orders`` table).
    """
    from logpulse.schemas import METRIC_KEYS

    tables = {}
    for metric, (key, key_type) in METRIC_KEYS.items():
        typed = rows.where(F.col("metric") == metric).select(
            F.col("series_key").cast(key_type).alias(key), F.col(time_col).alias("timestamp"), "count"
        )
        typed.createOrReplaceTempView(f"metric_{metric}")
        tables[metric] = typed
    return tables
