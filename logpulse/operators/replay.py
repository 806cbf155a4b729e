"""Latest store rows as of many instants at once (dashboard poll replay).

Evaluating the store separately at every poll would scan all writes once per
poll. Instead each write becomes a *live interval*: the span in which it is
the current version of its ``(metric, series_key, stamp)`` and not expired::

    live_from  = write_time
    live_until = min(next write of the same row, write_time + ttl_s)   (open if neither)

A NULL-hits write has no interval (it deletes the row). A poll at instant
``t`` sees exactly the intervals with ``live_from <= t < live_until``, and
its latest row per key is the one with the greatest stamp among them.

Many rows of a key are live at once (an hour of minutes, and all that never expire), but only the one with
the greatest stamp is shown. So the minutes that an interval covers whole are cut into blocks of 1, 2, 4, 8 ...
minutes, each starting at a multiple of its length: a few blocks even for a row that lives for years. Of
each block only the newest row is kept. A minute lies in one block of each length, hence the
newest row of a few blocks is the newest one that covers the minute. A probe compares them and the
intervals that begin or end within its minute, about two for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def live_intervals(writes: DataFrame) -> DataFrame:
    """metric, series_key, stamp, count, live_from, live_until (NULL: open)."""
    row = Window.partitionBy("metric", "series_key", "stamp").orderBy(
        F.col("write_time").asc_nulls_first(), F.col("hits").asc_nulls_first(), F.col("ttl_s").asc_nulls_first()
    )
    ttl_end = F.when(
        F.col("ttl_s").isNotNull(), F.col("write_time") + F.make_dt_interval(secs=F.col("ttl_s"))
    )
    versions = writes.withColumn("_next", F.lead("write_time").over(row))
    until = F.least(F.col("_next"), ttl_end)
    return (
        versions.where(F.col("hits").isNotNull())
        .select(
            "metric",
            "series_key",
            "stamp",
            F.col("hits").cast("long").alias("count"),
            F.col("write_time").alias("live_from"),
            until.alias("live_until"),
        )
        .where(F.col("live_until").isNull() | (F.col("live_until") > F.col("live_from")))
    )


#: Stands for the length of a block that is a minute covered in part.
PART = -1


def _entries(rows: DataFrame, levels: int, end: int) -> DataFrame:
    """The blocks that each row covers: metric, series_key, level, block, starts, ends, stamp, count, with the newest row of each block.

    ``rows`` are live from ``starts`` to before ``ends``. Of minutes covered in part every row is kept, with these times.
    """
    level = F.col("level")
    part = F.array_distinct(F.array(*[F.when(F.col(c) % MINUTE != 0, F.floor(F.col(c) / MINUTE)) for c in ("starts", "ends")]))
    # The first block of a length that lies inside and the one after the last; a block of an odd number is no half of a larger one inside.
    low, high = F.expr("-shiftright(-ceil(starts / 60000000), greatest(level, 0))"), F.expr("shiftright(floor(ends / 60000000), greatest(level, 0))")
    halves = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    cut = rows.withColumn("level", F.explode(F.sequence(F.lit(PART), F.lit(levels)))).withColumns({"low": low, "high": high})
    blocks = cut.withColumn("block", F.explode(F.when(level == PART, part).when(F.col("low") < F.col("high"), halves))).where("block IS NOT NULL")
    times = [F.when(level == PART, F.col("starts")).otherwise(0).alias("starts"), F.when(level == PART, F.col("ends")).otherwise(end).alias("ends")]
    return blocks.groupBy("metric", "series_key", "level", "block", *times).agg(F.max("stamp").alias("stamp"), F.max_by("count", "stamp").alias("count"))


def latest_at_probes(
    intervals: DataFrame,
    probes: DataFrame,
    probe_time: str = "as_of",
    probe_metric: str = "metric",
    probe_cols=(),
) -> DataFrame:
    """Latest rows per probe and key.

    ``probes`` has one row per instant to evaluate, with its metric. Output:
    ``probe_cols``, ``as_of``, metric, series_key, stamp, count.
    """
    cols = [F.col(c).alias(f"p{i}") for i, c in enumerate(probe_cols)]
    asked = probes.select(*cols, F.col(probe_time).alias("as_of"), F.col(probe_metric).alias("metric"))
    lo, hi = asked.agg(F.min(F.unix_micros("as_of")), F.max(F.unix_micros("as_of"))).first()
    lo = (lo or 0) // MINUTE * MINUTE
    minutes = ((hi or lo) - lo) // MINUTE + 1
    end, levels = minutes * MINUTE, int(minutes).bit_length()
    asked = asked.withColumn("at", F.unix_micros("as_of") - lo).withColumn("minute", F.floor(F.col("at") / MINUTE))

    starts, ends = F.greatest(F.unix_micros("live_from") - lo, F.lit(0)), F.least(F.coalesce(F.unix_micros("live_until") - lo, F.lit(end)), F.lit(end))
    entries = _entries(intervals.select("metric", "series_key", "stamp", "count", starts.alias("starts"), ends.alias("ends")).where("starts < ends"), levels, end)
    blocks = asked.select("metric", "minute").distinct().withColumn("level", F.explode(F.sequence(F.lit(PART), F.lit(levels))))
    blocks = blocks.withColumn("block", F.expr("shiftright(minute, greatest(level, 0))"))
    row = F.struct("stamp", "count", "starts", "ends")
    live = blocks.join(entries, ["metric", "level", "block"]).groupBy("metric", "series_key", "minute").agg(F.collect_list(row).alias("rows"))
    shown = F.filter("rows", lambda r: (r["starts"] <= F.col("at")) & (F.col("at") < r["ends"]))
    newest = F.inline(F.slice(F.sort_array(shown, asc=False), 1, 1))
    seen = asked.join(live, ["metric", "minute"])
    return seen.select(*[F.col(f"p{i}").alias(c) for i, c in enumerate(probe_cols)], "as_of", "metric", "series_key", newest).drop("starts", "ends")
