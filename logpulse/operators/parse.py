"""Lines to typed access records, with a reject reason for the rest.

``parse_lines`` keeps every input row: accepted lines get the record columns
and a NULL ``reject_reason``; the others keep only their raw text and the
first reason that applies (``no_match``, ``bad_time``, ``bad_status``,
``bad_size``). ``split_rejects`` and ``access_rejects`` take the two sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.logline import (
    event_instant,
    month_number,
    offset_seconds,
    rewrite_line,
    split_groups,
    wall_clock,
)
from logpulse.schemas import RECORD_COLUMNS


def parse_lines(df: DataFrame, line_col: str = "line", keep=(), has_referer: bool = False) -> DataFrame:
    """Parse ``line_col``; carry the ``keep`` columns through.

    Output: ``keep`` columns, ``raw``, the record columns and ``reject_reason``.
    The first trailing field of a line is its user agent. With ``has_referer``, lines that have a second one
    carry a referer before the agent, and a column ``referer`` follows the record columns.
    The pattern runs once per line: its groups are materialised as an array
    by a generator, so later filters on the result cannot re-run it.
    """
    keep = list(keep)
    typed = _typed(_matched(df, line_col, keep, raw=True, second_field=has_referer), keep)
    p = F.col("p")
    year, month, day = F.col("_year"), F.col("_month"), F.col("_day")
    hour, minute, second = F.col("_hour"), F.col("_minute"), F.col("_second")
    wall = F.col("_wall")
    status, size_value = p[16], F.col("_size")
    reason = (
        F.when(p.isNull(), "no_match")
        .when(wall.isNull(), "bad_time")
        .when(status == "-", "bad_status")
        .when(size_value.isNull(), "bad_size")
    )
    fields = {
        "country_code": p[0],
        "host": p[1],
        "client_id": p[2],
        "user_id": p[3],
        "date_time": F.struct(
            year.alias("year"),
            month.alias("month"),
            day.alias("day"),
            hour.alias("hour"),
            minute.alias("minute"),
            second.alias("second"),
        ),
        "method": p[13],
        "endpoint": F.nullif(p[14], F.lit("")),
        "protocol": F.nullif(p[15], F.lit("")),
        "response_code": status.try_cast("int"),
        "content_size": size_value,
        "user_agent": p[18],
        "event_time": event_instant(wall, F.col("_offset")),
    }
    if has_referer:
        first, second = (F.split_part(p[18], F.lit('"'), F.lit(i)) for i in (1, 2))
        two = second.rlike(r"\S")
        fields |= {"user_agent": F.when(two, second).otherwise(first), "referer": F.when(two, first)}
    with_reason = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return with_reason.select(
        *keep,
        "raw",
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        "reject_reason",
    )


def _matched(df: DataFrame, line_col: str, keep, raw: bool, second_field: bool = False) -> DataFrame:
    """``keep`` columns, optionally ``raw``, and ``p``: the line's groups or NULL.

    The rewritten line is produced by a generator (one row in, one row out),
    which Catalyst does not fold into later projections or filters, so the
    pattern is evaluated exactly once per line.
    """
    line = F.col(line_col)
    staged = df.select(*keep, line.alias("raw"), F.inline(F.array(F.struct(rewrite_line(line, second_field).alias("_rw")))))
    return staged.select(
        *keep,
        *(["raw"] if raw else []),
        split_groups(F.col("_rw"), F.col("raw")).alias("p"),
    )


def _typed(staged: DataFrame, keep) -> DataFrame:
    """Add the typed time and size fields of ``p``, computed once per line.

    Like the rewritten line, they come out of a one-row generator, so the
    calendar arithmetic sees plain columns instead of re-deriving each field
    wherever it is used.
    """
    p = F.col("p")
    size = p[17]
    fields = F.struct(
        p[6].cast("int").alias("_year"),
        month_number(p[5]).alias("_month"),
        p[4].cast("int").alias("_day"),
        p[7].cast("int").alias("_hour"),
        p[8].cast("int").alias("_minute"),
        p[9].cast("int").alias("_second"),
        offset_seconds(p[10], p[11], p[12]).alias("_offset"),
        F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long")).alias("_size"),
    )
    exploded = staged.select(*staged.columns, F.inline(F.array(fields)))
    wall = wall_clock(
        F.col("_year"), F.col("_month"), F.col("_day"), F.col("_hour"), F.col("_minute"), F.col("_second")
    )
    return exploded.withColumn("_wall", wall)


def split_rejects(parsed: DataFrame, keep=()) -> DataFrame:
    """Accepted records only: ``keep`` columns and the record columns."""
    return parsed.where(F.col("reject_reason").isNull()).select(*keep, *RECORD_COLUMNS)


def access_rejects(parsed: DataFrame, keep=()) -> DataFrame:
    """Rejected lines only: ``keep`` columns, the raw line and its reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(*keep, "raw", "reject_reason")


def numeric_fields(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """Status and size text of grammar-matching lines and their numbers.

    ``response_code`` is NULL for ``-``; ``content_size`` is 0 for ``-`` and
    NULL beyond the 64-bit range.
    """
    staged = _matched(lines, line_col, keep, raw=False)
    p = F.col("p")
    return staged.where(p.isNotNull()).select(
        *keep,
        p[16].alias("status_text"),
        p[17].alias("size_text"),
        p[16].try_cast("int").alias("response_code"),
        F.when(p[17] == "-", F.lit(0).cast("long")).otherwise(p[17].try_cast("long")).alias("content_size"),
    )
