"""The bracketed log time on its own: ``dd/Mon/yyyy:HH:mm:ss +hhmm``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.logline import event_instant, month_number, offset_seconds, wall_clock

TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})\z"


def bracket_text(line: Column) -> Column:
    """Text between the first ``[`` and the next ``]``; NULL if there is none."""
    start = F.instr(line, "[")
    end = F.call_function("locate", F.lit("]"), line, start + 1)
    return F.when((start > 0) & (end > 0), F.substring(line, start + 1, end - start - 1))


def parse_time_text(text: Column) -> Column:
    """Struct of ``valid``, ``date_time`` and ``event_time`` for a time text."""
    sep = "\u0001"
    rewritten = F.regexp_replace(text, TIME_PATTERN, sep.join(f"${i}" for i in range(1, 10)))
    parts = F.when(rewritten != text, F.split(rewritten, sep, -1))
    day, mon, year = parts[0].cast("int"), parts[1], parts[2].cast("int")
    hour, minute, second = parts[3].cast("int"), parts[4].cast("int"), parts[5].cast("int")
    month = month_number(mon)
    wall = wall_clock(year, month, day, hour, minute, second)
    valid = parts.isNotNull() & wall.isNotNull()
    date_time = F.struct(
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
    )
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, date_time).alias("date_time"),
        F.when(valid, event_instant(wall, offset_seconds(parts[6], parts[7], parts[8]))).alias(
            "event_time"
        ),
    )


def parse_time_frame(df: DataFrame, text_col: str, keep=()) -> DataFrame:
    """``keep``, the text, ``valid``, ``date_time`` and ``event_time`` for a time-text column.

    The pattern's groups and the typed fields come out of one-row generators,
    so each is computed once per row and the calendar arithmetic works on
    plain columns.
    """
    keep = list(keep)
    sep = "\u0001"
    text = F.col(text_col)
    rewritten = F.regexp_replace(text, TIME_PATTERN, sep.join(f"${i}" for i in range(1, 10)))
    staged = df.select(*keep, text.alias(text_col), F.inline(F.array(F.struct(rewritten.alias("_rw")))))
    staged = staged.select(
        *keep, text_col, F.when(F.col("_rw") != F.col(text_col), F.split(F.col("_rw"), sep, -1)).alias("_parts")
    )
    parts = F.col("_parts")
    typed = staged.select(
        *keep,
        text_col,
        F.inline(
            F.array(
                F.struct(
                    parts.isNotNull().alias("_matched"),
                    parts[2].cast("int").alias("_year"),
                    month_number(parts[1]).alias("_month"),
                    parts[0].cast("int").alias("_day"),
                    parts[3].cast("int").alias("_hour"),
                    parts[4].cast("int").alias("_minute"),
                    parts[5].cast("int").alias("_second"),
                    offset_seconds(parts[6], parts[7], parts[8]).alias("_offset"),
                )
            )
        ),
    )
    c = {n: F.col(f"_{n}") for n in ("year", "month", "day", "hour", "minute", "second")}
    wall = wall_clock(c["year"], c["month"], c["day"], c["hour"], c["minute"], c["second"])
    with_wall = typed.withColumn("_wall", wall)
    valid = F.col("_matched") & F.col("_wall").isNotNull()
    date_time = F.struct(*[c[n].alias(n) for n in ("year", "month", "day", "hour", "minute", "second")])
    return with_wall.select(
        *keep,
        text_col,
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, date_time).alias("date_time"),
        F.when(valid, event_instant(F.col("_wall"), F.col("_offset"))).alias("event_time"),
    )
