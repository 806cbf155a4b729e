"""Records back to log lines, the inverse of the line grammar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.functions.logline import wall_clock

# English month abbreviations, title case, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def offset_text(date_time: Column, event_time: Column) -> Column:
    """``+hhmm``/``-hhmm``: the written wall clock minus the UTC instant."""
    wall = wall_clock(
        date_time["year"], date_time["month"], date_time["day"],
        date_time["hour"], date_time["minute"], date_time["second"],
    )
    minutes = ((wall - F.unix_seconds(event_time)) / 60).cast("long")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    # Two digits of hours at most; what is beyond them goes to the minutes.
    hours = F.least((mag / 60).cast("long"), F.lit(99))
    return F.concat(sign, _two(hours), _two(mag - 60 * hours))


def format_line(prefix: str = "") -> Column:
    """Render the record columns (optionally under a struct prefix) as one line."""

    def c(name):
        return F.col(f"{prefix}{name}")

    dt_ = c("date_time")
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), dt_["month"])
    time_text = F.concat(
        _two(dt_["day"]), F.lit("/"), month, F.lit("/"), F.lpad(dt_["year"].cast("string"), 4, "0"),
        F.lit(":"), _two(dt_["hour"]), F.lit(":"), _two(dt_["minute"]), F.lit(":"), _two(dt_["second"]),
    )
    request = F.concat_ws(" ", c("method"), c("endpoint"), c("protocol"))
    return F.concat(
        F.concat_ws(" ", c("country_code"), c("host"), c("client_id"), c("user_id")),
        F.lit(" ["), time_text, F.lit(" "), offset_text(dt_, c("event_time")), F.lit('] "'),
        request, F.lit('" '),
        F.lpad(c("response_code").cast("string"), 3, "0"), F.lit(" "),
        c("content_size").cast("string"), F.lit(' "'), c("user_agent"), F.lit('"'),
    )
