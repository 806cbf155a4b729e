"""The access-log line grammar.

A line is four non-blank tokens (country code, host, client id, user id), a
bracketed ``dd/Mon/yyyy:HH:mm:ss +hhmm`` time, a quoted request of one to three
tokens, a three-digit status or ``-``, a size in digits or ``-``, and up to
two optionally quoted trailing fields of which the first is the user agent::

    se 10.0.0.8 - - [01/Jan/2024:00:00:07 +0000] "GET /store/search?name=boots HTTP/1.1" 200 5012 "Firefox/81.0"

The whole line is matched once: ``regexp_replace`` rewrites a matching line
into its capture groups joined by spaces and ``split`` cuts them apart. A line
that does not match comes back unchanged, which is how a non-match is told
apart without running the pattern a second time (a match always loses the
space after the first token).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full line, anchored at both ends. Groups: 1-4 tokens; 5-10 day, month
# name, year, hour, minute, second; 11-13 offset sign, hours, minutes; 14-16
# method, endpoint, protocol; 17 status; 18 size; 19 and 20 the trailing fields:
# the user agent alone, or a referer and the user agent.
LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) (\S+) "
    r"\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})\] "
    r'"(\S+)(?: (\S+))?(?: (\S+))?"'
    r" (\d{3}|-) (\d+|-)"
    r'\s?"?([^"]*)"?(?:\s?"?([^"]*)"?)?$'
)

GROUPS = 19
# No group but the last can hold a space, so any other byte of a line is safe.
SEPARATOR = " "

# English month abbreviations, January first; matched in any case.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ("no_match", "bad_time", "bad_status", "bad_size")


def rewrite_line(line: Column, second_field: bool = False) -> Column:
    """The line's first 19 capture groups joined by spaces; the line itself if it does not match.

    With ``second_field`` the 20th follows after a quote, which neither of the two can hold.
    """
    replacement = SEPARATOR.join(f"${i}" for i in range(1, GROUPS + 1))
    return F.regexp_replace(line, LINE_PATTERN, replacement + ('"$20' if second_field else ""))


def split_groups(rewritten: Column, line: Column) -> Column:
    """Array of the capture groups from ``rewrite_line``; NULL for a non-match."""
    return F.when(rewritten != line, F.split(rewritten, SEPARATOR, GROUPS))


def line_parts(line: Column) -> Column:
    """Array of the 19 capture groups of a matching line, else NULL."""
    return split_groups(rewrite_line(line), line)


def month_number(name: Column) -> Column:
    """1-12 for an English month abbreviation in any case, else NULL."""
    return F.nullif(F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(name)), F.lit(0)).cast("int")


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month, leap years included."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def epoch_day(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date (days-from-civil).

    Plain integer arithmetic, so it stays inside generated code; it is used
    only after the date has been checked to exist.
    """
    y = year - F.when(month <= 2, 1).otherwise(0)
    era = F.floor(y / 400)
    yoe = y - era * 400
    mp = F.when(month > 2, month - 3).otherwise(month + 9)
    doy = F.floor((153 * mp + 2) / 5) + day - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


def wall_clock(year, month, day, hour, minute, second) -> Column:
    """Epoch seconds of the written calendar time read as UTC; NULL if impossible.

    Month 1-12, a day that exists in that month and year, hour 0-23, minute
    and second 0-59.
    """
    ok = (
        month.isNotNull()
        & (day >= 1)
        & (day <= days_in_month(year, month))
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
    )
    return F.when(ok, epoch_day(year, month, day) * 86400 + hour * 3600 + minute * 60 + second)


def offset_seconds(sign: Column, hours: Column, minutes: Column) -> Column:
    """Signed seconds east of UTC of a ``+hhmm`` offset."""
    magnitude = hours.cast("int") * 3600 + minutes.cast("int") * 60
    return F.when(sign == "-", -magnitude).otherwise(magnitude)


def event_instant(wall_s: Column, offset_s: Column) -> Column:
    """The UTC instant of a wall-clock time (epoch seconds) written with an offset."""
    return F.timestamp_seconds(wall_s - offset_s)
