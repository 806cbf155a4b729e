"""Helpers that build message tables from literal log lines."""

from __future__ import annotations

import datetime as dt

from logpulse.schemas import MESSAGE_SCHEMA

# A made-up, well-formed log line; tests derive variants from it by changing one part.
BASE = (
    'se 10.0.0.8 - - [01/Jan/2024:00:00:07 +0000] "GET /store/search?name=boots HTTP/1.1" 200 5012 "Firefox/81.0"'
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, lines, start=T0, step_s=1):
    """One message per line (None for a null value), partition 0, offsets from 0."""
    rows = []
    for i, line in enumerate(lines):
        value = None if line is None else (line if isinstance(line, bytes) else line.encode("utf-8"))
        rows.append(("access-log", 0, i, start + dt.timedelta(seconds=i * step_s), None, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
