"""Defaults shared by every job.

The counting job works in one-minute tumbling windows, keeps each count for an
hour and the dashboard treats a row as current for one minute after its stamp.
All of them are parameters of the functions that use them; these are only the
defaults.
"""

import datetime as dt

# Counting window, retention and dashboard freshness, in seconds.
WINDOW_SECONDS = 60
RETENTION_SECONDS = 3600
FRESHNESS_SECONDS = 60

# Lateness up to which streams that keep state (visits, retries) remember what they have seen.
STREAM_LATENESS_SECONDS = 6 * 3600

# How far a server's clock may run ahead before the repeats of its lines go unnoticed.
RETRY_CLOCK_SECONDS = 3600

# The stream's store knows by which half minute each count had arrived.
ARRIVAL_SECONDS = 30

# The dashboard polls all panels once a minute, this many seconds into it.
POLL_SECONDS = 60
POLL_AT_SECOND = 30

# Micro-batch interval of the continuous jobs.
TRIGGER_INTERVAL = "10 seconds"

# Topic the access-log producer publishes to.
TOPIC = "access-log"

# Snapshot time used by the store and panel jobs when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2025, 3, 30, 10, 15, 30, tzinfo=dt.timezone.utc)

# Metric names, in the order the dashboard lists its panels.
METRICS = ("requests", "searches", "orders", "countries", "os", "browsers")
