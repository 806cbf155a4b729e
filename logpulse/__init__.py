"""logpulse: web access-log analytics on Spark.

Raw access-log lines (from a message stream or landed log files) become typed
records; malformed lines go to a quarantine table. Records are counted per
minute six ways (searches, orders, countries, response codes, browsers and
operating systems) with the same DataFrame code for batch and Structured
Streaming. The counts live in an expiring metric store that dashboards read
as snapshots: the latest row per key, shares of the total, stacked series and
a replay of what every dashboard poll showed.

Subpackages:

* ``sources``   -- readers for message streams, log archives and the store.
* ``functions`` -- column expressions: the line grammar, times, endpoints,
  user-agent families, line rendering and viewer clocks.
* ``operators`` -- DataFrame-to-DataFrame building blocks: parsing, windowed
  counts, metric rows, the store, series matching, shares, sketches.
* ``plans``     -- end-to-end jobs: dashboard panels, poll replay, backfill,
  reports and synthetic traffic.
* ``streaming`` -- the continuous ingest and counting jobs.
"""

__version__ = "0.1.0"
