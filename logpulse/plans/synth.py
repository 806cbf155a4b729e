"""Seeded synthetic access-log traffic for load and replay tests.

Any table with an id and a time column (such as ``events``) becomes one
request per row. Every choice is a deterministic draw: the first eight hex
digits of ``md5("<seed>:<tag>:<id>")`` as an integer, one tag per field, so
the same input and seed always give the same lines and any partitioning of
the work gives the same result. Time is compressed around ``origin`` so a
sparse table yields a realistic per-minute rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import instant_lit, use_utc
from logpulse.sources.tables import read_table

# Request kinds by the upper bound (exclusive) of their range of draw % 100:
# mostly browsing, with fewer orders than searches.
REQUESTS = (
    (36, "GET /store/search?name={keyword}"),
    (66, "GET /store/item?itemId={item}"),
    (78, "POST /store/checkout?itemId={item}"),
    (93, "GET /"),
    (100, "GET /help/returns"),
)
# Response codes by the upper bound of their range of draw % 100.
STATUSES = ((85, 200), (92, 304), (97, 404), (100, 503))
# User agents by the upper bound of their range of draw % 100.
AGENTS = (
    (30, "Mozilla/5.0 (Windows NT 10.0; Win64; x64; rv:81.0) Gecko/20100101 Firefox/81.0"),
    (40, "Mozilla/5.0 (X11; Linux x86_64; rv:81.0) Gecko/20100101 Firefox/81.0"),
    (50, "Mozilla/5.0 (Macintosh; Intel Mac OS X 10.15; rv:81.0) Gecko/20100101 Firefox/81.0"),
    (65, "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/86.0.4240.75 Safari/537.36"),
    (75, "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/86.0.4240.75 Safari/537.36"),
    (80, "Mozilla/5.0 (Linux; Android 10; Pixel 3) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/86.0.4240.75 Mobile Safari/537.36"),
    (87, "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/14.0 Safari/605.1.15"),
    (90, "Mozilla/5.0 (iPhone; CPU iPhone OS 14_0 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/14.0 Mobile/15E148 Safari/604.1"),
    (95, "Mozilla/5.0 (compatible; MSIE 9.0; Windows NT 6.1; Trident/5.0)"),
    (100, "Opera/9.80 (Windows NT 6.1; en-US) Presto/2.12.388 Version/12.16"),
)
ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def draw(seed: int, tag: str, id_col: Column) -> Column:
    """Deterministic 32-bit draw for one field of one row."""
    key = F.concat(F.lit(f"{seed}:{tag}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _pick(values, d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (d % len(values) + 1).cast("int"))


def _ranges(table, d: Column) -> Column:
    r = d % 100
    expr = None
    for bound, value in table:
        expr = F.when(r < bound, F.lit(value)) if expr is None else expr.when(r < bound, F.lit(value))
    return expr


def synthesize_requests(
    df: DataFrame,
    keywords: list[str],
    countries: list[str],
    id_col: str = "event_id",
    time_col: str = "ts",
    user_col: str | None = "user_id",
    seed: int = 42,
    time_scale: int = 240,
    origin: dt.datetime = ORIGIN,
    corrupt_every: int = 97,
) -> DataFrame:
    """One synthetic request per row: its fields and the rendered ``line``.

    Search words and country codes are drawn from the given lists.

    Every ``corrupt_every``-th id (remainder ``corrupt_every - 1``) keeps only
    its first 20 characters, so the reject path is exercised too.
    """
    i = F.col(id_col)
    o = instant_lit(origin)
    t = F.col(time_col).cast("timestamp")
    seconds = F.floor((F.unix_seconds(t) - F.unix_seconds(o)) / time_scale)
    at = F.timestamp_seconds(F.unix_seconds(o) + seconds)
    user = F.col(user_col) if user_col else i
    host = F.concat_ws(".", F.lit("10.0"), (user / 256).cast("long").cast("string"), (user % 256).cast("string"))
    keyword = _pick(keywords, draw(seed, "kw", i))
    item = (F.lit(3_000_000) + draw(seed, "item", i) % 5000).cast("string")
    template = _ranges(REQUESTS, draw(seed, "ep", i))
    request = F.replace(F.replace(template, F.lit("{keyword}"), keyword), F.lit("{item}"), item)
    size = F.lit(4850) + draw(seed, "b1", i) % 101 + draw(seed, "b2", i) % 101 + draw(seed, "b3", i) % 101
    fields = df.select(
        i.alias("event_id"),
        at.alias("event_time"),
        _pick(countries, draw(seed, "cc", i)).alias("country_code"),
        host.alias("host"),
        request.alias("request"),
        _ranges(STATUSES, draw(seed, "st", i)).alias("response_code"),
        size.alias("content_size"),
        _ranges(AGENTS, draw(seed, "ua", i)).alias("user_agent"),
    )
    line = F.format_string(
        '%s %s - - [%s +0000] "%s HTTP/1.1" %d %d "%s"',
        "country_code", "host", F.date_format("event_time", "dd/MMM/yyyy:HH:mm:ss"),
        "request", "response_code", "content_size", "user_agent",
    )
    corrupt = (i % corrupt_every) == (corrupt_every - 1)
    return fields.withColumn("line", F.when(corrupt, F.substring(line, 1, 20)).otherwise(line))


def synthesize_access_log(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic log lines for every row of ``events``.

    They search for the charted words and come from the mapped countries and
    one unmapped one, so every panel has something to show.
    """
    use_utc(spark)

    def values(rows: DataFrame, column: str) -> list[str]:
        return sorted(r[0] for r in rows.select(column).dropna().distinct().collect())

    keywords = values(read_table(spark, folder, "series_config").where("panel = 'searches'"), "series_key")
    countries = values(read_table(spark, folder, "map_regions"), "country_code")
    return synthesize_requests(read_table(spark, folder, "events"), keywords or ["lamp"], [*countries, "zz"], seed=seed)
