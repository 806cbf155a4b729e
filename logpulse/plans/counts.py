"""Per-window counting jobs over the parsed message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.config import WINDOW_SECONDS
from logpulse.functions.agents import with_families
from logpulse.functions.endpoint import SEARCH_PATH, is_checkout, path_of, query_param
from logpulse.operators import metrics as m
from logpulse.operators.windows import window_end, windowed_count as keyed_window_count
from logpulse.session import use_utc
from logpulse.sources.logs import message_records
from logpulse.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return message_records(spark, folder)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "agent_rules")


def requests_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per minute and response code."""
    return m.key_per_window(_records(spark, folder), "response_code", "response_code")


def countries_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per minute and country code (requests, not visitors)."""
    return m.key_per_window(_records(spark, folder), "country_code", "country_code")


def searches_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per minute and raw search word."""
    return m.searches_per_window(_records(spark, folder))


def browsers_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per minute and browser family."""
    recs = with_families(_records(spark, folder), _rules(spark, folder), facets=("browser",))
    return m.key_per_window(recs, "browser", "browser")


def os_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per minute and operating-system family."""
    recs = with_families(_records(spark, folder), _rules(spark, folder), facets=("os",))
    return m.key_per_window(recs, "os", "os")


def orders_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Checkouts per minute, zero-filled after the first checkout."""
    return m.orders_per_window(_records(spark, folder))


def metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All six metrics per key and minute, as one long table."""
    return m.metric_rows(_records(spark, folder), _rules(spark, folder))


def arrival_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The six metrics over minutes of message arrival time instead of log time."""
    return m.metric_rows(_records(spark, folder), _rules(spark, folder), time_col="arrival_time")


def windowed_count(
    spark: SparkSession, folder: str, k: str = "response_code", length_s: int = WINDOW_SECONDS, offset_s: int = 0
) -> DataFrame:
    """Records per tumbling window of ``length_s`` seconds (shifted by ``offset_s``) and key ``k``."""
    return keyed_window_count(_records(spark, folder), k, "event_time", length_s, offset_s)


def item_checkouts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Checkouts per minute and ``itemId``."""
    recs = _records(spark, folder)
    return (
        recs.where(is_checkout(F.col("endpoint")))
        .select(
            query_param(F.col("endpoint"), "itemId").alias("item_id"),
            window_end(F.col("event_time")).alias("timestamp"),
        )
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id", "timestamp")
        .count()
    )


def clean_searches_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per minute keyed by the ``name`` parameter's value.

    Page suffixes and parameter order do not split a word; no decoding or
    case folding is applied.
    """
    recs = _records(spark, folder)
    endpoint = F.col("endpoint")
    return (
        recs.where(path_of(endpoint) == SEARCH_PATH)
        .select(query_param(endpoint, "name").alias("keyword"), window_end(F.col("event_time")).alias("timestamp"))
        .where(F.col("keyword").isNotNull())
        .groupBy("keyword", "timestamp")
        .count()
    )


def top_keywords_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most searched words of each minute.

    Ties go to the smaller word in code-point order. The rank filter becomes
    a per-task group limit before the shuffle, so each task sends at most
    ``k`` words per window.
    """
    counts = m.searches_per_window(_records(spark, folder))
    order = Window.partitionBy("timestamp").orderBy(F.desc("count"), F.col("keyword").cast("binary"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("timestamp", "rank", "keyword", "count")
    )


def agent_family_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC day by browser and OS family together."""
    recs = with_families(_records(spark, folder), _rules(spark, folder))
    return recs.groupBy(F.to_date("event_time").alias("day"), "browser", "os").count()


def unmapped_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes that no map region matches, with lines and distinct hosts.

    The region table is a fixed dimension, so the anti join broadcasts it.
    Distinct hosts are exact: one aggregate on (code, host), then a count.
    """
    recs = _records(spark, folder)
    regions = read_table(spark, folder, "map_regions").select("country_code")
    unmapped = recs.join(regions, "country_code", "left_anti")
    per_host = unmapped.groupBy("country_code", "host").count()
    return per_host.groupBy("country_code").agg(
        F.sum("count").alias("lines"), F.count(F.lit(1)).alias("hosts")
    )


def approx_visitors_per_country(spark: SparkSession, folder: str, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct hosts per country and minute.

    ``exact`` (default) de-duplicates (country, minute, host) with partial
    aggregation, then counts: a minute of one country holds few hosts, and
    Spark's HyperLogLog++ keeps a fixed-size sketch per group (12 KB at 1%),
    which for small groups costs more shuffle than the hosts themselves.
    ``hll`` uses the sketch, for groups of many thousands of hosts.
    """
    recs = _records(spark, folder)
    minute = window_end(F.col("event_time")).alias("timestamp")
    if method == "hll":
        return recs.groupBy("country_code", minute).agg(
            F.approx_count_distinct("host", rsd).cast("double").alias("visitors")
        )
    hosts = recs.select("country_code", minute, "host").distinct()
    return hosts.groupBy("country_code", "timestamp").agg(F.count(F.lit(1)).cast("double").alias("visitors"))


def approx_keyword_cardinality(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct search words per hour (HyperLogLog++)."""
    recs = _records(spark, folder)
    endpoint = F.col("endpoint")
    from logpulse.functions.endpoint import is_search, search_keyword

    kw = search_keyword(endpoint)
    return (
        recs.where(is_search(endpoint) & (kw != ""))
        .groupBy(window_end(F.col("event_time"), 3600).alias("timestamp"))
        .agg(F.approx_count_distinct(kw, rsd).cast("double").alias("keywords"))
    )


def heavy_hitter_keywords(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Search words holding at least ``share`` of all searches, with their counts.

    Counts are exact (a partial aggregate per task, then one shuffle of
    distinct words), which is within any error bound; the total that sets the
    threshold is a scalar subquery over the same counts.
    """
    recs = _records(spark, folder)
    endpoint = F.col("endpoint")
    from logpulse.functions.endpoint import is_search, search_keyword

    kw = search_keyword(endpoint)
    words = recs.where(is_search(endpoint) & (kw != "")).select(kw.alias("keyword"))
    counts = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "keyword", F.col("n").cast("double").alias("est_count")
    )


def status_class_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per minute and response class (``2xx`` ... ``5xx``), with the class's share.

    The class is the status's first digit followed by ``xx``. ``percent`` is
    100 x count / the minute's records, rounded half up to one decimal; the
    per-minute totals are an aggregate joined back, not a window over a minute.
    """
    from logpulse.operators.store import share_of_total

    recs = _records(spark, folder)
    cls = _status_class(F.col("response_code"))
    counted = (
        recs.select(cls.alias("status_class"), window_end(F.col("event_time")).alias("timestamp"))
        .groupBy("status_class", "timestamp")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return share_of_total(counted, ["timestamp"]).select("status_class", "timestamp", "count", "percent")


def top_hosts_per_hour(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` hosts sending the most lines in each UTC hour of log time.

    Ties go to the smaller host text. Counting pre-aggregates per task, so a
    crawler sending a tenth of all lines is one partial row per task, and the
    rank filter limits each task to ``k`` hosts per hour before the shuffle.
    """
    recs = _records(spark, folder)
    per_host = recs.groupBy(window_end(F.col("event_time"), 3600).alias("timestamp"), "host").agg(
        F.count(F.lit(1)).alias("lines")
    )
    order = Window.partitionBy("timestamp").orderBy(F.desc("lines"), F.col("host").cast("binary"))
    return (
        per_host.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("timestamp", "rank", "host", "lines")
    )


def _status_class(code):
    return F.concat(F.substring(F.lpad(code.cast("string"), 3, "0"), 1, 1), F.lit("xx"))


def conversion_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The shop funnel per minute: searches, item views, checkouts and their ratios.

    Searches are counted as in ``searches_per_window``, item views are
    requests whose path is exactly ``/store/item``, checkouts as in
    ``orders_per_window``. ``view_rate`` = item views / searches and
    ``checkout_rate`` = checkouts / item views, rounded to four decimals, NULL
    for a zero denominator. One aggregate over the records.
    """
    from logpulse.functions.endpoint import is_search, search_keyword

    recs = _records(spark, folder)
    endpoint = F.col("endpoint")
    counted = recs.groupBy(window_end(F.col("event_time")).alias("timestamp")).agg(
        F.count_if(is_search(endpoint) & (search_keyword(endpoint) != "")).alias("searches"),
        F.count_if(F.coalesce(path_of(endpoint) == "/store/item", F.lit(False))).alias("item_views"),
        F.count_if(is_checkout(endpoint)).alias("checkouts"),
    )

    def rate(num, den):
        return F.round(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), 4)

    return counted.select(
        "timestamp", "searches", "item_views", "checkouts",
        rate("item_views", "searches").alias("view_rate"),
        rate("checkouts", "item_views").alias("checkout_rate"),
    )


def bytes_served_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes served per minute and response class (``2xx`` ... ``5xx``).

    A size of ``-`` counts as 0 bytes, as the parser reads it.
    """
    recs = _records(spark, folder)
    return recs.groupBy(
        _status_class(F.col("response_code")).alias("status_class"), window_end(F.col("event_time")).alias("timestamp")
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
