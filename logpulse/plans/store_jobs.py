"""Jobs that write the metric store.

* ``metric_upsert``   -- merges metric writes: per (metric, series_key, stamp)
  the last write wins (greatest write time, ties to the larger count), a
  write with no count deletes the row, and applying the same writes again, or
  in other batches, leaves the same table.
* ``backfill_access_metrics`` -- counts landed archive files into the six
  metrics. Counts are kept per source file, so re-running a file replaces
  its own contribution and any split of the files sums to the same table.
* ``orders_store_zero_fill`` -- zero order rows for minutes the writer missed.

Tables are partitioned by metric and the day (or hour) of the stamp; a merge
rewrites only the partitions it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import RETENTION_SECONDS, WINDOW_SECONDS
from logpulse.operators.merge import read_if_exists, replace_files, replace_partitions
from logpulse.functions.agents import with_families
from logpulse.operators.metrics import metric_pairs, order_zero_rows
from logpulse.operators.parse import parse_lines
from logpulse.operators.store import resolve_writes, with_expiry
from logpulse.operators.windows import window_end
from logpulse.schemas import METRIC_KEYS
from logpulse.session import remove_run_dir, run_dir, use_utc, write_side_by_side
from logpulse.sources.logs import clean_archive_lines
from logpulse.sources.tables import read_table, spread

STORE_PARTITIONS = ("metric", "stamp_day")
STORE_SCHEMA = "metric string, series_key string, stamp timestamp, hits int, write_time timestamp, ttl_s int, stamp_day date"


def upsert_writes(spark: SparkSession, writes: DataFrame, table: str) -> None:
    """Merge ``writes`` into the store table at ``table``.

    The table keeps each key's winning write, deletions included (NULL
    hits), so an older write applied later cannot bring a deleted row back.
    """
    incoming = resolve_writes(writes).withColumn("stamp_day", F.to_date("stamp"))
    existing = read_if_exists(spark, table)
    if existing is not None:
        touched = incoming.select(*STORE_PARTITIONS).distinct()
        old = existing.join(touched, list(STORE_PARTITIONS), "left_semi").select(*incoming.columns)
        incoming = resolve_writes(incoming.drop("stamp_day").unionByName(old.drop("stamp_day"))).withColumn(
            "stamp_day", F.to_date("stamp")
        )
    replace_partitions(spark, incoming, table, STORE_PARTITIONS)


def store_view(spark: SparkSession, table: str) -> DataFrame:
    """The store's rows: metric, series_key, stamp, count, write_time, expires_at."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(table).where(F.col("hits").isNotNull())
    return with_expiry(rows).select(
        "metric", "series_key", "stamp", F.col("hits").cast("long").alias("count"), "write_time", "expires_at"
    )


def metric_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge ``metric_writes`` into the store table and return its rows."""
    use_utc(spark)
    table = table or f"{run_dir(spark, 'metric-store')}/store"
    upsert_writes(spark, read_table(spark, folder, "metric_writes"), table)
    return store_view(spark, table)


def create_metric_tables(spark: SparkSession, database: str) -> None:
    """Create the six result tables in ``database``, each under its own name and with its own key column, if absent."""
    for metric, (key, key_type) in METRIC_KEYS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{metric} (`{key}` {key_type.simpleString()}, `timestamp` timestamp, count bigint) USING parquet")


def metric_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Fill the six result tables from the metric writes, and report their keys and sizes.

    The tables can then be read by name, such as ``SELECT keyword, count FROM <database>.searches``. ``database``
    (default: a new one in the shared folder) also holds the merged writes, so a later run adds to what is there.
    Keys of orders and requests that are no plain 32-bit integers have no row.
    """
    use_utc(spark)
    if database is None:
        place = run_dir(spark, "metric_tables")
        database = place.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{place}'")
    create_metric_tables(spark, database)
    store = f"{spark.catalog.getDatabase(database).locationUri}/merged_writes"
    upsert_writes(spark, read_table(spark, folder, "metric_writes"), store)
    rows, report = store_view(spark, store), []
    for metric, (key, key_type) in METRIC_KEYS.items():
        typed = F.col("series_key").try_cast(key_type)
        content = rows.where((F.col("metric") == metric) & (typed.cast("string") == F.col("series_key"))).select(typed.alias(key), "stamp", "count")
        content.write.insertInto(f"{database}.{metric}", overwrite=True)
        report.append(spark.table(f"{database}.{metric}").agg(F.lit(metric).alias("table_name"), F.lit(key).alias("key_column"), F.lit(key_type.simpleString()).alias("key_type"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, report)


BACKFILL_PARTITIONS = ("metric", "window_day")
BACKFILL_SCHEMA = "metric string, series_key string, timestamp timestamp, file_name string, count long, window_day date"


def archive_parse(archive: DataFrame) -> DataFrame:
    """Archive lines, cleaned and without headers, parsed (keeps file_name, line_no)."""
    lines = clean_archive_lines(spread(archive)).where(~F.col("is_header"))
    return parse_lines(lines, "line", keep=("file_name", "line_no"))


def backfill_contributions(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Metric counts per source file: metric, series_key, timestamp, file_name, count."""
    records = with_families(parsed.where(F.col("reject_reason").isNull()), rules)
    pairs = records.select(
        "file_name",
        window_end(F.col("event_time"), WINDOW_SECONDS).alias("timestamp"),
        F.explode(F.array(*metric_pairs(records))).alias("e"),
    ).where(F.col("e.series_key").isNotNull())
    return pairs.groupBy("e.metric", "e.series_key", "timestamp", "file_name").agg(F.count(F.lit(1)).alias("count"))


def backfill_view(spark: SparkSession, table: str) -> DataFrame:
    """Summed counts of all backfilled files plus the orders zero rows."""
    contrib = spark.read.schema(BACKFILL_SCHEMA).parquet(table).where(F.col("file_name").isNotNull())
    rows = contrib.groupBy("metric", "series_key", "timestamp").agg(F.sum("count").cast("long").alias("count"))
    return rows.unionByName(order_zero_rows(rows, WINDOW_SECONDS))


def backfill(spark: SparkSession, archive: DataFrame, rules: DataFrame, table: str, quarantine: str) -> None:
    """Count ``archive`` lines into ``table``, replacing the run's files' earlier counts.

    The archive is parsed once into a staged table (records and rejects,
    partitioned by outcome) in the shared folder; the counts and the
    quarantine are both read from it, so nothing is parsed twice or held in
    executor memory, and a lost executor only repeats its own task.
    """
    stage_dir = run_dir(spark, "backfill-parse")
    staged = f"{stage_dir}/parsed"
    parsed = archive_parse(archive).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("record")).otherwise(F.lit("reject"))
    )
    write_side_by_side(spark, 2)
    parsed.write.partitionBy("outcome").parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    contrib = backfill_contributions(parsed.where(F.col("outcome") == "record"), rules).withColumn(
        "window_day", F.to_date("timestamp")
    )
    files = archive.select("file_name").distinct()
    replace_files(spark, contrib, files, table, BACKFILL_PARTITIONS)
    file_day = F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0)
    rejects = parsed.where(F.col("outcome") == "reject").select(
        "file_name", "line_no", "raw", "reject_reason", F.when(file_day == "", "undated").otherwise(file_day).alias("file_day")
    )
    replace_files(spark, rejects, files, quarantine, ("file_day",))
    remove_run_dir(spark, stage_dir)


def backfill_access_metrics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Backfill ``log_archive`` into a metric store under ``root``; returns its counts."""
    use_utc(spark)
    root = root or run_dir(spark, "backfill")
    archive = read_table(spark, folder, "log_archive")
    rules = read_table(spark, folder, "agent_rules")
    backfill(spark, archive, rules, f"{root}/counts", f"{root}/quarantine")
    return backfill_view(spark, f"{root}/counts")


def zero_fill_orders(resolved: DataFrame, window_s: int = WINDOW_SECONDS, ttl_s: int = RETENTION_SECONDS) -> DataFrame:
    """Zero order rows for writer gaps in a resolved store (metric, series_key, stamp, hits, write_time, ttl_s).

    The writer stamps orders with its own clock, about once a minute. Where
    two consecutive stamps are more than 1.5 windows apart, the missed minutes
    get a zero row at ``previous stamp + k windows``, written at the previous
    write's time plus the same offset and expiring like a normal write. The
    gaps are found with a window over the single orders series, which has at
    most one row per minute of its history.
    """
    from pyspark.sql import Window

    orders = resolved.where((F.col("metric") == "orders") & (F.col("series_key") == "0") & F.col("hits").isNotNull())
    nxt = Window.partitionBy("metric", "series_key").orderBy("stamp")
    gaps = orders.withColumn("_next", F.lead("stamp").over(nxt)).where(
        F.col("_next").isNotNull()
        & (F.unix_micros("_next") - F.unix_micros("stamp") > F.lit(int(1.5 * window_s * 1_000_000)))
    )
    missing = ((F.unix_micros("_next") - F.unix_micros("stamp")) / F.lit(window_s * 1_000_000) - 0.5).cast("long")
    filled = gaps.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), missing)))
    step = F.make_dt_interval(secs=F.col("_k") * window_s)
    return filled.select(
        "metric",
        "series_key",
        (F.col("stamp") + step).alias("stamp"),
        F.lit(0).alias("hits"),
        (F.col("write_time") + step).alias("write_time"),
        F.lit(ttl_s).alias("ttl_s"),
    )


def orders_store_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Zero order rows for the minutes the orders writer missed.

    Output: metric, series_key, stamp, count, write_time, expires_at -- the
    rows to merge into the store (``upsert_writes`` accepts them as writes).
    """
    use_utc(spark)
    resolved = resolve_writes(read_table(spark, folder, "metric_writes"))
    zeros = zero_fill_orders(resolved)
    return with_expiry(zeros).select(
        "metric", "series_key", "stamp", F.col("hits").cast("long").alias("count"), "write_time", "expires_at"
    )
