"""How many different visitors came, over any span of time, without the logs.

Distinct counts don't add up, but sketches of them do. A HyperLogLog sketch is kept for each
country and minute; the union of some minutes' sketches is the sketch of all their
visitors. Merging the same lines again changes nothing, so late lines, new
files and repeated runs need no bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.merge import read_if_exists, replace_partitions
from logpulse.operators.windows import window_start
from logpulse.plans.store_jobs import archive_parse
from logpulse.session import instant_lit, run_dir, use_utc
from logpulse.sources.logs import message_records
from logpulse.sources.tables import read_table

#: Power of two of a sketch's registers: 2^14 give a standard error of 0.8 %. Few visitors take far less room.
PRECISION = 14
SKETCH_SCHEMA = "country_code string, minute timestamp, sketch binary, day date"
ALL_COUNTRIES = ""


def merge_visitors(spark: SparkSession, records: DataFrame, table: str) -> None:
    """Add the visitors of ``records`` (country_code, event_time, host) to the sketches in ``table``."""
    minute = window_start(F.col("event_time")).alias("minute")
    rows = records.groupBy("country_code", minute).agg(F.hll_sketch_agg("host", F.lit(PRECISION)).alias("sketch")).withColumn("day", F.to_date("minute"))
    known = read_if_exists(spark, table, SKETCH_SCHEMA)
    if known is not None:
        both = rows.unionByName(known.join(rows.select("day").distinct(), "day", "left_semi").select(rows.columns))
        rows = both.groupBy("country_code", "minute", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    replace_partitions(spark, rows, table, ("day",))


def visitors_between(spark: SparkSession, table: str, start, end) -> DataFrame:
    """Different visitors per country, and of all (country_code empty), from ``start`` to before ``end``, both on whole minutes."""
    use_utc(spark)
    minutes = spark.read.schema(SKETCH_SCHEMA).parquet(table).where((F.col("minute") >= instant_lit(start)) & (F.col("minute") < instant_lit(end)))
    countries = F.explode(F.array("country_code", F.lit(ALL_COUNTRIES))).alias("country_code")
    return minutes.select("sketch", countries).groupBy("country_code").agg(_estimate())


def _estimate():
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors")


def visitor_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Different visitors (hosts) per UTC hour and day, for each country and for all together (country_code empty).

    The log's and the archive's lines are merged into ``table``, which the figures are then read from.
    """
    use_utc(spark)
    table = table or f"{run_dir(spark, 'visitors')}/minutes"
    columns = ("country_code", "event_time", "host")
    archived = archive_parse(read_table(spark, folder, "log_archive")).where("reject_reason IS NULL")
    merge_visitors(spark, message_records(spark, folder).select(*columns).unionByName(archived.select(*columns)), table)
    minutes = spark.read.schema(SKETCH_SCHEMA).parquet(table)
    hours = minutes.groupBy("country_code", F.date_trunc("hour", "minute").alias("hour")).agg(F.hll_union_agg("sketch").alias("sketch"))
    grains = F.array(*[F.named_struct(F.lit("grain"), F.lit(g), F.lit("period_start"), F.date_trunc(g, "hour")) for g in ("hour", "day")])
    periods = hours.select("sketch", F.explode(F.array("country_code", F.lit(ALL_COUNTRIES))).alias("country_code"), grains.alias("g")).select("sketch", "country_code", F.inline("g"))
    return periods.groupBy("grain", "period_start", "country_code").agg(_estimate())
