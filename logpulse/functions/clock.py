"""Instants shown on a viewer's wall clock."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# IANA names that Python's zone database lists but the JVM's does not resolve.
JVM_UNKNOWN_ZONES = ("Factory", "ROC", "localtime")


def known_zones(spark: SparkSession) -> DataFrame:
    """One row per IANA zone name the engine can convert to (about 600 rows)."""
    names = sorted(set(zoneinfo.available_timezones()) - set(JVM_UNKNOWN_ZONES))
    return spark.createDataFrame([(n, True) for n in names], "zone string, known boolean")


def local_wall_clock(instant: Column, zone: Column, known: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of ``instant`` in ``zone``; NULL for unknown zones.

    Requires a UTC session zone (the cast to NTZ reads the UTC wall clock).
    """
    return F.when(
        F.coalesce(known, F.lit(False)),
        F.convert_timezone(F.lit("UTC"), zone, instant.cast("timestamp_ntz")),
    )


def with_local_time(df: DataFrame, instant_col: str, zone_col: str, out_col: str = "local_at") -> DataFrame:
    """Add the wall clock of ``instant_col`` in ``zone_col`` (broadcast zone lookup)."""
    zones = F.broadcast(known_zones(df.sparkSession).withColumnRenamed("zone", "_zone"))
    joined = df.join(zones, F.col(zone_col) == F.col("_zone"), "left")
    return joined.withColumn(out_col, local_wall_clock(F.col(instant_col), F.col(zone_col), F.col("known"))).drop(
        "_zone", "known"
    )
