"""Named Parquet tables in one folder.

Every job reads its inputs by name from a folder of ``<name>.parquet``
tables (one file or folder per table), the layout the log landing and the
dashboard store use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than task slots.

    A large landed table already splits into many scan tasks and is returned
    as it is; a single unsplittable file would otherwise parse on one core.
    """
    from logpulse.session import task_slots

    slots = task_slots(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df  # no RDD view (Spark Connect): leave the scan as planned
    if partitions < slots:
        return df.repartition(slots)
    return df
