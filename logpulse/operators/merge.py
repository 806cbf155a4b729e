"""Replacing touched partitions of a Parquet table.

Parquet has no MERGE, and an overwrite that reads its own target is refused.
A merge therefore stages the new content of the touched partitions in a
fresh folder, then overwrites exactly those partitions of the table from the
stage (dynamic partition overwrite); every other partition is left as it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import release, stage_table


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the listing; a missing table raises here
        return df
    except AnalysisException:
        return None


def replace_partitions(spark: SparkSession, content: DataFrame, table: str, partition_cols, touched: DataFrame | None = None) -> None:
    """Overwrite the partitions that ``content`` has rows for; others stay.

    ``touched`` names more partitions to replace. An overwrite can't leave a
    partition empty, so one without content keeps a single row whose other
    columns are null.
    """
    by = [F.col(c) for c in partition_cols]
    staged = [stage_table(content, "merge-stage")]
    rows = staged[0]
    if touched is not None:
        staged.append(stage_table(touched.select(*by).distinct(), "merge-touched"))
        empty = staged[1].join(rows.select(*by).distinct(), list(partition_cols), "left_anti")
        rows = rows.unionByName(empty, allowMissingColumns=True)
    # Rows of a partition meet in few tasks, so that each writes few files; a large partition is split.
    (
        rows.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table)
    )
    release(*staged)


def replace_files(spark: SparkSession, content: DataFrame, files: DataFrame, table: str, partition_cols) -> None:
    """Replace the rows that ``table`` holds for ``files`` (column file_name) by ``content``.

    Rows of other files stay, also those in the same partitions.
    """
    content = stage_table(content, "file-rows")
    rows, touched = content, None
    existing = read_if_exists(spark, table, content.schema)
    if existing is not None:
        redone = existing.join(files, "file_name", "left_semi")
        touched = content.select(*partition_cols).union(redone.select(*partition_cols)).distinct()
        others = existing.where(F.col("file_name").isNotNull()).join(files, "file_name", "left_anti")
        rows = content.unionByName(others.join(touched, list(partition_cols), "left_semi").select(*content.columns))
    replace_partitions(spark, rows, table, partition_cols, touched)
    release(content)
