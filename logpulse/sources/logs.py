"""Log lines from the message table or from landed archive files, parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.parse import parse_lines, split_rejects
from logpulse.sources.messages import message_lines, read_messages
from logpulse.sources.tables import table_path

MESSAGE_KEEP = ("topic_partition", "msg_offset", "arrival_time")


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of ``log_messages`` with its parse result."""
    lines = message_lines(read_messages(spark, table_path(folder, "log_messages")))
    return parse_lines(lines, "line", keep=MESSAGE_KEEP)


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted access records of ``log_messages``, with their positions."""
    return split_rejects(parsed_messages(spark, folder), keep=MESSAGE_KEEP)


def clean_archive_lines(archive: DataFrame) -> DataFrame:
    """Archive lines ready to parse, with header lines flagged.

    One leading byte-order mark and one trailing carriage return are removed;
    a line then starting with ``#`` is a header (``is_header``). The cleaned
    line comes out of a one-row generator, so a filter on it stays after any
    spread of the scan over task slots instead of being pushed into the scan.
    """
    line = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r\z", "")
    cleaned = archive.select("file_name", "line_no", F.inline(F.array(F.struct(line.alias("line")))))
    return cleaned.withColumn("is_header", F.startswith(F.col("line"), F.lit("#")))
