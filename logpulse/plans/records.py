"""Record-level jobs over the message table: decode, parse, quarantine,
time and number fields, endpoint fields, agent families and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions import logtime
from logpulse.functions.agents import with_families
from logpulse.functions.endpoint import SEARCH_MARKER, query_param as param_value, search_keyword as keyword_of
from logpulse.functions.render import format_line
from logpulse.operators import parse as parse_ops
from logpulse.session import run_dir, use_utc
from logpulse.sources.logs import MESSAGE_KEEP, message_records, parsed_messages
from logpulse.sources.messages import message_lines, read_messages
from logpulse.sources.tables import read_table, table_path


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return message_lines(read_messages(spark, table_path(folder, "log_messages")))


def message_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's decoded line, key dropped."""
    use_utc(spark)
    return _lines(spark, folder)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a typed record or a reject reason."""
    use_utc(spark)
    return parsed_messages(spark, folder).drop("arrival_time")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records only."""
    use_utc(spark)
    return parse_ops.split_rejects(parsed_messages(spark, folder), keep=("topic_partition", "msg_offset"))


def records_with_referer(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with their referer and agent told apart, and the agent's families.

    For logs that carry a referer before the user agent, where ``split_rejects`` takes the referer for the agent.
    """
    records = parse_ops.parse_lines(_lines(spark, folder), "line", keep=("topic_partition", "msg_offset"), has_referer=True)
    classified = with_families(records.where("reject_reason IS NULL"), read_table(spark, folder, "agent_rules"))
    return classified.select("topic_partition", "msg_offset", "referer", "user_agent", "browser", "os")


def access_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with their first failing reason, written to a quarantine table.

    The table goes to ``out_dir`` (default: a new folder under the shared
    checkpoint folder) and is read back.
    """
    use_utc(spark)
    out_dir = out_dir or f"{run_dir(spark, 'quarantine')}/rejects"
    rejects = parse_ops.access_rejects(parsed_messages(spark, folder), keep=MESSAGE_KEEP)
    rejects.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def parse_log_time(spark: SparkSession, folder: str) -> DataFrame:
    """The bracketed time of each line that has one, validated and converted."""
    use_utc(spark)
    lines = _lines(spark, folder)
    text = logtime.bracket_text(F.col("line"))
    # A generator keeps the filter below from being pushed into the scan,
    # ahead of the spread over task slots.
    texts = lines.select(
        "topic_partition", "msg_offset", F.inline(F.array(F.struct(text.alias("time_text"))))
    ).where(F.col("time_text").isNotNull())
    return logtime.parse_time_frame(texts, "time_text", keep=("topic_partition", "msg_offset"))


def numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Status and size tokens of grammar-matching lines, and their numbers."""
    use_utc(spark)
    return parse_ops.numeric_fields(_lines(spark, folder), keep=("topic_partition", "msg_offset"))


def search_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """The raw search word of every search request."""
    use_utc(spark)
    recs = message_records(spark, folder)
    return recs.where(F.col("endpoint").contains(SEARCH_MARKER)).select(
        "topic_partition", "msg_offset", "endpoint", keyword_of(F.col("endpoint")).alias("keyword")
    )


def query_param(spark: SparkSession, folder: str, p: str = "itemId") -> DataFrame:
    """First value of query parameter ``p`` of every endpoint."""
    use_utc(spark)
    recs = message_records(spark, folder)
    return recs.where(F.col("endpoint").isNotNull()).select(
        "topic_partition", "msg_offset", "endpoint", param_value(F.col("endpoint"), p).alias("value")
    )


def _agent_families(spark: SparkSession, folder: str, facet: str) -> DataFrame:
    use_utc(spark)
    agents = message_records(spark, folder).select("user_agent").distinct()
    rules = read_table(spark, folder, "agent_rules")
    return with_families(agents, rules, facets=(facet,)).select("user_agent", facet)


def browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """Browser family of each distinct user agent."""
    return _agent_families(spark, folder, "browser")


def os_family(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-system family of each distinct user agent."""
    return _agent_families(spark, folder, "os")


def format_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records rendered back into log lines."""
    use_utc(spark)
    recs = message_records(spark, folder)
    return recs.select("topic_partition", "msg_offset", format_line().alias("line"))
