"""Fixed schemas. Nothing is inferred: streams and file reads declare these."""

from pyspark.sql import types as T

# A message on the access-log topic, as a message source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# The wall-clock time written in a log line, without its offset.
DATE_TIME = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
    ]
)

# Columns of an access record, in order.
RECORD_COLUMNS = (
    "country_code",
    "host",
    "client_id",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
    "user_agent",
    "event_time",
)

# The long metric table: one row per metric, key and window end.
METRIC_ROW_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)

# A write sent to the metric store.
METRIC_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("stamp", T.TimestampType()),
        T.StructField("hits", T.IntegerType()),
        T.StructField("write_time", T.TimestampType()),
        T.StructField("ttl_s", T.IntegerType()),
    ]
)

# Key column name and type of each of the six metric tables.
METRIC_KEYS = {
    "searches": ("keyword", T.StringType()),
    "orders": ("id", T.IntegerType()),
    "countries": ("country_code", T.StringType()),
    "requests": ("response_code", T.IntegerType()),
    "os": ("os", T.StringType()),
    "browsers": ("browser", T.StringType()),
}
