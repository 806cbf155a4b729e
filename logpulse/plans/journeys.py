"""What visitors do within a visit: the items they order together and the pages they go through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.endpoint import is_checkout, query_param
from logpulse.operators.parse import parse_lines, split_rejects
from logpulse.plans.visits import in_visits
from logpulse.session import stage_table, use_utc
from logpulse.sources.logs import MESSAGE_KEEP, message_records
from logpulse.sources.messages import decode_value, read_messages
from logpulse.sources.tables import table_path

VISIT = ("host", "started_at")
VISIT_START, VISIT_END = "visit start", "visit end"


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Per ordered pair of items: visits with both, their share of the first item's visits, and the lift.

    ``baskets`` has one row per visit (``host``, ``started_at``) and ``item_id``. Each pair is counted once and then given in both orders.
    """
    visits = baskets.select(*VISIT).distinct().agg(F.count("*").alias("all_visits"))
    sizes = baskets.groupBy("item_id").agg(F.count("*").alias("n"))
    other = baskets.withColumnRenamed("item_id", "other_item_id")
    both = baskets.join(other, [*VISIT]).where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("visits_both"))
    swapped = F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    pairs = both.select(F.explode(swapped).alias("pair"), "visits_both").select("pair.*", "visits_both")
    counted = pairs.join(sizes, "item_id").join(sizes.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_other")), "other_item_id")
    # One row holds the number of all visits.
    counted = counted.join(F.broadcast(visits))
    lift = F.col("visits_both") * F.col("all_visits") / (F.col("n") * F.col("n_other").cast("double"))
    return counted.select("item_id", "other_item_id", "visits_both", (F.col("visits_both") / F.col("n")).alias("share"), lift.alias("lift"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Items ordered in the same visit, the basis for "often bought together".

    ``share`` is the part of the visits ordering ``item_id`` that ordered the other one too; ``lift`` above 1 means more often than by chance.
    """
    use_utc(spark)
    endpoint = F.col("endpoint")
    item = F.when(is_checkout(endpoint), query_param(endpoint, "itemId"))
    moments = message_records(spark, folder).select("host", "event_time", item.alias("item_id")).distinct()
    baskets = in_visits(moments).where("item_id IS NOT NULL").select(*VISIT, "item_id").distinct()
    return item_pairs(stage_table(baskets, "baskets"))


def page_steps(records: DataFrame) -> DataFrame:
    """Each step from page to page, with its visit.

    ``records`` come from ``in_visits`` and have ``page`` and ``position``, their order. Pages are put in order within the
    pieces of a visit, and then only the pieces' first and last pages, so that a visit without end is spread over tasks.
    """
    after = F.lead("page").over(Window.partitionBy("host", "piece").orderBy("position"))
    inside = records.select(*VISIT, F.col("page").alias("from_page"), after.alias("to_page")).where("to_page IS NOT NULL")
    ends = records.groupBy(*VISIT, "piece").agg(F.min_by("page", "position").alias("first"), F.max_by("page", "position").alias("last"))
    order = Window.partitionBy(*VISIT).orderBy("piece")
    ends = ends.select(*VISIT, "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    into = ends.select(*VISIT, F.coalesce("before", F.lit(VISIT_START)).alias("from_page"), F.col("first").alias("to_page"))
    out = ends.where("after IS NULL").select(*VISIT, F.col("last").alias("from_page"), F.lit(VISIT_END).alias("to_page"))
    return inside.union(into).union(out)


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors move from page to page, where visits begin and where they end.

    A request that was delivered again counts once. A page is an endpoint without its query and fragment.
    """
    use_utc(spark)
    messages = read_messages(spark, table_path(folder, "log_messages"))
    lines = messages.select(*MESSAGE_KEEP, F.xxhash64("msg_value").alias("content"), decode_value(F.col("msg_value")).alias("line"))
    keep = (*MESSAGE_KEEP, "content")
    records = split_rejects(parse_lines(lines, "line", keep=keep), keep=keep)
    position = F.struct("event_time", *(F.col(c) for c in ("arrival_time", "topic_partition", "msg_offset")))
    page = F.regexp_extract("endpoint", r"^[^?#]*", 0)
    # Equal lines have the same host and time.
    once = records.groupBy("host", "event_time", "content").agg(F.min(position).alias("position"), F.first(page).alias("page"))
    visits = in_visits(once.drop("content")).where("page IS NOT NULL")
    steps = page_steps(visits).groupBy("from_page", "to_page", *VISIT).agg(F.count("*").alias("n"))
    flow = stage_table(steps.groupBy("from_page", "to_page").agg(F.sum("n").alias("steps"), F.count("*").alias("visits")), "page-flow")
    leaving = flow.groupBy("from_page").agg(F.sum("steps").alias("leaving"))
    return flow.join(leaving, "from_page").select("from_page", "to_page", "steps", "visits", (F.col("steps") / F.col("leaving")).alias("share"))
