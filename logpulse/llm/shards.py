"""Dealing records into shards of about equal size, by way of fixed slots.

Every record belongs to one of a few thousand slots by the hash of its key, for good.
Which shard holds a slot is written in a small map. When shards have grown
apart, some slots get another shard and the map is saved as a new version, so a
rebalance moves few records and every earlier state can be looked up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import table
from logpulse.operators.merge import read_if_exists
from logpulse.session import run_dir, stage_table

SLOTS = 4096
SHARDS = 16


def slot_of(key: str, text: str):
    """The slot of a record: a hash of its key alone, or of its text where the key is null."""
    key = F.col(key).cast("string")
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), F.col(text))), F.lit(SLOTS)).cast("int")


def balanced(owner: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """``owner`` (each slot's shard) with slots moved until no move would bring two shards closer.

    Each move takes a slot from one of the fullest shards to the emptiest, of about half their difference.
    """
    owner = np.where(owner < shards, owner, np.arange(len(owner)) % shards)
    load = np.bincount(owner, sizes, shards).astype(np.int64)
    while True:
        to = int(load.argmin())
        for source in np.argsort(-load, kind="stable"):
            gap = load[source] - load[to]
            slots = np.flatnonzero((owner == source) & (sizes > 0) & (sizes < gap))
            if len(slots):
                break
        else:
            return owner
        slot = slots[np.abs(2 * sizes[slots] - gap).argmin()]
        owner[slot] = to
        load[[source, to]] += [-sizes[slot], sizes[slot]]


def latest_map(spark: SparkSession, maps: str) -> tuple[int, np.ndarray]:
    """Number and content of the newest map under ``maps``; 0 and slots dealt in turn if there is none."""
    saved = read_if_exists(spark, maps, "slot int, shard int, version int")
    version = saved.agg(F.max("version")).first()[0] if saved is not None else None
    if version is None:
        return 0, np.arange(SLOTS)
    rows = dict(saved.where(F.col("version") == version).select("slot", "shard").collect())
    return version, np.array([rows[slot] for slot in range(SLOTS)])


def rebalance(spark: SparkSession, sizes: np.ndarray, maps: str, shards: int = SHARDS) -> np.ndarray:
    """Edit the newest map for the slots' present sizes and save it as the next version if it changed."""
    version, owner = latest_map(spark, maps)
    edited = balanced(owner, sizes, shards)
    if version == 0 or (edited != owner).any():
        rows = [(slot, shard) for slot, shard in enumerate(edited.tolist())]
        spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{maps}/version={version + 1}")
    return edited


def sharded(records: DataFrame, key: str, text: str, maps: str, shards: int = SHARDS) -> DataFrame:
    """Place every record in a shard, all shards holding about the same number of bytes.

    Output: the key, size (UTF-8 bytes of the text, and 1; a null text has none), text_crc32, shard and place
    (gapless from 0 within the shard). Records with one key, repeated rows among them, stay in one shard.
    Other columns are not carried. The map of slots is read from and saved under ``maps``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = records.select(F.col(key).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("crc"), slot_of(key, text).alias("slot"))
    rows = stage_table(rows, "shard-records")
    counts, sizes = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for slot, count, size in rows.groupBy("slot").agg(F.count("*"), F.sum("size")).collect():  # one row for each slot
        counts[slot], sizes[slot] = count, size
    owner = rebalance(records.sparkSession, sizes, maps, shards)
    # A slot's records follow those of the slots before it in the same shard.
    before = np.zeros(SLOTS, np.int64)
    for shard in range(shards):
        mine = np.flatnonzero(owner == shard)
        before[mine] = np.cumsum(counts[mine]) - counts[mine]
    places = F.broadcast(records.sparkSession.createDataFrame(list(zip(range(SLOTS), owner.tolist(), before.tolist(), strict=True)), "slot int, shard int, before long"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("id", "crc", "size")) - 1
    return rows.withColumn("within", within).join(places, "slot").select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("before") + F.col("within")).alias("place")
    )


def document_shards(spark: SparkSession, folder: str, maps: str | None = None) -> DataFrame:
    """Shard of every document and its place there, with shards of near equal bytes."""
    placed = sharded(table(spark, folder, "documents"), "doc_id", "text", maps or f"{run_dir(spark, 'shard-maps')}/maps")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
