"""Shards of near equal bytes, and maps that change little."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from logpulse.llm.shards import SHARDS, document_shards, latest_map, sharded
from logpulse.session import run_dir
from tests.conftest import data_dir


def test_shards_of_the_documents(spark):
    folder = data_dir("sf0.01")
    rows = document_shards(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    assert all(r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)
    for shard in range(SHARDS):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) * SHARDS / sum(r["size"] for r in rows) - 1) < 0.01


def test_rebalancing_moves_few_records(spark):
    maps = f"{run_dir(spark, 'shard-test')}/maps"
    docs = spark.range(6000).select("id", F.expr("repeat('x', cast(id % 50 as int))").alias("text"))
    before = sharded(docs, "id", "text", maps).select("id", "shard").collect()
    again = sharded(docs, "id", "text", maps).select("id", "shard").collect()
    assert sorted(again) == sorted(before) and latest_map(spark, maps)[0] == 1
    grown = docs.union(spark.range(6000, 6600).select("id", F.lit("y" * 30)))
    after = dict(sharded(grown, "id", "text", maps).select("id", "shard").collect())
    version, owner = latest_map(spark, maps)
    assert version == 2 and set(owner) == set(range(SHARDS))
    assert sum(after[i] != shard for i, shard in before) < 600
    wider = dict(sharded(grown, "id", "text", maps, SHARDS + 1).select("id", "shard").collect())
    assert np.bincount(list(wider.values())).min() > 300
    assert sum(wider[i] != shard for i, shard in after.items()) < 900


def test_shards_of_odd_records(spark):
    maps = run_dir(spark, "shard-test")
    rows = [(1, None), (1, None), (2, ""), (None, "a"), (None, "é"), (3, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "0 as slot", "0 as size", "0 as shard")
    placed = sharded(docs, "id", "text", f"{maps}/a")
    assert sorted(r["size"] for r in placed.collect()) == [1, 1, 1, 2, 3, 300_001]
    assert placed.where("id = 1").select("shard").distinct().count() == 1
    assert sharded(docs.where("id > 99"), "id", "text", f"{maps}/b").count() == 0
