"""Near-duplicate texts by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles. Each shingle throws points onto the plane
of time and weight by a Poisson process, level by level of the weight (0 to 1, 1
to 2, 2 to 4 and so on); those under its weight count, and a register keeps the
earliest point that hits it. Two texts agree in a register with the probability
of their weighted Jaccard similarity. Texts that agree in a whole band of
registers are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import WordMemo, chunks, table
from logpulse.llm.components import components
from logpulse.session import release, stage_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair misses all bands once in 14,000 times.
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
MORE_HUBS = 6
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.ones(len(words), np.int64)


def shingles(texts: list[str], memo: WordMemo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number, shingle hash, how often.

    A text of fewer than five words is one shingle; one without words has none.
    """
    split = [(t or "").encode().split() for t in texts]
    words, _ = memo.runs([w for s in split for w in s])
    lengths = np.array([len(s) for s in split], np.int64)
    count = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) + np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(count) - count), count)
    end = np.repeat(np.cumsum(lengths), count)
    value = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        at = start + k
        value = value * ODD + np.where(at < end, words[np.minimum(at, len(words) - 1)] if len(words) else np.uint64(0), np.uint64(0))
    value = _mixed(value)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])]) if len(text) else np.zeros(0, np.int64)
    return text[first], value[first], np.diff(np.r_[first, len(text)])


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash registers of each text; infinite for texts without shingles."""
    registers = np.full(n_texts * REGISTERS, np.inf)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    floor = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.where(level > 0, floor, 1.0)
    owner, limit = text[entry], weight[entry].astype(float)
    seed = _mixed(shingle[entry] + level.astype(np.uint64) * ODD)
    time, register, counts = np.zeros(len(entry)), np.zeros(len(entry), np.int64), np.zeros(len(entry), bool)

    def advance(at):
        """Draw the next point of these processes; a point above its shingle's weight doesn't count."""
        seed[at] = draw = _mixed(seed[at] + ODD)
        time[at] -= np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate[at]
        other = _mixed(draw ^ ODD)
        counts[at] = floor[at] + rate[at] * ((other >> np.uint64(32)).astype(float) / 2.0**32) < limit[at]
        register[at] = (other & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)

    advance(np.arange(len(entry)))
    # Once all registers of a text are hit before a time, later points can't be first in any.
    horizon = REGISTERS * (np.log(REGISTERS) + 1) / np.maximum(np.bincount(text, weight, n_texts), 1)
    has_any = np.bincount(text, minlength=n_texts) > 0
    due = np.flatnonzero(time < horizon[owner])
    while True:
        while len(due):
            hit = due[counts[due]]
            np.minimum.at(registers, owner[hit] * REGISTERS + register[hit], time[hit])
            advance(due)
            due = due[time[due] < horizon[owner[due]]]
        unhit = has_any & np.isinf(registers.reshape(n_texts, REGISTERS)).any(axis=1)
        if not unhit.any():
            return registers.reshape(n_texts, REGISTERS)
        horizon[unhit] *= 2
        due = np.flatnonzero(unhit[owner] & (time < horizon[owner]))


def _signed(batches):
    """Per text: a hash of its whole bag of shingles and one of each band of registers."""
    memo = WordMemo(_hashes)
    for batch in batches:
        content, bands = [np.zeros(0, np.uint64)], [np.zeros((0, BANDS), np.uint64)]
        for part in chunks([t or "" for t in batch.column("text").to_pylist()]):
            text, shingle, weight = shingles(part, memo)
            whole = np.zeros(len(part), np.uint64)
            np.add.at(whole, text, _mixed(shingle + weight.astype(np.uint64) * ODD))
            content.append(whole)
            values = signatures(text, shingle, weight, len(part)).view(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(BAND_REGISTERS):
                band = _mixed(band * ODD + values[:, :, k])
            bands.append(band)
        flat = np.concatenate(bands).view(np.int64).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, BANDS), pa.int32()), pa.array(flat))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(np.concatenate(content).view(np.int64)), lists], ["row", "id", "content", "bands"])


def _bags(batches):
    """Per text: its distinct shingles in order, and their weights."""
    memo = WordMemo(_hashes)
    for batch in batches:
        bags, weights = [], []
        for part in chunks([t or "" for t in batch.column("text").to_pylist()]):
            text, shingle, weight = shingles(part, memo)
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            for a, b in zip(ends, ends[1:], strict=False):
                bags.append(shingle[a:b].tobytes())
                weights.append(weight[a:b].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bags, pa.binary()), pa.array(weights, pa.binary())], ["node", "bag", "weights"])


def similarity(a: bytes, a_weights: bytes, b: bytes, b_weights: bytes) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    v, w = np.frombuffer(a_weights, np.int32), np.frombuffer(b_weights, np.int32)
    _, i, j = np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True, return_indices=True)
    common = int(np.minimum(v[i], w[j]).sum())
    return common / max(1, int(v.sum()) + int(w.sum()) - common)


def _verified(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    @F.arrow_udf("double")
    def similar(a: pa.Array, v: pa.Array, b: pa.Array, w: pa.Array) -> pa.Array:
        return pa.array([similarity(*(x.as_py() for x in row)) for row in zip(a, v, b, w, strict=True)], pa.float64())

    def side(name):
        return bags.select(F.col("node").alias(name), F.col("bag").alias(f"bag_{name}"), F.col("weights").alias(f"weights_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(similar("bag_a", "weights_a", "bag_b", "weights_b") >= least).select("a", "b")


def _shingle_rows(batches):
    """One row per distinct shingle of each text, with the weight of all its shingles."""
    for batch in batches:
        bags = [np.frombuffer(b, np.int64) for b in batch.column("bag").to_pylist()]
        weights = [np.frombuffer(w, np.int32) for w in batch.column("weights").to_pylist()]
        for start in range(0, len(bags), 100):
            part, own = bags[start : start + 100], weights[start : start + 100]
            lengths = [len(b) for b in part]
            node, root = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False)[start : start + 100], lengths) for c in ("node", "root"))
            total = np.repeat([int(w.sum()) for w in own], lengths)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (node, root, total, np.concatenate(part), np.concatenate(own))], ["node", "root", "total", "shingle", "weight"])


def rare_shingle_pairs(bags: DataFrame, least: float) -> DataFrame:
    """All pairs of texts with different ``root`` that can reach the similarity ``least``: an exact filter.

    Take each text's shingles from the rarest to the most common. The first one that two similar texts share has little weight
    before it in either, or the rest could not make them similar. So only texts that share such an early shingle are paired,
    and only if what follows it is enough.
    """
    rows = stage_table(bags.mapInArrow(_shingle_rows, "node long, root long, total long, shingle long, weight int"), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("n > 1")
    text = Window.partitionBy("node")
    earlier = F.sum("weight").over(text.orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, -1))
    # Shingles of one text only come first, and none of them is in ``common``.
    before = F.col("total") - F.sum("weight").over(text) + F.coalesce(earlier, F.lit(0))
    early = rows.join(common, "shingle").withColumn("left", F.col("total") - before)
    early = stage_table(early.where((F.col("left") >= least * F.col("total") - 1e-6) & (F.col("low") != F.col("high"))).select("shingle", "node", "root", "total", "left"), "early-shingles")
    # Members of the largest group meet the others only, never each other.
    groups = early.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    a = early.join(largest.select("shingle", "largest"), "shingle").where("root <> largest").alias("a")
    enough = "least(a.left, b.left) >= (a.total + b.total) * {} - 1e-6".format(least / (1 + least))
    pairs = a.join(early.alias("b"), F.expr(f"a.shingle = b.shingle AND a.root <> b.root AND {enough}"))
    pairs = stage_table(pairs.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct(), "pairs")
    release(rows, early)
    return pairs


def _still_open(places: DataFrame, roots: DataFrame) -> DataFrame:
    """Places in buckets that hold several groups and may have pairs not compared yet, with each node's group."""
    named = places.join(roots, "node", "left").select("bucket", "node", "n", F.coalesce("root", "node").alias("root"))
    # A bucket of two has no pair left to compare, and one of a single group nothing to join.
    several = named.where("n > 2").groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return stage_table(named.join(several.select("bucket"), "bucket"), "open-buckets")


def _linked(places: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Groups of nodes that share buckets and are similar: columns node, root."""

    def join(pairs, roots=None):
        found = _verified(pairs, bags, least)
        return components(found if roots is None else found.union(roots))

    # The text that shares most buckets with others is the likely original of its copies: all are compared with it first.
    reach = places.groupBy("node").agg(F.sum("n").alias("reach"))
    hubs = places.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("hub"))
    pairs = places.join(hubs, "bucket").where("node <> hub.node")
    roots = join(pairs.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct())
    # Buckets left open get several hubs.
    places = _still_open(places, roots)
    orders = [F.min(F.struct(F.xxhash64("node", F.lit(i)), "node", "root")) for i in range(MORE_HUBS)]
    hubs = places.groupBy("bucket").agg(F.array(*orders).alias("hubs")).select("bucket", F.explode("hubs").alias("hub"))
    pairs = places.join(hubs, "bucket").where("root <> hub.root")
    roots = join(pairs.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct(), roots)
    # What is open even now is searched by an exact filter.
    rest = _still_open(places.drop("root"), roots)
    candidates = rare_shingle_pairs(bags.join(rest.select("node", "root").distinct(), "node"), least)
    roots = join(candidates, roots)
    release(places, rest, candidates)
    return roots


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """Groups of texts linked by a similarity of ``least`` or more.

    Output per row of ``docs``: row (a hash of key and text), the key, group_id
    (the smallest key in its group), and kept, true for one row of each group and
    its exact repetitions. Texts with equal bags of shingles
    are one node. Within a bucket of equal bands every node is compared with
    a few of them, the hubs; buckets that still hold several groups then go through an
    exact filter, so that no link within a bucket is lost. A text without words is alone.
    """
    row = F.xxhash64(key, text)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(row.alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stage_table(source.mapInArrow(_signed, f"row long, id {kind}, content long, bands array<long>"), "signatures")
    nodes = signed.where("content <> 0").groupBy(F.col("content").alias("node")).agg(F.min_by("bands", "row").alias("bands"), F.min("row").alias("row"))
    places = nodes.select("node", "row", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    places = stage_table(places.join(shared, "bucket"), "buckets")
    wanted = places.select("node", "row").distinct()
    bags = source.join(wanted, "row").select("node", "text").mapInArrow(_bags, "node long, bag binary, weights binary")
    bags = stage_table(bags.dropDuplicates(["node"]), "shingle-bags")
    roots = _linked(places, bags, least)
    release(places, bags)
    members = signed.join(roots, signed["content"] == roots["node"], "left")
    members = members.select("row", "id", F.when(F.col("content") == 0, F.col("row")).otherwise(F.coalesce("root", "content")).alias("root"))
    first = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return members.join(first, "root").select("row", F.col("id").alias(key), F.col("first.id").alias("group_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """One row of each group of near-duplicate texts, with all its columns, whatever their names."""
    row = "_row"
    while row.lower() in map(str.lower, docs.columns):
        row = f"_{row}"
    kept = near_copies(docs, text, key, least).where("kept").select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64(key, text)).join(kept, row, "left_semi").dropDuplicates([row]).drop(row)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents.

    Output: doc_id, group_id (the smallest doc_id of its group), kept (whether it is that one).
    """
    return near_copies(table(spark, folder, "documents")).drop("row")
