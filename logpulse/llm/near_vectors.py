"""Near-duplicate vectors by NN-descent.

Neighbours of a vector are likely neighbours of each other, so each round compares
them, and also the vectors that share random cells of the space. Linked vectors form
groups. A vector keeps one list of its best neighbours inside its group and one of
those outside, so close copies never crowd out a link to another group. Rounds go on
until nothing links two groups any more; then each group is compared in full, block
by block, which counts links without listing them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import table
from logpulse.llm.components import components
from logpulse.llm.vectors import matrix, usable
from logpulse.session import release, stage_table

SIMILARITY = 0.9
#: Length of each of a vector's two lists.
NEIGHBOURS = 6
#: Random partitions in each round, and vectors in a cell of each (about).
PARTITIONS, CELL = 4, 384
#: Rounds go on at least until a linked pair has shared no cell with this probability.
MISSED = 0.001
#: Most vectors compared at once; larger groups are dealt into blocks.
BLOCK = 1024
#: Vectors compared with all others to audit the links, at most (about).
AUDIT = 200


def _cells(bits: int, seed: int):
    """Each vector's cell in every partition: the signs of its projections."""

    def split(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, widths = batch.column("id").to_numpy(), batch.column("width").to_numpy()
            rows = np.arange(batch.num_rows)
            cells = np.zeros((len(rows), PARTITIONS), np.int64)
            for width in np.unique(widths):
                own = rows[widths == width]
                v = matrix(pa.chunked_array([batch.column("v").take(pa.array(own))]))
                planes = np.random.default_rng([seed, width]).standard_normal((width, PARTITIONS, bits))
                cells[own] = ((np.tensordot(v, planes, 1) > 0) << np.arange(bits)).sum(axis=2) * PARTITIONS + np.arange(PARTITIONS)
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), pa.array(np.repeat(ids, PARTITIONS))], ["center", "id"])

    return split


def _rounds(bits: int, least: float) -> int:
    """Rounds after which a pair at cosine ``least`` has shared a cell, but for a chance of ``MISSED``."""
    together = (1 - np.arccos(np.clip(least, -1, 1)) / np.pi) ** bits
    return int(np.ceil(np.log(MISSED) / np.log1p(-min(together, 1 - 1e-9)) / PARTITIONS))


def _compare(group: pa.Table) -> tuple[np.ndarray, ...]:
    """The best neighbours of each vector, inside and outside its group, that beat its worst known ones."""
    ids, roots, v = group["id"].to_numpy(), group["root"].to_numpy(), matrix(group["v"])
    scores = np.round(v @ v.T, 12)
    np.fill_diagonal(scores, -2)
    same = roots[:, None] == roots
    keep = min(NEIGHBOURS, len(ids) - 1)
    found = [(ids[:0], ids[:0], np.zeros(0), np.zeros(0, bool))]
    for own, worst in ((False, "worst_other"), (True, "worst_own")):
        rows = np.flatnonzero((same == own).sum(axis=1) > own)
        if keep and len(rows):
            allowed = np.where(same[rows] == own, scores[rows], -2)
            best = np.argpartition(-allowed, keep - 1, axis=1)[:, :keep]
            a, b = np.repeat(rows, keep), best.ravel()
            score = np.take_along_axis(allowed, best, 1).ravel()
            new = score > np.maximum(group[worst].to_numpy()[a], -1.5)
            found.append((ids[a][new], ids[b][new], score[new], np.full(new.sum(), own)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _join_locally(batches):
    """Compare the vectors around each center; rows come sorted by center, width and part."""
    rest = None

    def compared(rows):
        change = np.zeros(len(rows), bool)
        for name in ("center", "width", "part"):
            column = rows[name].to_numpy()
            change[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), len(rows)]
        return [_compare(rows.slice(a, b - a)) for a, b in zip(cuts[:-2], cuts[1:-1], strict=True)], rows.slice(cuts[-2])

    def batch_of(found):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b", "score", "own"])

    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            found, rest = compared(rows.combine_chunks())
            if found:
                yield batch_of(found)
    if rest is not None:
        yield batch_of([_compare(rest)])


def _sorted_lists(pairs: DataFrame) -> DataFrame:
    """The best entries of each vector's two lists, from rows a, b, score, own."""
    near = F.slice(F.sort_array(F.collect_set(F.struct("score", "b")), asc=False), 1, NEIGHBOURS)
    return pairs.groupBy("a", "own").agg(near.alias("near"))


def _improved(centers: DataFrame, nodes: DataFrame, lists: DataFrame | None) -> DataFrame:
    """Neighbour lists after comparing all nodes (id, v, width, root) around each center."""
    members = centers.distinct().join(nodes, "id")
    if lists is None:
        members = members.withColumns({"worst_own": F.lit(-2.0), "worst_other": F.lit(-2.0)})
    else:
        full = F.when(F.size("near") >= NEIGHBOURS, F.element_at("near", -1)["score"])
        worst = lists.groupBy(F.col("a").alias("id")).agg(F.max(F.when(F.col("own"), full)).alias("worst_own"), F.max(F.when(~F.col("own"), full)).alias("worst_other"))
        members = members.join(worst, "id", "left").fillna(-2.0, ["worst_own", "worst_other"])
    members = stage_table(members, "compared")
    sizes = members.groupBy("center", "width").count().where(F.col("count") > BLOCK).select("center", "width", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    members_in_parts = members.join(F.broadcast(sizes), ["center", "width"], "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "center"), F.col("parts")), F.lit(0)).cast("int"))
    rows = members_in_parts.select("center", "width", "part", "id", "root", "v", "worst_own", "worst_other").repartition("center", "width", "part").sortWithinPartitions("center", "width", "part")
    found = rows.mapInArrow(_join_locally, "a long, b long, score double, own boolean")
    if lists is not None:
        found = found.union(lists.select("a", F.explode("near").alias("n"), "own").select("a", "n.b", "n.score", "own"))
    improved = stage_table(_sorted_lists(found), "neighbours")
    release(members)
    return improved


def _regrouped(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """The same entries, sorted into the two lists by the groups as they are now."""
    roots = nodes.select("id", "root")
    pairs = lists.select("a", F.explode("near").alias("n")).select("a", "n.b", "n.score")
    pairs = pairs.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    return stage_table(_sorted_lists(pairs.select("a", "b", "score", (F.col("root_a") == F.col("root_b")).alias("own"))), "neighbours")


def _audit(nodes: DataFrame, n: int, least: float, seed: int) -> DataFrame:
    """Links between groups of a bounded sample of vectors, by comparing it with every vector."""
    sample = nodes.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * min(1.0, AUDIT / max(1, n))).collect()
    by_width = {}
    for width in {r["width"] for r in sample}:
        rows = [r for r in sample if r["width"] == width]
        by_width[width] = np.array([r["id"] for r in rows]), np.array([r["root"] for r in rows]), matrix(pa.chunked_array([pa.array([r["v"] for r in rows])]))

    def compare(batches):
        for batch in batches:
            ids, widths, roots = (batch.column(c).to_numpy() for c in ("id", "width", "root"))
            found = [(ids[:0], ids[:0])]
            for width in set(widths.tolist()) & by_width.keys():
                own = np.flatnonzero(widths == width)
                known, known_roots, w = by_width[width]
                near = matrix(pa.chunked_array([batch.column("v").take(pa.array(own))])) @ w.T >= least
                a, b = np.nonzero(near & (roots[own][:, None] != known_roots))
                found.append((ids[own][a], known[b]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    return nodes.select("id", "width", "root", "v").mapInArrow(compare, "a long, b long")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """Exact number of vectors linked to each node within its group, its own copies left out: columns node, n."""
    sizes = members.groupBy("root").agg(F.count("*").alias("size")).where("size > 1").select("root", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"))
    dealt = members.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("root", "id", "v", F.col("part").alias("x"), other.alias("y"))
    right = dealt.select(F.col("root").alias("group"), F.col("id").alias("other"), F.col("v").alias("w"), "copies", other.alias("x"), F.col("part").alias("y"))

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        near = (matrix(a["v"]) @ matrix(b["w"]).T >= least) & (a["id"].to_numpy()[:, None] != b["other"].to_numpy())
        return pa.table({"node": a["id"], "n": pa.array(near @ b["copies"].to_numpy())})

    counts = left.groupBy("root", "x", "y").cogroup(right.groupBy("group", "x", "y")).applyInArrow(count, "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("n"))


def _linked_groups(distinct: DataFrame, least: float) -> DataFrame:
    """The vectors (id, v, width, copies) with the smallest id that links lead to as ``root``."""
    n = distinct.count()
    bits = max(1, int(np.log2(max(2, n / CELL))))
    enough = _rounds(bits, least)
    nodes, roots, lists, done = distinct.withColumn("root", F.col("id")), None, None, 0
    while True:
        done += 1
        centers = distinct.mapInArrow(_cells(bits, done), "center long, id long").select(F.xxhash64("center", F.lit(done)).alias("center"), "id")
        if lists is not None:
            edges = lists.select("a", F.explode("near.b").alias("b"))
            centers = centers.union(edges.select("a", "b")).union(edges.select("b", "a")).union(lists.select("a", "a"))
        lists = _improved(centers, nodes, lists)
        links = lists.where("NOT own").select("a", F.explode("near").alias("n")).where(F.col("n.score") >= least).select("a", "n.b")
        if links.isEmpty():
            if done < enough:
                continue
            links = stage_table(_audit(nodes, n, least, done), "audited-links")
            if links.isEmpty():
                return nodes
        roots = stage_table(components(links if roots is None else links.union(roots)), "vector-groups")
        nodes = distinct.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        lists = _regrouped(lists, nodes)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = SIMILARITY) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more.

    Output, one row per id: the key, n_links, component_id (the smallest id that links
    lead to) and kept. Vectors without a direction (null, zero or not finite) have
    no links. Vectors are compared with those of their own length; equal ones are
    compared once.
    """
    base = stage_table(usable(vectors, key, vector), "vectors")
    distinct = stage_table(base.groupBy("v", "width").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    nodes = _linked_groups(distinct, least)
    counts = nodes.select(F.col("id").alias("node"), "v", "root", "copies").join(_count_links(nodes, least), "node", "left")
    linked = base.select("id", "v").join(counts, "v").select("id", "root", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    ids = vectors.select(F.col(key).cast("long").alias("id")).distinct()
    result = ids.join(linked, "id", "left")
    component = F.coalesce("root", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings. Output: vec_id, n_links, component_id, kept."""
    return near_vectors(table(spark, folder, "embeddings"))
