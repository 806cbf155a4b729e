"""Removal of passages that occur more than once in a corpus.

Windows of equal words have the same smallest word group (by hash), so a text
is cut into runs of windows that share it, and equal runs meet. Runs whose group
occurs once are dropped unseen; equal runs are counted, and one copy of every
different run goes to an index shard, where matching statistics tell which words
lie in a window that occurs elsewhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import WordMemo, gather_runs, table
from logpulse.llm.fm_index import repeated_spans
from logpulse.session import stage_table

WINDOW_WORDS = 35
GROUP_WORDS = 8
#: Words that one index shard holds, unless a single word group has more.
SHARD_WORDS = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.ones(len(words), np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x, size = pick(x[: len(x) - size], x[size:]), size * 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def runs_of_windows(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same smallest word group.

    Returns per run: the group's hash, first word, number of words, a hash of
    all its words, and whether the group occurs in it more than once.
    """
    groups, size = words, 1
    while size < GROUP_WORDS:
        factor = np.uint64(pow(int(ODD), size, 1 << 64))
        groups, size = groups[: len(groups) - size] * factor + groups[size:], size * 2
    groups = _mixed(groups)
    span = window - GROUP_WORDS + 1
    least = _sliding(np.minimum, groups, span)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, len(least)])
    around = count + span - 1
    same = gather_runs(groups, start, around) == np.repeat(least[start], around)
    inner = np.add.reduceat(same, np.cumsum(around) - around, dtype=np.int64) > 1
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), ODD)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(words), np.uint64(pow(int(ODD), -1, 1 << 64)))], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(words) * powers[:-1], dtype=np.uint64)]
    length = count + window - 1
    content = _mixed((sums[start + length] - sums[start]) * inverse[start] + length.astype(np.uint64))
    return least[start], start, length, content, inner


def _runs(window: int):
    def cut(batches):
        memo = WordMemo(_hashes)
        for batch in batches:
            columns = [[] for _ in range(6)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words, _ = memo.runs((text.as_py() or "").encode().split())
                if len(words) >= window:
                    group, start, length, content, inner = runs_of_windows(words, window)
                    for column, values in zip(columns, (np.full(len(start), key), group.view(np.int64), content.view(np.int64), start, length, inner), strict=True):
                        column.append(values)
            kinds = (np.int64, np.int64, np.int64, np.int32, np.int32, bool)
            arrays = [pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k)) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "group", "content", "start", "length", "inner"])

    return cut


def _with_words(batches):
    """The word hashes of the runs asked for: from (text, runs) rows to one row per run."""
    memo = WordMemo(_hashes)
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(0), batch.column(1), strict=True):
            words, _ = memo.runs(text.as_py().encode().split())
            rows += [(r["group"], r["content"], r["copies"], words[r["start"] : r["start"] + r["length"]].tobytes()) for r in runs.as_py()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["group", "content", "copies", "words"])


def _search_shard(rows: list[tuple[int, int, int, bytes]], window: int):
    """(group, content, first word, end) of the repeated stretches of all runs in a shard."""
    rows = list({(r[0], r[1]): r for r in rows}.values())
    lengths = np.array([len(r[3]) // 8 for r in rows])
    copies = np.array([r[2] for r in rows])
    _, symbols = np.unique(np.frombuffer(b"".join(r[3] for r in rows), np.uint64), return_inverse=True)
    # Symbol 0 stands between runs.
    ends = np.cumsum(lengths + 1) - 1
    text = np.zeros(int(ends[-1]) + 1, np.int64)
    starts = ends - lengths
    text[gather_runs(np.arange(len(text)), starts, lengths)] = symbols + 1
    single = copies == 1
    covered = np.r_[False, repeated_spans(text, starts[single], ends[single], window), False]
    covered[1 + gather_runs(np.arange(len(text)), starts[~single], lengths[~single])] = True
    first, last = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    run = np.searchsorted(ends, first)
    return [(rows[r][0], rows[r][1], a, b) for r, a, b in zip(run.tolist(), (first - starts[run]).tolist(), (last - starts[run]).tolist(), strict=True)]


def _search(window: int):
    def search(batches):
        def found(rows):
            columns = list(zip(*_search_shard(rows, window), strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["group", "content", "first", "end"])

        shard, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_WORDS and row[0] != shard[-1][0]:
                    yield found(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[3]) // 8
        if shard:
            yield found(shard)

    return search


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words covered by windows that occur more than once.

    ``docs`` has a column key, one value per row, and text. Output: key and
    spans, an array of (first, end) word numbers; only texts that have any.
    """
    found = docs.mapInArrow(_runs(window), "key long, group long, content long, start int, length int, inner boolean")
    meets = F.count("*").over(Window.partitionBy("group"))
    runs = stage_table(found.withColumn("meets", meets).where("meets > 1 OR inner").drop("meets"), "passage-runs")
    variants = runs.groupBy("group", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "length")).alias("at"), F.max("inner").alias("inner"))
    mixed = variants.groupBy("group").agg((F.count("*") > 1).alias("mixed"), F.max("inner").alias("any_inner")).where("mixed OR any_inner").select("group")
    wanted = variants.join(mixed, "group").groupBy("at.key").agg(F.collect_list(F.struct("group", "content", "copies", "at.start", "at.length")).alias("runs"))
    texts = docs.join(wanted, "key").select("text", "runs").mapInArrow(_with_words, "group long, content long, copies long, words binary")
    spans = texts.repartition("group").sortWithinPartitions("group").mapInArrow(_search(window), "group long, content long, first int, end int")
    # A run that occurs several times is repeated as a whole; the index tells about the others.
    whole = variants.where("copies > 1").select("group", "content", F.lit(0).alias("first"), F.col("at.length").alias("end"))
    everywhere = stage_table(spans.unionByName(whole).distinct(), "passage-spans")
    located = runs.join(everywhere, ["group", "content"]).select("key", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end")).alias("span"))
    return located.groupBy("key").agg(F.collect_set("span").alias("spans"))


def remove_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed``.

    Words are what stands between ASCII white space. Every word in a window of
    ``window`` words that starts anywhere else too is removed; kept words are joined by
    one space. A null text has no words. Repeated rows count as occurrences.
    """
    row = F.xxhash64(key, text)
    spans = repeated_passages(docs.select(row.alias("key"), F.col(text).alias("text")), window)

    @F.arrow_udf("struct<kept: string, words: long, removed: long>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, words, removed = [], [], []
        for text, own in zip(texts, spans, strict=True):
            own_words = (text.as_py() or "").encode().split()
            words.append(len(own_words))
            if own.is_valid:
                edge = np.zeros(len(own_words) + 1, np.int64)
                for span in own.as_py():
                    edge[span["first"]] += 1
                    edge[span["end"]] -= 1
                own_words = [own_words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            kept.append(b" ".join(own_words).decode())
            removed.append(words[-1] - len(own_words))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], ["kept", "words", "removed"])

    joined = docs.withColumn("_row", row).join(spans.select(F.col("key").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")
    result = joined.withColumn("_kept", keep(F.col(text), F.col("_spans")))
    return result.withColumns({"kept_text": F.col("_kept.kept"), "n_words": F.col("_kept.words"), "n_removed": F.col("_kept.removed")}).drop("_row", "_spans", "_kept")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages from all documents.

    Output: doc_id, n_words, n_removed, kept_sha256 of the kept words joined by one space.
    """
    kept = remove_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
