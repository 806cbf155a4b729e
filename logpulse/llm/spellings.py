"""Spelling variants: words one edit apart, and the common word that each rare one stands for.

Comparing all words is out of the question, and so is listing every word that is one
edit away over a large alphabet. So letters are first hashed to a few symbols. Words
one edit apart have reduced forms at most one edit apart, and a reduced form has
few neighbours: all of them are generated and joined with the reduced vocabulary. The
pairs found that way are then checked on the words themselves. Reduced forms are kept as
64-bit polynomial hashes, which give each neighbour's hash from sums over its prefix and
suffix; two forms with one hash only add a pair to check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import release, stage_table

#: Runs of letters of the Latin alphabet, western accents included.
RUN = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A form is this many times as frequent as its variant.
TIMES = 5
#: Neighbours that a task holds at once.
BLOCK = 2_000_000


def vocabulary(docs: DataFrame, text: str, letters: int = 6, least: int = 5) -> DataFrame:
    """Words of at least so many letters and occurrences, with n, their number; A-Z count as a-z."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run")).groupBy("run").count()
    upper = "".join(map(chr, range(65, 91)))
    words = runs.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("count").alias("n"))
    return words.where((F.length("word") >= letters) & (F.col("n") >= least))


def _powers(count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(count, BASE))])


def reduced_hashes(symbols: np.ndarray, neighbours: bool) -> np.ndarray:
    """Hashes of equally long reduced words (one a row), each with those of all its one-edit neighbours if asked for."""
    rows, length = symbols.shape
    power = _powers(length + 1)
    prefix, suffix = np.zeros((2, rows, length + 1), np.uint64)
    for i in range(length):
        prefix[:, i + 1] = prefix[:, i] * BASE + symbols[:, i]
    suffix[:, :-1] = np.cumsum((symbols * power[:length][::-1])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    own = prefix[:, -1:]
    if not neighbours:
        return own
    after = power[:length][::-1]  # the weight of each place
    letters = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    head, tail = prefix[:, :-1], suffix[:, 1:]
    deleted = head * after + tail
    replaced = (head * (after * BASE) + tail)[:, :, None] + after[:, None] * letters
    weights = power[: length + 1][::-1]
    inserted = (prefix * (weights * BASE) + suffix)[:, :, None] + weights[:, None] * letters
    return np.hstack([own, deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)])


def _hashed(words: DataFrame, neighbours: bool) -> DataFrame:
    """Columns hash and id: the reduced hash of each word, or those of its whole neighbourhood, each once."""

    def reduce(batches):
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("word").to_pylist()
            lengths = np.array([len(t) for t in texts], np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                step = max(1, BLOCK // int(2 * SYMBOLS * (length + 1))) if neighbours else len(at)
                for some in np.split(at, range(step, len(at), step)):
                    letters = np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), np.uint32).reshape(-1, length)
                    hashes = np.sort(reduced_hashes((letters % SYMBOLS + 1).astype(np.uint64), neighbours).view(np.int64), axis=1)
                    first = np.hstack([np.ones((len(hashes), 1), bool), hashes[:, 1:] != hashes[:, :-1]])
                    columns = [pa.array(hashes[first]), pa.array(np.repeat(ids[some], first.sum(axis=1)))]
                    yield pa.RecordBatch.from_arrays(columns, ["hash", "id"])

    return words.select("id", "word").mapInArrow(reduce, "hash long, id long")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words (columns id, word, n) one inserted, deleted or replaced letter apart.

    Output: id, word, n, and other, other_n for the near word.
    """
    around = _hashed(words, True)
    known = _hashed(words, False).select("hash", F.col("id").alias("other_id"))
    pairs = around.join(known.hint("shuffle_hash"), "hash").where("id != other_id").select("id", "other_id").distinct()
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.join(words, "id").join(others, "other_id").where(F.levenshtein("word", "other", 1) == 1).drop("other_id")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """Every word of the texts' vocabulary with the spelling it is a variant of.

    Output: word, n (occurrences), n_near (words one edit away), form (the most frequent near word, ties to the first
    in code-point order, if it is ``TIMES`` as frequent as the word; else null), form_n, and root: the end of the chain of
    forms, the word itself if it has none. Null and empty texts have no words; repeated rows count each time.
    """
    words = stage_table(vocabulary(docs, text, letters, least).withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    holds = form_n >= F.col("n") * TIMES
    formed = words.join(near, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(holds, F.col("best.form")).alias("form"), F.when(holds, form_n).alias("form_n")
    )
    formed = stage_table(formed, "word-forms")
    release(words)
    return formed.join(_roots(formed.where("form is not null").select("word", "form")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one. Every step doubles the way covered, and forms get ever more frequent, so it ends."""
    links = stage_table(links.withColumnRenamed("form", "root"), "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return links
        last, links = links, stage_table(further.select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        release(last)
