"""Helpers shared by the text operators: tables, tokenizer files, flat arrays."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that Spark hands to a Python task at once: texts are long, and Spark's default of 10,000 rows can take gigabytes.
BATCH_ROWS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, with batches for Python tasks that suit rows of whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def gather_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pool[s:s + n]`` of all (start, length) pairs, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def chunks(texts: list[str], characters: int = 1_000_000):
    """Consecutive slices of ``texts`` of about so many characters, as lists.

    Bounds what a task holds at once; a text longer than that is a slice of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


class Growing:
    """A numpy array that rows can be added to at little cost."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.size = rows, len(rows)

    def add(self, rows: np.ndarray) -> None:
        if self.size + len(rows) > len(self.rows):
            wider = np.empty((2 * (self.size + len(rows)), *self.rows.shape[1:]), self.rows.dtype)
            wider[: self.size] = self.rows[: self.size]
            self.rows = wider
        self.rows[self.size : self.size + len(rows)] = rows
        self.size += len(rows)


class WordMemo:
    """Results computed once for each distinct word a task meets.

    ``compute`` gets a list of distinct words and returns a flat array and the
    length of each word's run in it. The memo starts afresh when it is full,
    which costs time only.
    """

    def __init__(self, compute, limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.index: dict = {}

    def runs(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The words' results end to end, and the length of each."""
        if len(self.index) > self.limit:
            self.index = {}
        index = self.index
        new = list(set(words).difference(index))
        if new or not index:
            values, lengths = self.compute(new)
            if not index:
                self.pool, self.starts, self.lengths = Growing(values[:0]), Growing(np.zeros(0, np.int64)), Growing(np.zeros(0, np.int64))
            self.starts.add(self.pool.size + np.cumsum(lengths) - lengths)
            self.pool.add(values)
            self.lengths.add(lengths)
            index.update(zip(new, range(len(index), len(index) + len(new)), strict=True))
        at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        lengths = self.lengths.rows[at]
        return gather_runs(self.pool.rows, self.starts.rows[at], lengths), lengths


def in_fold(key: str, folds: int, fold: int):
    """Whether a row's key, as text, falls into one fold by its CRC-32; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def hash_sample(df: DataFrame, key: str, share) -> DataFrame:
    """About this share of the rows, the same ones on every run: those whose key hashes lowest."""
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000) * share)
