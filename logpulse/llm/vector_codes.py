"""Short codes for vectors, from one codebook for each part of a vector.

Vectors are scaled to integers and cut into equal parts. Each part is replaced by
its nearest entry in that part's codebook, and the entries move to the means of
their parts, round by round. Comparing every part with every entry in every round
would be most of the work, so each part keeps a list of its nearest entries with a
lower bound on the distance to each, in order, and one bound for all other entries.
When entries move, the bounds shrink by as much. Only parts whose own entry is no
longer certainly the nearest are compared again: first with their list, then, if the
outer bound is in reach too, with all entries. Those comparisons are of integers and
exact. The lists get shorter as the entries settle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import table
from logpulse.session import release, stage_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components are held within this, so that squared distances fit 64 bits.
LARGEST = 2**26
#: Entries in the lists of the first round, and the fewest later on.
FIRST_NEAR, LEAST_NEAR = 32, 4
#: Room for rounding in bounds that are kept as 32-bit floats.
MARGIN = 1e-6


def scaled_parts(vectors: DataFrame, key: str, vector: str, group: str) -> DataFrame:
    """Columns id, label and x: each vector's components as integers.

    Left out are null vectors, those with null or non-finite components, and those whose
    length is no multiple of the parts or differs from that of the first vector by id.
    """
    v = F.col("v")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(group).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(v.isNotNull() & finite & (F.size(v) > 0) & (F.size(v) % PARTS == 0))
    first = rows.orderBy(F.col("id").asc_nulls_last(), v).select(F.size(v)).first()
    whole = F.transform(v, lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return rows.where(F.size(v) == (first[0] if first else 0)).select("id", "label", whole.alias("x"))


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all entries."""
    largest = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if int(largest) ** 2 * 4 * x.shape[1] < 2**53:  # then doubles are exact as well, and fast
        x, entries = x.astype(np.float64), entries.astype(np.float64)
    squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)
    return squares.astype(np.int64)


def _search_all(x: np.ndarray, entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` nearest entries, ties to the lower index, and the bounds from the second entry on."""
    distances = _distances(x, entries)
    order = np.argsort(distances, axis=1, kind="stable")[:, : size + 1]
    bounds = np.sqrt(np.take_along_axis(distances, order[:, 1:], axis=1)) * (1 - MARGIN)
    if bounds.shape[1] < size:  # the list holds every entry
        bounds = np.hstack([bounds, np.full((len(x), 1), np.inf)])
    return order[:, :size], bounds


def _search_part(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries after the entries moved, from the lists and bounds of before.

    Returns the lists, the bounds, and for each row how long a list it needed.
    """
    bounds = bounds - np.hstack([moved[near[:, 1:]], np.full((len(x), 1), moved.max())]) * (1 + MARGIN)
    own = np.sqrt(((x - entries[near[:, 0]]) ** 2).sum(axis=1)) * (1 + MARGIN)
    needed = np.zeros(len(x), np.int64)
    unsure = np.flatnonzero(own >= bounds.min(axis=1))
    if len(unsure):
        listed = near[unsure]
        distances = ((x[unsure, None, :] - entries[listed]) ** 2).sum(axis=2)
        order = np.lexsort((listed, distances), axis=1)
        near[unsure] = np.take_along_axis(listed, order, axis=1)
        distances = np.sqrt(np.take_along_axis(distances, order, axis=1))
        bounds[unsure, :-1] = distances[:, 1:] * (1 - MARGIN)
        needed[unsure] = order[:, 0] + 1
        lost = unsure[distances[:, 0] * (1 + MARGIN) >= bounds[unsure, -1]]
        if len(lost):
            near[lost], bounds[lost] = _search_all(x[lost], entries, near.shape[1])
    return near, bounds, needed


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    rows = np.ascontiguousarray(rows)
    size = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """The inverse of ``_binary``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assign(points: DataFrame, books: np.ndarray, moved: np.ndarray | None, size: int) -> DataFrame:
    """Put every part to its nearest entry.

    Adds codes, error (squared distances, summed), near and bounds (the lists) and needed.
    ``moved`` holds how far each entry has moved since the lists were made; without it all entries are compared.
    """
    ids, labels = (points.schema[c].dataType.simpleString() for c in ("id", "label"))
    schema = f"id {ids}, label {labels}, x array<int>, codes array<int>, error long, near binary, bounds binary, needed int"

    def assign(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(len(batch), PARTS, -1)
            found = []
            if moved is not None:
                near = _rows(batch.column("near"), np.uint8).reshape(len(batch), PARTS, -1)
                bounds = _rows(batch.column("bounds"), np.float32).reshape(near.shape)
                # A shorter list: the bounds that go count for the entries outside from now on.
                outer = bounds[:, :, size - 1 :].min(axis=2, keepdims=True)
                near, bounds = near[:, :, :size].astype(np.int64), np.concatenate([bounds[:, :, : size - 1], outer], axis=2).astype(np.float64)
            for part in range(PARTS):
                if moved is None:
                    found.append((*_search_all(x[:, part], books[part], size), np.zeros(len(batch), np.int64)))
                else:
                    found.append(_search_part(x[:, part], books[part], moved[part], near[:, part], bounds[:, part]))
            near, bounds = (np.stack([f[i] for f in found], axis=1) for i in (0, 1))
            codes = near[:, :, 0]
            error = ((x - books[np.arange(PARTS), codes]) ** 2).sum(axis=(1, 2))
            columns = [batch.column(c) for c in ("id", "label", "x")] + [
                pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * PARTS, codes.astype(np.int32).ravel()),
                pa.array(error),
                _binary(near.astype(np.uint8).reshape(len(batch), -1)),
                _binary(bounds.astype(np.float32).reshape(len(batch), -1)),
                pa.array(np.max([f[2] for f in found], axis=0).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "x", "codes", "error", "near", "bounds", "needed"])

    return points.mapInArrow(assign, schema)


def _moved_entries(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    width = books.shape[2]
    parts = coded.select("x", F.posexplode("codes").alias("part", "entry")).select("part", "entry", F.slice("x", F.col("part") * width + 1, width).alias("x"))
    sums = parts.groupBy("part", "entry").agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(width)])
    books = books.copy()
    for part, entry, count, *total in sums.collect():  # at most one row for each entry
        books[part, entry] = [t // count for t in total]
    return books


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    The table has the key, the group column, codes (one entry number for each part) and error (squared distance
    to the coded vector, in scaled units). Codebooks start as the vectors with the smallest keys. Repeated
    rows are coded each; see ``scaled_parts`` for the vectors that are left out. Other columns are not carried.
    """
    points = scaled_parts(vectors, key, vector, group)
    first = [r.x for r in points.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(ENTRIES).collect()]
    books = np.array(first, np.int64).reshape(len(first), PARTS, -1 if first else 0).transpose(1, 0, 2)
    size = min(FIRST_NEAR, len(first))
    coded = stage_table(_assign(points, books, None, size), "vector-codes")
    for _ in range(ROUNDS if first else 0):
        before, books = books, _moved_entries(coded, books)
        moved = np.sqrt(((books - before) ** 2).sum(axis=2))
        size = min(size, max(LEAST_NEAR, coded.agg(F.max("needed")).first()[0] or size))
        last, coded = coded, stage_table(_assign(coded, books, moved, size), "vector-codes")
        release(last)
    return coded.select(F.col("id").alias(key), F.col("label").alias(group), "codes", "error"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each embedding as hex digits, with its error and that of all embeddings of its label."""
    codes, books = vector_codes(table(spark, folder, "embeddings"))
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))
