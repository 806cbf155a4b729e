"""Packing tokenised documents into fixed-length training sequences.

How many pieces have each length is all that a packing depends on, and that
histogram has at most as many bars as a sequence has tokens. A configuration
linear program over it is solved in the driver: a configuration is a set of
lengths that fits one sequence, multiplicative weights price the lengths that
are still badly covered, and a knapsack finds the best configuration at those
prices. The solution is rounded down to whole sequences and best-fit decreasing
packs what that leaves over. The result is a small table of slots into which
Spark then puts every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import table, tokenizer_file
from logpulse.session import stage_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Groups that the pieces of one length are numbered in, so that no task has to number a common length alone.
RANK_GROUPS = 48
PRICING_ROUNDS = 400
PRICE_FALL = 4.0
STEP = 0.25
#: How texts are cut before merging: the byte-level vocabulary's public pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_pieces(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each text, end it with the end id, and cut what is longer than a sequence.

    Output: the key, piece (from 0), start, length, ids_crc32. Of a cut
    document only the first piece may be shorter than a sequence. A null text
    is an empty one: its end id alone.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches):
        encoding = _encoding(rank_file)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    pieces.append((n, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*pieces, strict=True)) or [[]] * 4
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], [key, "piece", "start", "length", "ids_crc32"])

    return docs.select(key, text).mapInArrow(cut, schema)


def _knapsack(value: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Most valuable multiset of lengths that fits: how often each is taken."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        usable = np.searchsorted(lengths, room, "right")
        totals = best[room - lengths[:usable]] + value[:usable]
        top = int(totals.argmax())
        if totals[top] > best[room - 1]:
            best[room], choice[room] = totals[top], top
        else:
            best[room] = best[room - 1]
    taken, room = np.zeros(len(lengths), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return taken


def configurations(counts: np.ndarray, rounds: int = PRICING_ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Cover a length histogram exactly with configurations, in few sequences.

    ``counts[n]`` is the number of pieces of length n; the last entry is the
    sequence length. Returns (how often a sequence holds each length, number of
    such sequences). The work depends on the number of lengths, not of pieces.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    packed: list[tuple[dict[int, int], int]] = []

    def use(lengths, taken, times):
        if times > 0:
            packed.append(({int(n): int(k) for n, k in zip(lengths, taken, strict=True) if k}, int(times)))
            left[lengths] -= taken * times

    if left[capacity]:
        use(np.array([capacity]), np.array([1]), left[capacity])
    lengths = np.flatnonzero(left)
    if len(lengths) and rounds:
        need = left[lengths].astype(float)
        solution, covered = {}, np.zeros(len(lengths))
        for _ in range(rounds):
            # A length's price falls by a factor for each part of its pieces that is covered.
            taken = _knapsack(lengths * np.exp(PRICE_FALL * (covered.min() - covered)), lengths, capacity)
            step = STEP * float((need[taken > 0] / taken[taken > 0]).min())
            solution[taken.tobytes()] = solution.get(taken.tobytes(), 0) + step
            covered += taken * step / need
        for key, amount in solution.items():
            taken = np.frombuffer(key, np.int64)
            held = taken > 0
            use(lengths, taken, min(int(amount), int((left[lengths][held] // taken[held]).min())))
    for taken, times in _best_fit(left):
        packed.append((taken, times))
    return packed


def _best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing on a histogram: sequences filled alike are one entry."""
    capacity = len(left) - 1
    by_room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        for room in range(length, capacity + 1):
            while pieces and by_room[room]:
                taken, times = by_room[room].pop()
                each = min(room // length, pieces)
                filled = min(times, pieces // each)
                if filled < times:
                    by_room[room].append((taken, times - filled))
                by_room[room - each * length].append(({**taken, length: each}, filled))
                pieces -= each * filled
        each = capacity // length
        for held, times in ((each, pieces // each), (pieces % each, 1)):
            if held and times:
                by_room[capacity - held * length].append(({length: held}, times))
    return [entry for entries in by_room for entry in entries]


class Slots:
    """Where the r-th piece of each length goes: sequence number and offset in it."""

    def __init__(self, packed: list[tuple[dict[int, int], int]]):
        rows, first = [], 0
        for taken, times in packed:
            offset = 0
            for length, held in taken.items():
                rows.append((length, held * times, held, first, offset))
                offset += length * held
            first += times
        self.length, size, self.held, self.first, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.start = np.cumsum(size) - size
        self.lengths, at = np.unique(self.length, return_index=True)
        self.base = self.start[at]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank = rank + self.base[np.searchsorted(self.lengths, length)]
        row = np.searchsorted(self.start, rank, "right") - 1
        inner = rank - self.start[row]
        return self.first[row] + inner // self.held[row], self.offset[row] + inner % self.held[row] * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every row gets a place of its own, repeated rows too; sequences have no gaps.
    """
    keys = [c for c in pieces.columns if c != "length"]
    group = F.pmod(F.xxhash64(*keys), F.lit(RANK_GROUPS)).cast("int")
    staged = stage_table(pieces.withColumn("_group", group), "token-pieces")
    # At most capacity x RANK_GROUPS rows, however many pieces there are.
    sizes = staged.groupBy("length", "_group").count().collect()
    counts = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    for r in sizes:
        counts[r["length"], r["_group"]] = r["count"]
    shared = staged.sparkSession.sparkContext.broadcast((Slots(configurations(counts.sum(1))), np.cumsum(counts, 1) - counts))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, group: pa.Array, rank: pa.Array) -> pa.Array:
        slots, before = shared.value
        length, group, rank = (a.to_numpy(zero_copy_only=False) for a in (length, group, rank))
        return pa.StructArray.from_arrays([pa.array(a) for a in slots.place(length, before[length, group] + rank - 1)], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys))
    placed = staged.withColumn("_rank", rank).withColumn("_place", place("length", "_group", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens.

    Output, per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack(token_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")))
