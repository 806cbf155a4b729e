"""SentencePiece BPE encoding and decoding with numpy merge rounds.

Texts are cut where no piece can cross (before a run of spaces, around line
feeds), and all distinct words of a batch are merged together: flat symbol
arrays, one best pair per word and round, until no word has a pair left.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import WordMemo, chunks, gather_runs, table, tokenizer_file

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Words of more symbols are merged one by one with a heap: rounds would take time quadratic in their length.
ROUND_SYMBOLS = 200


class PieceModel:
    """The vocabulary of a SentencePiece BPE model, as arrays for merge rounds.

    A pair's rank is the place of its merged piece when all pieces are ordered
    by score, best first; the best pair of a word is merged first, the leftmost
    of equals. Characters without a piece become byte pieces.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.end_id = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {model.id_to_piece(i): i for i in normal}
        self.splits_lines = not any("\n" in piece for piece in ids)
        # Characters that occur only inside longer pieces get symbols of their own beyond the vocabulary.
        symbols = dict(ids)
        for ch in sorted({c for piece in ids for c in piece} - ids.keys()):
            symbols[ch] = size + len(symbols) - len(ids)
        self.size = size
        self.stride = size + len(symbols) - len(ids) + 1
        order = {piece: rank for rank, piece in enumerate(sorted(ids, key=lambda p: (-model.get_score(ids[p]), ids[p])))}
        self.by_rank = np.array([ids[p] for p in sorted(order, key=order.get)], np.int32)
        keys, ranks = [], []
        for piece, rank in order.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.stride + right)
                    ranks.append(rank)
        by_key = np.argsort(np.array(keys, np.int64))
        self.pair_keys = np.array(keys, np.int64)[by_key]
        self.pair_ranks = np.array(ranks, np.int32)[by_key]
        self.char_symbols = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self.low_chars = np.array([self.char_symbols.get(c, -1) for c in range(65536)], np.int64)
        self.surface = [b""] * size
        for piece, i in ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.stride + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.low_chars[np.minimum(points, 65535)]
        for i in np.flatnonzero(points > 65535):
            symbols[i] = self.char_symbols.get(int(points[i]), -1)
        # A character without a symbol keeps its code point as a negative number, which no pair holds.
        symbols = np.where(symbols < 0, -1 - points, symbols)
        word = np.repeat(np.arange(len(words)), lengths)
        long = np.repeat(lengths > ROUND_SYMBOLS, lengths)
        done = [self._rounds(symbols[~long], word[~long])]
        starts = np.cumsum(lengths) - lengths
        for w in np.flatnonzero(lengths > ROUND_SYMBOLS):
            merged = self._merge_long(symbols[starts[w] : starts[w] + lengths[w]])
            done.append((merged, np.full(len(merged), w)))
        symbols = np.concatenate([s for s, _ in done])
        word = np.concatenate([w for _, w in done])
        order = np.argsort(word, kind="stable")
        return self._to_ids(symbols[order], word[order], len(words))

    def _rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done_symbols, done_words = [], []
        rank = np.full(len(symbols), NO_PAIR, np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            # Rank first, position second: the smallest is the leftmost best pair.
            best = np.minimum.reduceat(rank * len(symbols) + np.arange(len(symbols)), starts)
            alive = best // len(symbols) < NO_PAIR
            left = best[alive] % len(symbols)
            symbols[left] = self.by_rank[rank[left]]
            keep = np.repeat(alive, sizes)
            done_symbols.append(symbols[~keep])
            done_words.append(word[~keep])
            keep[left + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank, left = symbols[keep], word[keep], rank[keep], place[left]
            for at in (left, left[left > 0] - 1):
                after = np.minimum(at + 1, len(symbols) - 1)
                inside = (after > at) & (word[at] == word[after])
                rank[at] = np.where(inside, self._rank(symbols[at], symbols[after]), NO_PAIR)
        if not done_symbols:
            return symbols, word
        return np.concatenate(done_symbols), np.concatenate(done_words)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, with a heap of pairs and linked neighbours."""
        ranks = self._rank(symbols[:-1], symbols[1:]).tolist()
        values = symbols.tolist()
        after, before = list(range(1, len(values) + 1)), list(range(-1, len(values) - 1))
        heap = [(r, i, values[i], values[i + 1]) for i, r in enumerate(ranks) if r < NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if values[i] != left or j >= len(values) or values[j] != right:
                continue
            values[i], values[j] = int(self.by_rank[rank]), None
            after[i] = after[j]
            if after[i] < len(values):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(values):
                    r = int(self._rank(np.array([values[a]]), np.array([values[b]]))[0])
                    if r < NO_PAIR:
                        heapq.heappush(heap, (r, a, values[a], values[b]))
        return np.array([v for v in values if v is not None], np.int64)

    def _to_ids(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        loose = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if len(loose):
            chars = {i: p for p, i in self.char_symbols.items() if i >= self.size}
            as_bytes = [chr(-1 - s if s < 0 else chars[s]).encode() for s in symbols[loose].tolist()]
            width = np.ones(len(symbols), np.int64)
            width[loose] = [len(b) for b in as_bytes]
            place = np.cumsum(width) - width
            symbols, word = np.repeat(symbols, width), np.repeat(word, width)
            spots = gather_runs(np.arange(len(symbols)), place[loose], width[loose])
            symbols[spots] = self.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: control pieces are empty, the first piece loses one leading space."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return text[text.startswith(b" ") :].decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(model_file: str) -> tuple[PieceModel, WordMemo]:
    model = PieceModel(model_file)
    return model, WordMemo(model.encode_words)


def encode_pieces(text: str | Column, model_file: str) -> Column:
    """Ids of a text column as SentencePiece gives them, then the end id.

    A null or empty text has the end id alone.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model, memo = _loaded(model_file)
        words = re.compile(r"\n| *[^ \n]+| +" if model.splits_lines else r" *[^ ]+| +").findall
        flat, counts = [], []
        for part in chunks([t or "" for t in texts.to_pylist()]):
            split = [[w.replace(" ", SPACE) for w in words(" " + t.replace(SPACE, " "))] if t else [] for t in part]
            ids, lengths = memo.runs([w for s in split for w in s])
            upto = np.r_[0, np.cumsum(lengths)][np.cumsum([len(s) for s in split])]
            flat.append(np.insert(ids, upto, model.end_id))
            counts.append(np.diff(np.r_[0, upto]) + 1)
        offsets = np.r_[0, np.cumsum(np.concatenate(counts or [np.zeros(0, int)]))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(flat or [np.zeros(0, np.int32)]), pa.int32()))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_pieces(ids: str | Column, model_file: str) -> Column:
    """The text that a column of id lists stands for; null lists give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model, _ = _loaded(model_file)
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([model.decode(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())

    return decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return a digest of both.

    Output: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces),
    decoded_sha256. One row per input row; a null text counts as empty.
    """
    model_file = tokenizer_file("piece_bpe_32k.model")
    ids = table(spark, folder, "documents").select("doc_id", encode_pieces("text", model_file).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model_file), 256).alias("decoded_sha256"),
    )
