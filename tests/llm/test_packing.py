"""Token ids against the tokenizers library, exact cover, gapless sequences, few of them."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from logpulse.llm.common import table, tokenizer_file
from logpulse.llm.packing import configurations, pack, packed_documents, token_pieces
from tests.conftest import data_dir


def check_sequences(rows, capacity=1024):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_documents(spark):
    folder = data_dir("sf0.01")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in table(spark, folder, "documents").collect()}
    rows = packed_documents(spark, folder).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    used = check_sequences(rows)
    least = -(-sum(r.length for r in rows) // 1024)
    assert used <= least * 1.005 + 1


def test_odd_texts_and_repeated_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "a <|endoftext|> b"), (4, "x y " * 3000), (4, "x y " * 3000), (None, "n")]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken"))
    packed = pack(pieces).collect()
    check_sequences(packed)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert sum(r.length for r in packed) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert pack(pieces.where("length > 9999")).count() == 0


def test_configurations_cover_any_histogram_exactly():
    rng = np.random.default_rng(3)
    for top in (1, 3, 500):
        counts = np.r_[0, rng.integers(0, top, 64)]
        total = np.zeros(65, np.int64)
        for taken, times in configurations(counts, rounds=20):
            assert sum(n * k for n, k in taken.items()) <= 64
            for n, k in taken.items():
                total[n] += k * times
        assert total.tolist() == counts.tolist()
