"""Encoding must equal the sentencepiece library's, for ordinary and odd texts."""

import hashlib

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from logpulse.llm.common import tokenizer_file
from logpulse.llm.pieces import PieceModel, decode_pieces, encode_pieces, piece_round_trip
from tests.conftest import data_dir

MODEL = tokenizer_file("piece_bpe_32k.model")
PIECES, LIBRARY = PieceModel(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
TEXTS = [
    None, "", " ", "   ", "a", "  a  b ", "a\n\n b\tc\r\n", "a▁b", "▁▁", "ﬁ ① 　x", "<s> hi </s> <0x41> <unk>",
    "é é", "\0x", "🎉🎉 日本語のテキスト", "bcbcbcabcabc " * 5, "x" * 700, "thing" * 300 + " end", "=" * 333 + "\n" + "-" * 64, "<|endoftext|>",
]


def test_ids_and_text_match_the_library(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string").repartition(2)
    ids = df.select("n", encode_pieces("text", MODEL).alias("ids"))
    for n, got, text in ids.select("n", "ids", decode_pieces("ids", MODEL)).collect():
        want = LIBRARY.encode(TEXTS[n] or "", add_eos=True)
        assert got == want, TEXTS[n]
        assert text == LIBRARY.decode(want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcehinorst \n▁éß漢=-0") | st.characters(exclude_categories=["Cs"]), min_size=1), min_size=1, max_size=5))
def test_merges_match_the_library_on_any_word(words):
    words = [w for w in (w.replace(" ", "").replace("▁", "") for w in words) if w]
    ids, lengths = PIECES.encode_words(["▁" + w for w in words])
    assert ids.tolist() == [i for w in words for i in LIBRARY.encode(w)]
    assert lengths.tolist() == [len(LIBRARY.encode(w)) for w in words]


def test_documents(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = piece_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = LIBRARY.encode(texts[r.doc_id], add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()
