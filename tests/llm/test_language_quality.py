"""Held-out accuracy of the two text classifiers, and rows without usable text."""

import numpy as np
import pytest

from logpulse.llm.common import table, tokenizer_file
from logpulse.llm.language import Lattice, document_languages, fit_languages, identify_languages, letter_runs, short_pieces
from logpulse.llm.ranking import document_quality, features, fit_preferences
from tests.conftest import data_dir


def test_forward_pass_sums_all_segmentations():
    keys = short_pieces(tokenizer_file("piece_bpe_32k.model"))
    chance = np.random.default_rng(0).random((len(keys) + 2, 1))
    chance[-2] = 0
    lattice = Lattice(["thing", "a", "wh"], keys)

    def brute(word, start):
        if start == len(lattice_word[word]):
            return 1.0
        sizes = range(1, min(len(lattice.pieces), len(lattice_word[word]) - start) + 1)
        return sum(chance[lattice.pieces[s - 1][word, start], 0] * brute(word, start + s) for s in sizes)

    lattice_word = ["thing", "a", "wh"]
    total = lattice.forward(chance)
    for i, word in enumerate(lattice_word):
        assert total[len(word), i, 0] == pytest.approx(brute(i, 0))


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    # Made-up rows: two tiny languages, then texts without anything to go by.
    rows = [(1, "the thing and the other", "en"), (2, "und der mit dem", "de"), (3, None, "de"), (4, "the and", None), (5, "", "en"), (6, "12 !! 3", None), (7, "mit " * 9000, None), (8, "x" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    file = tokenizer_file("piece_bpe_32k.model")
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify_languages(docs, fit_languages(docs, file)).collect()}
    assert [found[i][0] for i in (1, 2, 4, 7)] == ["en", "de", "en", "de"]
    assert [found[i] for i in (3, 5, 6)] == [("und", 0.0)] * 3
    nothing = fit_languages(docs.where("doc_id > 99"), file)
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in table(spark, folder, "labels").collect()}
    rows = [r for r in document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_quality_without_both_labels():
    x = np.array([features(""), features("a b c"), features("é" * 9000)])
    assert np.isfinite(x).all()
    assert fit_preferences(x, np.array([True] * 3)).score(x).tolist() == [0.5] * 3


def test_fractions_and_raised_digits_are_no_letters():
    assert letter_runs("½ ² ① 3") == [] and letter_runs("Ab½cd x²") == ["ab", "cd", "x"]
