"""Passage removal against counting every window."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from logpulse.llm.common import table
from logpulse.llm.fm_index import repeated_spans
from logpulse.llm.passages import document_passages, remove_passages
from tests.conftest import data_dir


def by_counting(texts, window):
    """For each text: its words, and which of them lie in a window that occurs twice."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = True
        out.append((w, gone))
    return out


def test_backward_search_finds_all_repeats():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(5, 90))
        window = int(rng.integers(2, 6))
        got = repeated_spans(np.r_[text, 0], np.array([0]), np.array([len(text)]), window)[:-1]
        want = by_counting([" ".join(map(str, text))], window)[0][1]
        assert got.tolist() == want.tolist()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_documents(spark, scale):
    docs = table(spark, data_dir(scale), "documents").select("doc_id", "text").collect()
    want = {}
    for d, (words, gone) in zip(docs, by_counting([d.text for d in docs], 35), strict=True):
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[d.doc_id] = (len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in document_passages(spark, data_dir(scale)).collect()} == want


def test_odd_texts(spark):
    # Made-up texts: repeats inside one text, whole repeated rows, shared middles, nothing at all.
    base = [f"w{i}" for i in range(80)]
    texts = [None, "", "a " * 100, " ".join("abc"[i % 3] for i in range(40)), " ".join(["x", *base[10:50], "y"]), " ".join(["z", *base[10:50], "q"] * 2), " ".join(base[:34]), " ".join(base[:34]), "s " * 36, "é é " * 50]
    rows = [(i % 8, t) for i, t in enumerate(texts)] + [(None, " ".join(base[40:])), (None, " ".join(base[40:]))]
    got = sorted((r.text or "", r.n_words, r.n_removed, r.kept_text) for r in remove_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    want = sorted((t or "", len(w), int(g.sum()), b" ".join(x for x, y in zip(w, g, strict=True) if not y).decode()) for (_, t), (w, g) in zip(rows, by_counting([t for _, t in rows], 35), strict=True))
    assert got == want
