"""Spelling variants against comparing all words."""

from collections import Counter

import numpy as np

from logpulse.llm.spellings import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in (t or "").split())
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for w, n in words.items():
        others = [(-words[o], o) for o in words if near(w, o)]
        best = min(others, default=(0, None))
        form = best[1] if -best[0] >= 5 * n else None
        found[w] = [n, len(others), form, -best[0] if form else None]
    for w, row in found.items():
        root = w
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {w: tuple(row) for w, row in found.items()}


def test_variants_equal_those_of_all_pairs(spark):
    # Made-up words over few letters, so that chains of variants and ties are common.
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aéBÀ"), rng.integers(5, 9))) for _ in range(700)]
    texts = [" ".join([w] * int(5 ** rng.uniform(0.8, 4))) for w in words] + [None, "", "x" * 20_000]
    texts += ["zzzzzz " * 5, "zzzzzy " * 30, "zzzzyy " * 200, "zzzyyy " * 1000]
    got = spelling_variants(spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string"))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()}
    assert found == plain_variants(texts)
    assert found["zzzzzz"] == (5, 1, "zzzzzy", 30, "zzzyyy")


def test_very_long_words_and_no_words(spark):
    long = "ab" * 3000
    rows = [(f"{long} {long}x {long}x",)] * 5 + [(long,)] * 2
    got = {r.word: (r.n, r.n_near) for r in spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {long: (7, 1), long + "x": (10, 1)}
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
