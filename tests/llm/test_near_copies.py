"""Signatures against exact similarities, and groups against comparing all pairs."""

from collections import Counter, defaultdict

import numpy as np

from logpulse.llm.common import WordMemo, table
from logpulse.llm.components import components
from logpulse.llm.near_copies import _hashes, document_copies, drop_near_copies, near_copies, rare_shingle_pairs, shingles, signatures
from tests.conftest import data_dir


def bag(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_groups(texts):
    """Group numbers by comparing all pairs that share a shingle."""
    bags, root, seen = [bag(t) for t in texts], list(range(len(texts))), defaultdict(list)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(bags):
        for j in {j for s in own for j in seen[s]}:
            common = sum((own & bags[j]).values())
            if common >= 0.8 * (sum(own.values()) + sum(bags[j].values()) - common):
                a, b = sorted((top(i), top(j)))
                root[b] = a
        for s in own:
            seen[s].append(i)
    return [top(i) for i in range(len(texts))]


def test_registers_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(5)
    agree, want = [], []
    for _ in range(60):
        words = [f"w{i}" for i in rng.integers(0, 6, 60)]
        other = list(words)
        other[int(rng.integers(60))] = "x"
        # Repeating the texts makes weights above one.
        texts = [" ".join(words * 3), " ".join(other * 2)]
        registers = signatures(*shingles(texts, WordMemo(_hashes)), 2)
        assert np.isfinite(registers).all()
        agree.append((registers[0] == registers[1]).mean())
        a, b = map(bag, texts)
        want.append(sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(agree) - np.mean(want)) < 0.02


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 70)] + [(7, 7), (90, 80), (80, 90)]
    roots = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {**{i: 0 for i in range(21)}, **{i: 50 for i in range(50, 70)}, 80: 80, 90: 80}


def test_documents(spark):
    folder = data_dir("sf0.01")
    docs = sorted((r.doc_id, r.text) for r in table(spark, folder, "documents").collect())
    want = {docs[i][0]: docs[g][0] for i, g in enumerate(brute_groups([t for _, t in docs]))}
    assert {r.doc_id: r.group_id for r in document_copies(spark, folder).collect()} == want


def test_odd_texts(spark):
    # Made-up rows: repeated rows, short, empty and null texts, a null key, very repetitive texts.
    rows = [(3, "a b c"), (2, "a b c"), (2, "a b c"), (4, None), (5, ""), (6, None), (7, "x " * 9000), (8, "x " * 9100), (None, "q r"), (9, "a b c d")]
    groups = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r.doc_id, r.group_id) for r in groups.collect())
    assert got == Counter([(3, 2), (2, 2), (2, 2), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (None, None), (9, 9)])
    assert drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).count() == 7
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_of_one_template_lose_no_link(spark):
    """Most of these made-up texts are a little too different, so that hubs find few of the links."""
    rng = np.random.default_rng(11)
    template, texts = [f"t{i}" for i in range(150)], []
    for _ in range(500):
        words = list(template)
        for at in rng.integers(0, 150, int(rng.integers(2, 8))):
            words[at] = f"w{rng.integers(10**9)}"
        texts.append(" ".join(words))
    groups = brute_groups(texts)
    assert 20 < len(set(groups)) < 480
    got = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == dict(enumerate(groups))


def test_exact_filter_finds_all_similar_pairs(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(40):
        words = [f"v{i}" for i in rng.integers(0, 30, int(rng.integers(20, 60)))]
        for _ in range(4):
            texts.append(" ".join(words * int(rng.integers(1, 3))))
            words[int(rng.integers(len(words)))] = "x"
    bags = [bag(t) for t in texts]
    number, shingle, weight = shingles(texts, WordMemo(_hashes))
    rows = [(i, i, shingle[number == i].tobytes(), weight[number == i].astype(np.int32).tobytes()) for i in range(len(texts))]
    frame = spark.createDataFrame(rows, "node long, root long, bag binary, weights binary")
    got = {(r.a, r.b) for r in rare_shingle_pairs(frame, 0.8).collect()}
    similar = {(i, j) for i in range(len(texts)) for j in range(i) if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values())}
    assert similar and similar <= got and len(got) < len(texts) ** 2 / 8


def test_any_column_name_passes_through(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 7, 8)], "doc_id long, text string, _row int, node int")
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == [(1, "a b", 5, 6)]
