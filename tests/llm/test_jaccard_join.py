"""The n-gram join against all pairs, and its tree against all pairs of points."""

import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import jaccard_join as J


def _sets(rows):
    found = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        found.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    return found


def _groups(rows):
    """Smallest reachable id of every row, by comparing all pairs."""
    sets = _sets(rows)
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[max(find(a), find(b))] = min(find(a), find(b))
    least = {}
    for k, (i, s) in enumerate(sets):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return sorted(((i, len(s), least.get(find(k)) if s else i) for k, (i, s) in enumerate(sets)), key=str)


def _texts(rng):
    """Texts made up for the test: chains of edited copies around and below the limit, and odd ones."""
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([4, 6, 30, 90]))
        for _ in range(12):
            rows.append(" ".join(text))
            text = text.copy()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += ["", None, " \t\n", "W1 w2", "w1\x0bw2", "w1 w2", "w1 " * 3000, "w1 " * 4000]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


def test_groups_equal_all_pairs(spark):
    rows = _texts(random.Random(3))
    rows += [rows[5], (None, rows[7][1]), (None, "no other row has these words at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("a clashing name"))
    got = sorted((tuple(r) for r in J.similar_groups(docs).collect()), key=str)
    assert got == _groups(rows)


def test_cells_larger_than_a_tree_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(J, "_TREE_POINTS", 5)
    rows = _texts(random.Random(4))
    got = sorted((tuple(r) for r in J.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == _groups(rows)


def test_an_empty_table(spark):
    assert J.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_rules_out_only_pairs_under_the_bound():
    rng = np.random.default_rng(1)
    base = rng.poisson(2.0, (40, J.GROUPS))
    counts = np.concatenate([np.maximum(base[rng.integers(0, 40, 300)] + rng.integers(-1, 2, (300, J.GROUPS)) * (rng.random((300, J.GROUPS)) < 0.1), 0), np.zeros((1, J.GROUPS), int)])
    labels = rng.integers(0, 250, len(counts))
    got = {tuple(sorted(p)) for a, b, _ in J.CountTree(counts, labels).pairs() for p in zip(a.tolist(), b.tolist(), strict=True)}
    common = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    size = counts.sum(axis=1)
    linked = (100 * common >= 80 * (size[:, None] + size[None] - common)) & (labels[:, None] != labels[None])
    assert {(a, b) for a, b in np.argwhere(linked).tolist() if a < b} <= got
    assert len(got) < 0.1 * len(counts) ** 2


def test_forest_connects_what_the_pairs_connect():
    a, b, w = np.array([0, 1, 0, 3, 4]), np.array([1, 2, 2, 4, 3]), np.array([0.9, 0.8, 0.85, 0.9, 0.9])
    chosen = sorted(zip(a[k := J.spanning_forest(a, b, w, 6)].tolist(), b[k].tolist(), strict=True))
    assert chosen[:2] == [(0, 1), (0, 2)] and len(chosen) == 3
