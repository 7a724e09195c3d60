"""Board sums and related threads against brute force, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from logweave.plans.related import common_readers, related_threads


def _totals(boards):
    parent = {i: p for i, p, _ in boards}
    total = Counter()
    for i, _, own in boards:
        seen, at = set(), i
        while at is not None and at not in seen:
            seen.add(at)
            at = parent[at]
        for above in seen:
            total[above] += own
    return {i: total[i] for i in parent}


def _random_forest(seed):
    r = random.Random(seed)
    return [(f"b{i}", r.choice([None, f"b{r.randrange(30)}", f"b{r.randrange(30)}", f"b{max(i - 1, 0)}"]), r.randrange(100)) for i in range(30)]


CASES = {
    "own parent": [("a", "a", 1), ("b", "a", 2)],
    "loops with boards below": [("a", "b", 1), ("b", "c", 2), ("c", "a", 4), ("d", "a", 8), ("e", "d", 16), ("f", None, 32), ("g", "f", 64)],
    "long chain": [(f"{i:04}", f"{i - 1:04}" if i else None, 1) for i in range(300)],
    **{f"random {k}": _random_forest(k) for k in range(3)},
}


def test_related_threads_with_a_client_that_reads_everything(spark):
    r = random.Random(2)
    reads = {(f"c{c}", t) for c in range(40) for t in r.sample(range(60), r.randrange(1, 8))} | {("all", t) for t in range(60)}
    lines = [(c, f"/thread-{t}-{r.randrange(3)}-1.html") for c, t in reads for _ in range(2)] + [("c1", "/thread-99999999999999999999-1-1.html"), (None, "/thread-1-1-1.html"), ("c1", "/x"), ("c1", None)]
    by_client, readers, common = defaultdict(set), Counter(t for _, t in reads), Counter()
    for c, t in reads:
        by_client[c].add(t)
    for threads in by_client.values():
        common.update(combinations(sorted(threads), 2))
    want = set()
    for t in readers:
        others = sorted((-n, readers[o], o) for pair, n in common.items() if t in pair for o in pair if o != t)
        want |= {(t, o, -n, k) for k, (n, _, o) in enumerate(others[:10], 1)}
    parsed = spark.createDataFrame(lines, "client_ip string, uri_stem string")
    for block in (7, 500):
        assert {tuple(x) for x in related_threads(parsed, block=block).collect()} == want
    pairs = common_readers(spark.createDataFrame(list(reads), "client_ip string, thread_id long"), 7)
    assert {(x.a, x.b): x.common for x in pairs.collect()} == dict(common)
