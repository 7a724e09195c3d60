"""Groups of documents that share most of their word n-grams, found exactly.

A document is the set of its distinct n-grams. Its n-grams are hashed into a few groups, and how
many fall into each group is a point: two sets can't share more than the sum of the smaller
count of each group. An R-tree over such points keeps the largest count of each group per node,
so whole branches are ruled out by the same sum, and only the pairs that are left are compared
n-gram by n-gram.

The tree's first level is spread over the cluster. If two sets are alike enough, they share one of
their rarest n-grams, so each of these is a cell with a tree of its own, and most cells hold one
document and are gone before any tree is built. Links return in two passes. The first takes from
each tree a spanning forest of its most alike pairs; that unites nearly every group. The second
looks at all pairs that are still apart. So a group of many near copies is never written out pair
by pair, and no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.slices import text_parts
from logweave.operators.lookup import bounded_broadcast
from logweave.session import materialize

WORDS = 5
#: Sets are linked if they share this percentage of all their n-grams.
PERCENT = 80
#: Coordinates of a point.
GROUPS = 256
#: Groups by which n-grams are ordered from rare to common.
_RARITY_GROUPS = 1 << 16
#: Points in one tree; a larger cell is cut into blocks, and every two blocks meet in a tree.
_TREE_POINTS = 4096
_FAN = 8
_FLUSH = 1 << 18
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct n-grams of a text as 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer
    words than an n-gram is one n-gram, one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    n = len(found) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + n]) * _PRIME
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def needed(total: np.ndarray, percent: int) -> np.ndarray:
    """The least number of common n-grams that links two sets with `total` n-grams together."""
    return -(-percent * total // (100 + percent))


def alike(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets share `percent` of all their n-grams."""
    if not len(a) or not len(b):
        return False
    small, large = sorted((a, b), key=len)
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


class CountTree:
    """An R-tree over count vectors, packed bottom-up after sorting points by median cuts."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray) -> None:
        self.order = _sort_by_cuts(counts)
        counts, labels = counts[self.order].astype(np.int32), labels[self.order]
        size = counts.sum(axis=1)
        # per level: largest counts, least and largest size, and the component if there is only one
        self.levels = [(counts, size, size, labels)]
        while len(counts) > 1:
            starts = np.arange(0, len(counts), _FAN)
            _, low, high, label = self.levels[-1]
            first, last = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            counts = np.maximum.reduceat(counts, starts, axis=0)
            mixed = (first != last) | (first == _MIXED)
            self.levels.append((counts, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.where(mixed, _MIXED, first)))

    def pairs(self, percent: int = PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of pairs of points of different components that may be linked, with their bound on the likeness."""
        zero = np.zeros(1, np.int64)
        yield from self._descend(len(self.levels) - 1, zero, zero, percent)

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        counts, low, high, label = self.levels[level]
        for at in range(0, len(a), _PAIRS):
            x, y = a[at : at + _PAIRS], b[at : at + _PAIRS]
            keep = (label[x] != label[y]) | (label[x] == _MIXED)
            keep &= (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
            if level == 0:
                keep &= x < y
            x, y = x[keep], y[keep]
            bound = np.minimum(counts[x], counts[y]).sum(axis=1)
            total = low[x] + low[y]
            keep = bound >= needed(total, percent)
            x, y, bound, total = x[keep], y[keep], bound[keep], total[keep]
            if not len(x):
                continue
            if level == 0:
                yield self.order[x], self.order[y], bound / np.maximum(total - bound, 1)
                continue
            below = len(self.levels[level - 1][1])
            step = np.arange(_FAN)
            c = (x[:, None] * _FAN + step)[:, :, None]
            d = (y[:, None] * _FAN + step)[:, None, :]
            fits = (c < below) & (d < below) & (c <= d)
            c, d = np.broadcast_arrays(c, d)
            yield from self._descend(level - 1, c[fits], d[fits], percent)


_MIXED = np.iinfo(np.int64).min
_PAIRS = 1 << 13


def _sort_by_cuts(counts: np.ndarray) -> np.ndarray:
    """An order of the points in which neighbours have similar counts."""
    parts, done = [np.arange(len(counts))], []
    while parts:
        part = parts.pop()
        if len(part) <= _FAN:
            done.append(part)
            continue
        own = counts[part]
        column = own[:, int(own.var(axis=0).argmax())]
        half = len(part) // 2 // _FAN * _FAN or _FAN
        cut = part[np.argsort(column, kind="stable")]
        parts += [cut[half:], cut[:half]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


def spanning_forest(a: np.ndarray, b: np.ndarray, weight: np.ndarray, points: int) -> np.ndarray:
    """Which of the pairs form a spanning forest of the heaviest ones."""
    order = np.argsort(-weight, kind="stable")
    root, kept = np.arange(points), []
    while len(order):
        x, y = root[a[order]], root[b[order]]
        order, x, y = order[x != y], x[x != y], y[x != y]
        if not len(order):
            break
        place = np.arange(len(order))
        first = np.full((2, points), len(order))
        first[0, x[::-1]] = place[::-1]  # the last one written stays, so the heaviest
        first[1, y[::-1]] = place[::-1]
        best = np.unique(first.min(axis=0))
        best = best[best < len(order)]
        kept.append(order[best])
        for u, v in zip(x[best].tolist(), y[best].tolist(), strict=True):
            while root[u] != u:
                u = root[u]
            while root[v] != v:
                v = root[v]
            root[max(u, v)] = min(u, v)
        while (root != root[root]).any():
            root = root[root]
    return np.concatenate(kept) if kept else np.zeros(0, np.int64)


def _mark(documents: DataFrame, words: int) -> DataFrame:
    """A row per document with its set's key and size, and rows with the n-grams of each rarity group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_RARITY_GROUPS, np.int64)
        for batch in text_parts(batches):
            node, check, size = [], [], []
            for text in batch.column("text"):
                grams = shingle_hashes(text.as_py(), words)
                np.add.at(seen, (grams % np.uint64(_RARITY_GROUPS)).astype(np.int64), 1)
                key = xxhash.xxh128_intdigest(grams.tobytes())
                node.append(_signed(key) if len(grams) else None)
                check.append(_signed(key >> 64))
                size.append(len(grams))
            nothing = pa.nulls(len(size), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(node, pa.int64()), pa.array(check, pa.int64()), pa.array(size, pa.int64()), nothing, nothing], names)
        used = np.flatnonzero(seen)
        nothing = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing] * 4 + [pa.array(used), pa.array(seen[used])], names)

    names = ["doc_id", "node", "check", "n_shingles", "rarity_group", "n_seen"]
    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def _signed(x: int) -> int:
    x &= (1 << 64) - 1
    return x - (1 << 64) if x >> 63 else x


def _rare_shingles(documents: DataFrame, seen: np.ndarray, words: int, percent: int) -> DataFrame:
    """`gram, node`: of each set, so many of its rarest n-grams that two linked sets share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_out: list[np.ndarray] = []
        nodes_out: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams_out).view(np.int64)), pa.array(np.concatenate(nodes_out))], ["gram", "node"])
            grams_out.clear()
            nodes_out.clear()
            return out

        waiting = 0
        for batch in text_parts(batches):
            for text in batch.column("text"):
                grams = shingle_hashes(text.as_py(), words)
                if not len(grams):
                    continue
                common = seen[(grams % np.uint64(_RARITY_GROUPS)).astype(np.int64)]
                some = len(grams) - -(-percent * len(grams) // 100) + 1
                grams_out.append(grams[np.lexsort((grams, common))[:some]])
                nodes_out.append(np.full(some, _signed(xxhash.xxh128_intdigest(grams.tobytes())), np.int64))
                waiting += some
                if waiting > _FLUSH:
                    yield flush()
                    waiting = 0
        if grams_out:
            yield flush()

    return documents.select("text").mapInArrow(run, "gram long, node long")


def _shared_cells(rare: DataFrame) -> DataFrame:
    """`gram, node, n` of the cells with several sets, `n` in number; of cells with equal members, one stays."""
    several = rare.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("gram")
    several = bounded_broadcast(materialize(several, "shared_shingles"))
    members = materialize(rare.join(several, "gram", "left_semi").distinct(), "members")
    mark = F.xxhash64("node", F.lit(1))
    cells = members.groupBy("gram").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(mark).alias("y"))
    one = cells.groupBy("n", "x", "y").agg(F.min("gram").alias("gram"))
    return materialize(members.join(one.select("gram", "n"), "gram"), "cells")


def _texts_of(documents: DataFrame, keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """`node, text` of each of `nodes`. Where an id is repeated, other texts of it may come too."""
    ids = materialize(keys.join(nodes.select("node").distinct(), "node", "left_semi").select("node", F.col("least").alias("doc_id"), "repeated"), "set_ids")
    once, repeated = (documents.select("doc_id", "text").join(bounded_broadcast(i), "doc_id").select("node", "text") for i in (ids.where("not repeated"), ids.where("repeated")))
    return once.unionByName(repeated.distinct())


def _set_key(grams: np.ndarray) -> int:
    return _signed(xxhash.xxh128_intdigest(grams.tobytes()))


def _points(texts: DataFrame, words: int) -> DataFrame:
    """`node, counts`: how many n-grams of each set fall into each group, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            node, counts = [], []
            for n, text in zip(part.column("node").to_pylist(), part.column("text"), strict=True):
                grams = shingle_hashes(text.as_py(), words)
                if _set_key(grams) == n:
                    node.append(n)
                    counts.append(np.bincount((grams >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(counts, pa.binary())], ["node", "counts"])

    return texts.mapInArrow(run, "node long, counts binary")


def _candidates(cells: DataFrame, points: DataFrame, percent: int, forest: bool) -> DataFrame:
    """`a, b`: pairs of sets that an R-tree can't rule out, or only a spanning forest of each tree."""
    blocks = F.ceil(F.col("n") / _TREE_POINTS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")
    units = (
        cells.select("gram", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("other"))
        .join(points, "node")
        .groupBy("gram", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "label", "counts")).alias("members"))  # two blocks at most
        .where(F.size("members") > 1)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("members"):
                members = cell.values
                node = members.field("node").to_numpy()
                label = members.field("label").to_numpy()
                if (label == label[0]).all():
                    continue
                counts = np.frombuffer(b"".join(members.field("counts").to_pylist()), "<i4").reshape(-1, GROUPS)
                found = CountTree(counts, label).pairs(percent)
                if forest:
                    parts = list(found)
                    if not parts:
                        continue
                    a, b, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
                    chosen = spanning_forest(a, b, weight, len(node))
                    found = [(a[chosen], b[chosen], weight)]
                for a, b, _ in found:
                    x, y = node[a], node[b]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    return units.select("members").mapInArrow(run, "a long, b long").distinct()


def _verify(pairs: DataFrame, documents: DataFrame, keys: DataFrame, words: int, percent: int) -> DataFrame:
    """`src, dst`: the pairs that really share enough n-grams.

    Texts are sent and not their n-grams, which take more than twice the room once compressed.
    """
    pairs = materialize(pairs, "pairs")
    texts = materialize(_texts_of(documents, keys, pairs.select(F.explode(F.array("a", "b")).alias("node"))), "pair_texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, ["x", "y"]):
            known: dict[int, np.ndarray] = {}
            keep = []
            for row in zip(*(part.column(c) for c in ("a", "x", "b", "y")), strict=True):
                sets = []
                for node, text in ((row[0].as_py(), row[1]), (row[2].as_py(), row[3])):
                    if node not in known:
                        grams = shingle_hashes(text.as_py(), words)
                        if _set_key(grams) != node:  # another text with the same id
                            break
                        known[node] = grams
                    sets.append(known[node])
                keep.append(len(sets) == 2 and alike(*sets, percent))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    x = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    y = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return materialize(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "src long, dst long"), "links")


def similar_groups(documents: DataFrame, *, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`doc_id, n_shingles, component_id` of every row.

    Two documents are linked if 100 times their common n-grams are at least `percent` times all
    their n-grams; `component_id` is the smallest `doc_id` that can be reached over links, the
    document itself included. A text without words, or null, is linked with nothing. Repeated
    rows come back repeated. Rows without a `doc_id` belong to the group of the rows with the same
    n-grams; if none of these has an id either, they are linked with nothing and have a null
    `component_id`. `doc_id` must be a whole number; other columns are ignored.
    """
    table = materialize(_mark(documents, words), "marked")
    marked = table.where("n_shingles is not null")
    seen = np.zeros(_RARITY_GROUPS, np.int64)
    for group, n in table.where("rarity_group is not null").groupBy("rarity_group").agg(F.sum("n_seen")).collect():  # 65,536 at most
        seen[group] = n
    keys = marked.where("node is not null").groupBy("node", "doc_id").agg((F.count("*") > 1).alias("repeated"), F.min("check").alias("low"), F.max("check").alias("high"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "repeated")))
    keys = keys.groupBy("node").agg(first.alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
    keys = materialize(keys.select("node", F.col("first.doc_id").alias("least"), "first.repeated", (F.col("low") != F.col("high")).alias("mixed")), "set_keys")
    if not keys.where("mixed").isEmpty():
        raise ValueError("two different sets have the same 64-bit key")  # expected once in some billion different texts

    cells = _shared_cells(_rare_shingles(documents, seen, words, percent))
    points = materialize(_points(_texts_of(documents, keys, cells), words), "points")
    links = _verify(_candidates(cells, points.withColumn("label", F.col("node")), percent, forest=True), documents, keys, words, percent)
    roots = materialize(connected_components(links), "roots")
    labelled = points.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("label"), "counts")
    more = _verify(_candidates(cells, labelled, percent, forest=False), documents, keys, words, percent)
    if not more.isEmpty():
        roots = materialize(connected_components(links.unionByName(more)), "roots")

    groups = keys.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    ids = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(ids, "root").select("node", "component_id")
    found = marked.join(named, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
