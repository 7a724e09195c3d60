"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits are linked.

Equal fingerprints are one from the start. To find those that differ in up to two bits, a
fingerprint is split into eight bytes: two that differ in two bits agree in at least six of
the bytes. For each choice of the two bytes that may differ, fingerprints are grouped by the
other six. Such a group has 65,536 members at most, whatever the size of the corpus, and all
pairs in it are checked through a table of its 16 free bits. A group returns links that connect
its members and not all pairs, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.names import row_key, shielded
from logweave.llm.slices import text_parts
from logweave.operators.lookup import bounded_broadcast
from logweave.session import materialize

MAX_BITS = 2
_SEED = 42
#: Words worked on at once, which bounds memory on very long texts.
_BLOCK = 200_000


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: each bit is what over half the shingles have.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        block = words[at : min(at + _BLOCK, n) + size - 1]
        joined = b" ".join(block)
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1)
        starts = np.concatenate([[0], ends[:-1]])[: len(block) - size + 1]
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        for part in range(0, len(bits), 255):
            ones += bits[part : part + 255].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprint_documents(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """`doc_id` and `fingerprint` (a long) of every row; a null text is like an empty one."""
    kind = documents.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            found = pa.array([simhash(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.simpleString()}, fingerprint long")


def _free_bits() -> np.ndarray:
    """Every change of one or two of 16 bits."""
    one = [1 << k for k in range(16)]
    return np.array([*one, *(a | b for a, b in combinations(one, 2))], np.int64)


def group_links(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between 16-bit numbers at a distance of 1 or 2 that connect what all such pairs connect."""
    free = np.unique(free.astype(np.int64))
    if len(free) < 2:
        return free[:0], free[:0]
    label = np.full(1 << 16, 1 << 16, np.int64)
    label[free] = free
    changes = _free_bits()
    while True:
        least = label[free]
        for change in changes:
            least = np.minimum(least, label[free ^ change])
        least = np.minimum(least, label[least])
        if (least == label[free]).all():
            break
        label[free] = least
    linked = least != free
    return free[linked], least[linked]


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """`src` and `dst`, links between distinct fingerprints of the column `fingerprint`.

    They connect two fingerprints, directly or through others, exactly if a chain of steps of at
    most `MAX_BITS` differing bits does.
    """
    masks = [(a, b) for a, b in combinations(range(8), 2)]

    def byte(k: int):
        return F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(F.lit(255))

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    entries = F.array(*[
        F.struct(
            F.lit(i).alias("choice"),
            F.col("fingerprint").bitwiseAND(F.lit(signed(~((255 << 8 * a) | (255 << 8 * b)) & (1 << 64) - 1))).alias("fixed"),
            (F.shiftleft(byte(b), 8) + byte(a)).cast("int").alias("free"),
        )
        for i, (a, b) in enumerate(masks)
    ])
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        # each makes 28 entries, so they are dealt out to more tasks than their own size calls for
        fingerprints.select("fingerprint").distinct().repartition(tasks)
        .select(F.inline(entries))
        .groupBy("choice", "fixed").agg(F.collect_list("free").alias("free"))  # 65,536 at most
        .where(F.size("free") > 1)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray]] = []
            for choice, fixed, free in zip(batch.column("choice").to_pylist(), batch.column("fixed").to_pylist(), batch.column("free"), strict=True):
                a, b = masks[choice]
                widen = lambda x, a=a, b=b, fixed=fixed: np.int64(fixed) | ((x & 255) << np.int64(8 * a)) | ((x >> 8) << np.int64(8 * b))
                src, dst = group_links(free.values.to_numpy(zero_copy_only=False))
                if len(src):
                    out.append((widen(src), widen(dst)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["src", "dst"])

    return groups.mapInArrow(run, "src long, dst long").distinct()


def near_duplicate_groups(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """`doc_id, fingerprint, component_id` of every row.

    `component_id` is the smallest `doc_id` among the documents that can be reached over links,
    the document itself included. Nulls count as larger than any id, so a group has a null
    `component_id` only if all its ids are null. Repeated rows come back repeated.
    """
    marked = materialize(fingerprint_documents(documents, shingle=shingle), "simhash")
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = materialize(link_fingerprints(marked), "simhash_links")
    roots = connected_components(links)
    groups = least.join(roots, least["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """`documents` with one row of each group of near-duplicates; repeated rows are copies too.

    A hash of the whole row decides which one stays, so the same table gives the same rows in any
    order. Texts that are null, empty or without words are alike, and one of them stays. Other
    columns may have any names.
    """
    rows, restore = shielded(documents, "text")
    rows = rows.withColumn("row", row_key(rows))
    groups = materialize(near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), shingle=shingle), "near_duplicates")
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row")).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row")).count().where("count > 1").select("row")
    gone, repeated = bounded_broadcast(gone), bounded_broadcast(repeated)
    rest = rows.join(gone, "row", "left_anti")
    once = rest.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return restore(rest.join(repeated, "row", "left_anti").unionByName(once).drop("row"))
