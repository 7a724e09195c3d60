"""Removing long passages that occur more than once, by prefix-free parsing.

Any two equal passages should be found, wherever they start, without sorting every suffix of
the corpus. A rolling hash picks trigger strings: in each run of `length` bytes the 32 bytes with
the smallest hash. Equal runs have the same trigger at the same place. All runs that share a
trigger's occurrence overlap and form a phrase, so a text is parsed into a chain of phrases.

1. Phrases that occur again as a whole are repeated throughout; phrases whose trigger occurs
   nowhere else are not repeated at all. For most text that settles it, with a few bytes a phrase.
2. What is left are the distinct phrases that share a trigger with others, mostly at the ends of
   copied passages. These, the dictionary, meet by trigger; their suffixes are sorted and
   neighbours compared byte by byte.
3. The repeated runs of each text are united and cut out.

A trigger with very many distinct phrases would be too much for one task; the runs of its
phrases are counted one by one instead, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from logweave.llm.names import shielded
from logweave.llm.slices import text_parts
from logweave.session import materialize

TRIGGER = 32
#: Bytes hashed at once; small enough for the processor's cache.
_BLOCK = 1 << 17
#: Phrases of one trigger that may be compared in one task (8 MB at most).
MOST_PHRASES = 20_000

_M = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M[0]
    return x ^ (x >> np.uint64(29))


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes at each place, by doubling."""
    h, size = _BYTES[data], 1
    for m in _M:
        h = h[:-size] * m + h[size:]
        size *= 2
    return _mix(h)


def _run_hashes(h: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes at each of `at`."""
    found = np.zeros(len(at), np.uint64)
    for k in [*range(0, length - TRIGGER, TRIGGER), length - TRIGGER]:
        found = _mix(found * _M[1] + h[at + k])
    return found


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of `width` neighbours from each place on."""
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :]) if width > size else keys


def phrases(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each phrase: number of its text, first run, runs, trigger's distance from the first run, hashes of trigger and phrase."""
    block: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), _BLOCK - length):
            part = text[at : at + _BLOCK - 1]
            if len(part) < length:
                break
            if block and size + len(part) > _BLOCK:
                yield _block_phrases(block, length)
                block, size = [], 0
            block.append((row, at, part))
            size += len(part)
    if block:
        yield _block_phrases(block, length)


def _block_phrases(block: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(x) for _, _, x in block])
    starts = np.cumsum(sizes) - sizes
    h = rolling_hashes(np.frombuffer(b"".join(x for _, _, x in block), np.uint8))
    low = np.uint64(_BLOCK - 1)
    least = _least((h & ~low) | np.arange(len(h), dtype=np.uint64), length - TRIGGER + 1) & low
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    past = starts + sizes - length + 1  # runs from here on would reach into the next text
    new[starts] = True
    new[past] = True
    edges = np.flatnonzero(new)
    first, runs = edges[:-1], np.diff(edges)
    text = np.searchsorted(starts, first, "right") - 1
    own = first < past[text]
    first, runs, text = first[own], runs[own], text[own]
    trigger = least[first].astype(np.int64)
    phrase = _mix(_run_hashes(h, first, length) * _M[2] + _run_hashes(h, first + runs - 1, length) * _M[3] + (runs * 1024 + trigger - first).astype(np.uint64))
    rows, offsets = np.array([r for r, _, _ in block]), np.array([a for _, a, _ in block])
    return rows[text], first - starts[text] + offsets[text], runs, trigger - first, h[trigger].view(np.int64), phrase.view(np.int64)


def _pack(first: np.ndarray, runs: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """Place and extent of a phrase in one number."""
    return first.astype(np.int64) << 24 | runs.astype(np.int64) << 12 | trigger.astype(np.int64)


def _unpack(place: int) -> tuple[int, int, int]:
    return place >> 24, place >> 12 & 4095, place & 4095


def repeated_runs(members: list[tuple[int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """Which runs of phrases with one trigger another of them has too.

    `members` holds each phrase's place and bytes. Yields the number of the phrase, the first and
    the last of neighbouring repeated runs. For each distance from the trigger, the suffixes that
    start there are sorted; a run is repeated if it equals a neighbour's.
    """
    extents = [_unpack(p) for p, _ in members]
    found: list[list[int]] = [[] for _ in members]
    for distance in range(max(t for _, _, t in extents), min(t - r for _, r, t in extents), -1):
        suffixes = sorted((m[1][t - distance : t - distance + length], i) for i, (m, (_, r, t)) in enumerate(zip(members, extents, strict=True)) if t - r < distance <= t)
        for (a, i), (b, j) in zip(suffixes, suffixes[1:]):
            if a == b:
                for k in (i, j):
                    at = extents[k][0] + extents[k][2] - distance
                    if not found[k] or found[k][-1] != at:
                        found[k].append(at)
    for i, places in enumerate(found):
        start = None
        for at, after in zip(places, [*places[1:], None]):
            start = at if start is None else start
            if after != at + 1:
                yield i, start, at
                start = None


def remove_repeats(documents: DataFrame, *, length: int = 200, most_phrases: int = MOST_PHRASES, whole_characters: bool = False) -> DataFrame:
    """`documents` with `kept` (binary), `n_bytes`, `n_removed` and `n_spans`.

    `kept` is the UTF-8 text without any byte that lies in a string of `length` bytes which also
    starts elsewhere, in the same text or another; all its occurrences go, and overlaps count.
    `n_spans` counts the gaps. With `whole_characters`, a character of which a part would go goes as
    a whole. Matches never cross texts. A null text is like an empty one, and
    repeated rows are copies of each other. Every row comes back once; columns with the names of
    the new ones are replaced.
    """
    if not 2 * TRIGGER <= length <= 2048:
        raise ValueError(f"length must be between {2 * TRIGGER} and 2048")
    rows, restore = shielded(documents.drop("kept", "n_bytes", "n_removed", "n_spans"), "text")
    rows = rows.withColumn("_key", F.xxhash64(*rows.columns))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            for row, first, runs, at, trigger, phrase in phrases(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), length):
                yield pa.RecordBatch.from_pydict({"_key": keys[row], "place": _pack(first, runs, at), "trigger": trigger, "phrase": phrase})

    parsed = rows.select("_key", "text").mapInArrow(parse, "_key long, place long, trigger long, phrase long")
    # written first, so that Spark can split the rows of a frequent trigger in the join
    triggers = materialize(parsed.groupBy("trigger").agg(F.count("*").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high")).where("n > 1"), "triggers")
    met = materialize(parsed.join(triggers, "trigger"), "repeated_triggers")
    alike = met.where("low = high").select("_key", "place", "trigger", F.lit(True).alias("whole"), F.lit(False).alias("compare"), F.lit(False).alias("hot"))
    # of phrases that occur again, one example goes to the dictionary
    mixed = met.where("low <> high").select("_key", "place", "trigger", "phrase", (F.col("n") > most_phrases).alias("hot"))
    # (written first for the same reason: one phrase may be most of them)
    dictionary = materialize(mixed.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("_key", "place")).alias("example")), "dictionary")
    differing = mixed.join(dictionary, ["trigger", "phrase"]).select(
        "_key", "place", "trigger", (F.col("n") > 1).alias("whole"),
        ((F.col("example._key") == F.col("_key")) & (F.col("example.place") == F.col("place"))).alias("compare"), "hot",
    )
    places = (
        alike.unionByName(differing).select("_key", F.struct("place", "trigger", "whole", "compare", "hot").alias("found"))
        .groupBy("_key").agg(F.collect_list("found").alias("found"))
    )

    every = StructType(list(rows.schema.fields))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases to compare, with their bytes; those of hot triggers as single runs, without."""
        for batch in text_parts(batches):
            out: dict[str, list] = {"_key": [], "place": [], "meet": [], "bytes": []}
            for key, text, found in zip(batch.column("_key").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("found"), strict=True):
                data = text.as_py() or b""
                for x in found.as_py():
                    if not x["compare"]:
                        continue
                    first, runs, at = _unpack(x["place"])
                    part = data[first : first + runs + length - 1]
                    if x["hot"]:
                        hashes = _run_hashes(rolling_hashes(np.frombuffer(part, np.uint8)), np.arange(runs), length)
                        new = ([key] * runs, _pack(first + np.arange(runs), np.ones(runs), np.zeros(runs)).tolist(), hashes.view(np.int64).tolist(), [None] * runs)
                    else:
                        new = ([key], [x["place"]], [x["trigger"]], [part])
                    for column, values in zip(out.values(), new, strict=True):
                        column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(out["_key"], pa.int64()), pa.array(out["place"], pa.int64()), pa.array(out["meet"], pa.int64()), pa.array(out["bytes"], pa.binary())], list(out))

    # both uses of `rows` below need all columns, so that the texts are shuffled only once
    wanted = rows.join(places.where(F.exists("found", lambda x: x["compare"])), "_key").select(*every.names, "found")
    sent = wanted.mapInArrow(contents, "_key long, place long, meet long, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, begin, end = [], [], []
            for members in batch.column("members"):
                group = members.as_py()
                for i, first, last in repeated_runs([(x["place"], x["bytes"]) for x in group], length):
                    keys.append(group[i]["_key"])
                    begin.append(first)
                    end.append(last + length)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (keys, begin, end)], ["_key", "begin", "end"])

    compared = (
        sent.where("bytes is not null").groupBy("meet").agg(F.collect_list(F.struct("_key", "place", "bytes")).alias("members"))  # `most_phrases` at most
        .where("size(members) > 1").select("members").mapInArrow(compare, "_key long, begin long, end long")
    )
    single = sent.where("bytes is null").select("_key", "meet", F.shiftright("place", 24).alias("begin"))
    counted = single.join(single.groupBy("meet").count().where("count > 1"), "meet").select("_key", "begin", (F.col("begin") + length).alias("end"))
    whole = places.select("_key", F.explode(F.filter("found", lambda x: x["whole"])).alias("x")).select("_key", *_extent(F.col("x.place"), length))
    spans = whole.unionByName(compared).unionByName(counted).groupBy("_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    names = [c for c in every.names if c != "_key"]
    result = StructType([every[c] for c in names]).add("kept", BinaryType()).add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            found = [_cut(t.as_py() or b"", s.as_py() or [], whole_characters) for t, s in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True)]
            new = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], result.names)

    return restore(rows.join(spans, "_key", "left").select(*every.names, "spans").mapInArrow(cut, result))


def _extent(place: Column, length: int) -> tuple[Column, Column]:
    first = F.shiftright(place, 24)
    return first.alias("begin"), (first + F.shiftright(place, 12).bitwiseAND(F.lit(4095)) + length - 1).alias("end")


def _character_start(data: bytes, at: int, step: int) -> int:
    """The next place from `at` on, or back, where no character is cut in two."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += step
    return at


def _cut(data: bytes, spans: list[dict], whole_characters: bool) -> tuple[bytes, int, int, int]:
    """What is left, and the numbers of bytes, removed bytes and gaps."""
    kept, at, gaps = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if whole_characters:
            begin, end = _character_start(data, begin, -1), _character_start(data, end, 1)
        if begin > at or not gaps:
            kept.append(data[at:begin])
            gaps += 1
        at = max(at, end)
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data), len(data) - len(left), gaps
