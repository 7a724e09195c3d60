"""Finding benchmark passages in training texts, also with some words replaced.

A spaced seed looks at some of a run of words and ignores the others, so that a replaced word
often falls into a gap. The seeds are such that however the replaced words lie in a passage, one
seed meets equal words only. Their hashes are taken at every word of texts and benchmark and
joined. Around each hit, text and benchmark item are laid side by side and the equal words
counted. Only DataFrame functions touch the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.names import shielded
from logweave.operators.lookup import bounded_broadcast
from logweave.session import materialize

Seed = tuple[int, ...]

#: Positions that seeds look at, by the least words of a passage in which they meet any two replaced ones.
SEEDS: dict[int, tuple[Seed, ...]] = {13: ((0, 1, 3, 6, 7),), 10: ((0, 1, 2, 3), (0, 1, 2, 4))}
#: Items of fewer words have to be equal as a whole.
WHOLE_UNDER = 10
#: Texts with hits are looked up without a shuffle as long as there are at most so many (about 100 MB).
_BROADCAST_HITS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seeds_for(n_words: int, n_equal: int) -> tuple[Seed, ...]:
    """Seeds of which one at least fits into any `n_words` words in a row of which `n_equal` are equal."""
    replaced = n_words - n_equal
    if replaced == 0:
        return (tuple(range(n_words)),)
    if replaced <= 2:
        for least, seeds in SEEDS.items():
            if n_words >= least:
                return seeds
    return (tuple(range(max(1, math.ceil(n_equal / (replaced + 1))))),)  # the longest equal run is no shorter


def _seed_hashes(hashes: Column, seeds: dict[Seed, Column]) -> Column:
    """`at` and `seed`, its hash, for each seed whose condition holds, at every word from which it fits."""
    def starts(i: int, seed: Seed, wanted: Column) -> Column:
        last = F.size(hashes) - 1 - seed[-1]
        found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda p: F.struct(
            p.alias("at"), F.xxhash64(F.lit(i), *[F.get(hashes, p + k) for k in seed]).alias("seed")))
        return F.when(wanted & (last >= 0), found).otherwise(F.array().cast("array<struct<at:int,seed:bigint>>"))

    return F.concat(*[starts(i, seed, wanted) for i, (seed, wanted) in enumerate(seeds.items())])


def find_overlaps(documents: DataFrame, benchmark: DataFrame, *, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """`text_key, item_id, first_word, n_words, n_equal`: where texts hold benchmark passages.

    `text_key` is `text_key(text)`, so equal texts share their rows. A passage counts if, side by
    side, some `min_words` words in a row of text and item are equal but for a share of
    1 - `min_equal`; for a shorter item, all its words are compared. `first_word` is the place of
    those words in the text. Items of fewer than 10 words are compared as a whole and exactly.
    Null and empty texts and items have no overlaps; of items with equal text the smallest id stands for all.
    """
    items = (
        benchmark.select("item_id", words(F.col("text")).alias("item")).where("size(item) > 0")
        .groupBy("item").agg(F.min("item_id").alias("item_id"))
    )
    texts = documents.select(text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words")).where("size(words) > 0")

    size = F.size("item")
    need = F.least(F.lit(min_words), size)
    enough = F.when(size < min(WHOLE_UNDER, min_words), size).otherwise(F.ceil(need * min_equal))
    lengths: dict[Seed, list[int]] = {}
    for n_words, n_equal in items.select(need, enough).distinct().collect():  # `min_words` rows at most
        for seed in seeds_for(n_words, n_equal):
            lengths.setdefault(seed, []).append(n_words)
    if not lengths:
        lengths[(0,)] = []

    hashed = items.select("item_id", need.alias("need"), F.transform("item", lambda w: F.xxhash64(w)).alias("h"))
    grams = bounded_broadcast(materialize(
        hashed.select("item_id", F.explode(_seed_hashes(F.col("h"), {seed: F.col("need").isin(n) for seed, n in lengths.items()})).alias("x"))
        .select("item_id", F.col("x.at").alias("item_at"), "x.seed").distinct(), "benchmark_seeds"))
    hits = (
        texts.select("text_key", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
        .select("text_key", F.explode(_seed_hashes(F.col("h"), dict.fromkeys(lengths, F.lit(True)))).alias("x"))
        .select("text_key", "x.at", "x.seed").join(grams, "seed")
        .select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    )
    hits = materialize(hits, "benchmark_hits")

    shift = F.col("shift")
    first = F.greatest(shift, F.lit(0))
    length = F.least(shift + size, F.size("words")) - first
    beside = (
        texts.join(bounded_broadcast(hits, _BROADCAST_HITS), "text_key").join(bounded_broadcast(items), "item_id")
        .select("text_key", "item_id", first.alias("from"), need.alias("need"), enough.alias("enough"), F.when(length >= need, F.zip_with(
            F.slice("words", first + 1, F.greatest(length, F.lit(1))), F.slice("item", first - shift + 1, F.greatest(length, F.lit(1))),
            lambda a, b: (a == b).cast("int"))).alias("equal"))
        .where("equal is not null")
    )
    runs = F.transform(F.sequence(F.lit(0), F.size("equal") - F.col("need")), lambda p: F.struct(
        F.aggregate(F.slice("equal", p + 1, F.col("need")), F.lit(0), lambda a, x: a + x).alias("n_equal"), (-p).alias("back")))
    return (
        beside.select("text_key", "item_id", "from", "need", "enough", F.array_max(runs).alias("best"))
        .where("best.n_equal >= enough")
        .groupBy("text_key", "item_id").agg(F.max(F.struct("best.n_equal", (F.col("from") - F.col("best.back")).alias("first_word"), F.col("need").alias("n_words"))).alias("best"))
        .select("text_key", "item_id", "best.first_word", "best.n_words", "best.n_equal")
    )


def text_key(text: Column) -> Column:
    """A number that equal texts share."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, *, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """`documents` with `n_items`, how many benchmark items a text has passages of, and `item_id`, the smallest.

    Every row comes back once, also repeated ones. Columns of those names are replaced.
    """
    found = materialize(
        find_overlaps(documents, benchmark, min_words=min_words, min_equal=min_equal)
        .groupBy("text_key").agg(F.count("*").alias("n_items"), F.min("item_id").alias("item_id")), "contaminated")
    rows, restore = shielded(documents.drop("n_items", "item_id"), "text")
    return restore(
        rows.withColumn("_key", text_key(F.col("text"))).join(bounded_broadcast(found.withColumnRenamed("text_key", "_key"), _BROADCAST_HITS), "_key", "left").drop("_key")
        .withColumn("n_items", F.coalesce("n_items", F.lit(0)))
    )
