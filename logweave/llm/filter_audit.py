"""How the filters of a corpus interact: what each removes in every order in which they can run.

Each row gets a set of the filters that it fails. A row that repeats the text of a smaller id is
found by a join of the table with itself, and its failure joins the others by id. From then on only
the counts of each combination of failures matter, 2 to the power of the number of filters in
each part of the corpus, and every order of the filters is worked out from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.lookup import bounded_broadcast
from logweave.session import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Rows of one repeated text that are compared in one task.
_GROUP_ROWS = 5_000


def words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def few_words(text: Column, least: int = 200) -> Column:
    return F.size(words(text)) < least


def few_distinct_words(text: Column, percent: int = 50) -> Column:
    found = words(text)
    return F.size(F.array_distinct(found)) * 100 < F.size(found) * percent


def many_capitals(text: Column, percent: int = 2) -> Column:
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return capitals.cast("long") * 100 > F.char_length(text).cast("long") * percent


def odd_signs(text: Column) -> Column:
    return text.rlike(r"[#$%&*|]")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """The rows (`doc_id, text_key, text` and others) whose text stands at a smaller id too, without the text.

    `text_key` is a hash of the text. Only texts whose key occurs at several ids are compared, each
    with the smallest id of its own text. That one row is copied as often as its group needs
    to be spread over tasks, so a text that fills a third of the table is no bottleneck.
    """
    groups = rows.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    groups = materialize(groups.where("low <> high").select("text_key", F.ceil(F.col("n") / _GROUP_ROWS).cast("int").alias("slices")), "repeated_keys")
    several = rows.join(bounded_broadcast(groups), "text_key")
    firsts = several.groupBy("text_key", "slices", "text").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("text_key", "text", "doc_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")).alias("b")
    dealt = several.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")).alias("a")
    same = (F.col("a.text_key") == F.col("b.text_key")) & (F.col("a.slice") == F.col("b.slice")) & (F.col("a.text") == F.col("b.text"))
    return dealt.join(firsts, same & (F.col("b.doc_id") < F.col("a.doc_id")), "left_semi").drop("text", "slice", "slices")


def failure_counts(documents: DataFrame, conditions: Mapping[str, Column], part: Column, marks: Mapping[str, DataFrame]) -> DataFrame:
    """`part, failed, n` and a count for each of `marks`: the rows of each combination of failures.

    `failed` has a bit for each of `conditions`, in their order, and a last one for texts that
    stand at a smaller id too. `marks` are tables of `doc_id`; how many rows have one of these ids
    is counted as well. `conditions` and `part` are columns of `documents`. Repeated rows are
    counted each time; a row without an id never counts as repeated or marked.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions.values())), F.lit(0))
    key = [F.col("doc_id"), F.xxhash64(text).alias("text_key"), part.alias("part")]
    own = documents.select(*key, bits.alias("failed"), F.lit(1).cast("long").alias("n"))
    repeated = repeated_rows(documents.select(*key, text.alias("text")))
    repeated = repeated.select("doc_id", "text_key", "part", F.lit(1 << len(conditions)).alias("failed"), F.lit(0).cast("long").alias("n"))
    rows = own.unionByName(repeated).groupBy("doc_id", "text_key", "part").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    for name, ids in marks.items():
        rows = rows.join(ids.select("doc_id").distinct().withColumn(f"has_{name}", F.lit(True)), "doc_id", "left")
    return rows.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(f"has_{name}"), F.col("n")).otherwise(0)).alias(name) for name in marks]
    )


def audit_orders(counts: DataFrame, filters: str, marks: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of `failure_counts`.

    `filters` holds one letter for each bit. A step's numbers depend only on the filter and on
    which ones ran before it, so they are summed up once for each such pair and then given to all
    orders with it. `kept` rows are left after the step and `removed` ones go in it; `redundant`
    ones fail the filter but were gone; `unique_fails` fail no other filter; `<mark>_lost` are
    removed ones with the mark. `shapley` adds up what the filter removes over all orders.
    """
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, 1 << k, before))
            before |= 1 << k
    cases = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({s[2:] for s in steps})])
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")

    sums = counts.select("*", F.inline(cases)).groupBy("part", "own", "before").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), *[total(~gone & fails, m).alias(f"{m}_lost") for m in marks],
    )
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", "own"))
    return sums.join(F.broadcast(orders), ["own", "before"]).withColumn("shapley", in_all_orders).drop("own", "before")
