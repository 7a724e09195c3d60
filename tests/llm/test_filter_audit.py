"""Filter orders against a plain loop over all orders and rows."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from logweave.llm import filter_audit as A

# Texts made up for the test: copies, shouting, odd signs, white space of several kinds, null.
ROWS = [
    (1, "one two three four", "a"), (2, "one two three four", "b"), (2, "one two three four", "b"), (3, "ONE two", None), (4, None, "a"), (5, "", "a"),
    (6, "x x x x x", "a"), (7, "50% & more", "b"), (None, "one two three four", "a"), (8, "  \t x", "a"), (9, "one two three four ", "a"), (10, "x x x x x", "a"),
]
GOOD = {1, 2, 6, 77}


def _failures() -> list[tuple[str, set[str], int | None]]:
    texts = [(i, t or "", part or "") for i, t, part in ROWS]
    out = []
    for i, text, part in texts:
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        tests = {
            "A": len(words) < 3, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": i is not None and any(t == text and j is not None and j < i for j, t, _ in texts),
        }
        out.append((part, {k for k, v in tests.items() if v}, i))
    return out


def test_every_order_of_the_filters_equals_a_plain_loop(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part string").withColumn("failed", F.lit("a clashing name"))
    text = F.coalesce("text", F.lit(""))
    conditions = {"A": A.few_words(text, 3), "B": A.few_distinct_words(text), "C": A.many_capitals(text), "D": A.odd_signs(text)}
    good = spark.createDataFrame([(i,) for i in GOOD], "doc_id long")
    counts = A.failure_counts(docs, conditions, F.coalesce("part", F.lit("")), {"good": good})
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "shapley")) for r in A.audit_orders(counts, "ABCDE", ["good"]).collect()}

    rows, want, shares = _failures(), {}, Counter()
    for order in permutations("ABCDE"):
        left = rows
        for step, name in enumerate(order, 1):
            gone = [r for r in left if name in r[1]]
            for part in {r[0] for r in rows}:
                own = [r for r in gone if r[0] == part]
                all_failing = sum(r[0] == part and name in r[1] for r in rows)
                shares[part, name] += len(own)
                want[part, "".join(order), step] = (
                    sum(r[0] == part and name not in r[1] for r in left), len(own), all_failing - len(own),
                    sum(r[0] == part and r[1] == {name} for r in rows), sum(r[2] in GOOD for r in own),
                )
            left = [r for r in left if name not in r[1]]
    assert got == {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_repeated_texts_are_found_in_a_group_of_many_slices(spark, monkeypatch):
    monkeypatch.setattr(A, "_GROUP_ROWS", 3)
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit(7).cast("long").alias("text_key"))
    other = spark.createDataFrame([(50, "same key, other text", 7)], rows.schema)
    assert sorted(r.doc_id for r in A.repeated_rows(rows.union(other)).collect()) == list(range(1, 40))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    counts = A.failure_counts(docs, {"A": A.few_words(F.col("text"))}, F.lit(""), {})
    assert A.audit_orders(counts, "AE", []).collect() == []
