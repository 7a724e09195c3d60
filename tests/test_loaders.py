"""Range and board loaders on small made-up files, and the range join."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators.lookup import join_ip_range
from logweave.sources.boards import board_rejects, load_boards
from logweave.sources.ip_ranges import classify_range_lines, load_ip_ranges

# Range-file lines made up for the test (addresses in 10.0.0.0/8, invented places).
RANGE_LINES = [
    "10.0.0.0\t10.0.0.255\t安河省,平州市 电信",          # 1 kept
    "  10.0.1.0 \t 10.0.1.255\tRavgard, Belmere  \textra",  # 2 kept, padded, extra field
    "",                                                    # 3 too_few_fields
    "# comment line",                                      # 4 too_few_fields
    "10.0.2\t10.0.2.255\tX",                               # 5 bad_address (three numbers)
    "10,0.3.0\t10.0.3.255\tX",                             # 6 bad_address (comma)
    "10.0.4.0\t10.0.4.255\t   \tx",                        # 7 no_location (empty third field)
    "10.0.6.0\t10.0.5.0\tX",                               # 8 inverted
    "10.0.0.0\t10.0.0.255\t安河省,平州市 电信",          # 9 duplicate of 1
    "10.0.7.0\t10.0.8.255\tA",                             # 10 overlap with 11
    "10.0.8.0\t10.0.9.255\tB",                             # 11 overlap with 10
    "10.0.255.0\t10.1.0.255\tC",                           # 12 kept, crosses a /16 bucket
    "10.0.0.0\t10.0.0.255\tOther",                         # 13 overlap with 1 (different location)
]
EXPECTED_REASONS = {
    1: "overlap", 2: None, 3: "too_few_fields", 4: "too_few_fields", 5: "bad_address", 6: "bad_address",
    7: "no_location", 8: "inverted", 9: "duplicate", 10: "overlap", 11: "overlap", 12: None, 13: "overlap",
}


def _lines(spark, rows):
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(rows)], "line_no bigint, line string")


def test_range_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in classify_range_lines(_lines(spark, RANGE_LINES)).collect()}
    assert got == EXPECTED_REASONS
    kept = {r["line_no"]: r for r in load_ip_ranges(_lines(spark, RANGE_LINES)).collect()}
    assert kept[2]["location"] == "Ravgard, Belmere"
    assert kept[12]["start_num"] == (10 << 24) + (0 << 16) + (255 << 8)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 3 << 16), st.integers(0, 70000)), min_size=1, max_size=40))
def test_overlaps_match_brute_force(spark, spans):
    """Ranges spread over several /16 buckets: overlap flags equal an all-pairs check."""
    ranges = [(s, s + w) for s, w in spans]

    def addr(n):
        return ".".join(str((n >> k) & 255) for k in (24, 16, 8, 0))

    rows = [f"{addr(s)}\t{addr(e)}\tL{i % 3}" for i, (s, e) in enumerate(ranges)]
    got = {r["line_no"]: r["reason"] for r in classify_range_lines(_lines(spark, rows)).collect()}
    first = {}
    for i, (s, e) in enumerate(ranges):
        first.setdefault((s, e, f"L{i % 3}"), i)
    survivors = [i for i, (s, e) in enumerate(ranges) if first[(s, e, f"L{i % 3}")] == i]
    for i, (s, e) in enumerate(ranges):
        if i not in survivors:
            want = "duplicate"
        elif any(j != i and ranges[j][0] <= e and s <= ranges[j][1] for j in survivors):
            want = "overlap"
        else:
            want = None
        assert got[i + 1] == want, (i, ranges)


def test_range_join_equals_between(spark):
    random.seed(7)
    bounds, start = [], 0
    for i in range(300):
        start += random.randint(1, 200_000)
        end = start + random.randint(0, 300_000)
        bounds.append((i, start, end, f"loc{i}"))
        start = end
    ranges = spark.createDataFrame(bounds, "line_no bigint, start_num bigint, end_num bigint, location string")
    ips = spark.createDataFrame([(random.randint(0, start + 10),) for _ in range(2000)] + [(None,)], "ip_num bigint")
    got = join_ip_range(ips, ranges).select("ip_num", "start_num").collect()
    want = {}
    for (n,) in ips.collect():
        hit = [s for _, s, e, _ in bounds if n is not None and s <= n <= e]
        want[n] = hit[0] if hit else None
    assert len(got) == 2001
    assert all(want[r["ip_num"]] == r["start_num"] for r in got)


def test_range_join_plans_a_hash_join(spark):
    ranges = spark.createDataFrame([(1, 0, 10, "a")], "line_no bigint, start_num bigint, end_num bigint, location string")
    ips = spark.createDataFrame([(5,)], "ip_num bigint")
    plan = join_ip_range(ips, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


# Board-file lines made up for the test.
BOARD_LINES = [
    '{"id":"41","name":"a","rank":"3"}',
    '{"id":41,"name":"numeric","rank":2}',
    '{"id":"041","name":"leading zero","rank":"1"}',
    '{"id":" 41","name":"space","rank":"1"}',
    '{"id":null,"name":"null id"}',
    '{"name":"no id"}',
    '{"id":"30","name":"cut',
    '[1,2]',
    '{"id":"41","name":"\\u6d41 newer","rank":"9"}',
]


def test_boards(spark):
    lines = _lines(spark, BOARD_LINES)
    got = {r["id"]: (r["name"], r["rank"], r["line_no"]) for r in load_boards(lines).collect()}
    assert got == {
        "41": ("流 newer", "9", 9),
        "041": ("leading zero", "1", 3),
        " 41": ("space", "1", 4),
    }
    rejects = {r["line_no"]: r["reason"] for r in board_rejects(lines).collect()}
    assert rejects == {5: "null_id", 6: "null_id", 7: "invalid_json", 8: "invalid_json"}
    # A numeric id is read as its digits: line 2 has id "41" and lost to line 9.
    numeric = lines.where(F.col("line_no") == 2)
    assert load_boards(numeric).first()["id"] == "41"
