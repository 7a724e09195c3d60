"""Column functions on hand-written lines that pin each matching rule.

All lines below are made up for the test; they only imitate access-log text.
"""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE, NAVIGATION_RULES, SEARCH_RULES, page_pattern

SITE = DEFAULT_SITE

EDGE_LINES = [
    # line, ip, referral, article, search, nav, board
    ("", None, "direct", None, None, None, None),
    ("#Fields: date time cs-method", None, "direct", None, None, None, None),
    ("1234.5.6.7 - h", "234.5.6.7", "direct", None, None, None, None),
    ("::1 Chrome/120.0.0.0 - h", "120.0.0.0", "direct", None, None, None, None),
    ("1.2.3.4 Bot(+http://b.example.net) - h", "1.2.3.4", "inDirect", None, None, None, None),
    (f"1.2.3.4 {SITE}/thread-7-1-1.html?x=1 h", "1.2.3.4", "inDirect", f"{SITE}/thread-7-1-1.html", None, None, None),
    (f"1.2.3.4 {SITE}/thread-7 /a.html h", "1.2.3.4", "inDirect", f"{SITE}/thread-7 /a.html", None, None, None),
    ("1.2.3.4 https://www.bitforum.example/thread-7-1-1.html h", "1.2.3.4", "inDirect", None, None, None, None),
    (f"1.2.3.4 {SITE}/search.php?mod=blog", "1.2.3.4", "direct", None, None, None, None),
    (f"1.2.3.4 {SITE}/search.php?mod=forum&q=a h", "1.2.3.4", "inDirect", None, None, None, None),
    (f"1.2.3.4 {SITE}/search.php?mod=forum {SITE}/search.php?mod=blog h", "1.2.3.4", "inDirect", None, "blog", None, None),
    (f"1.2.3.4 {SITE}/home.php?mod=space&do=share h", "1.2.3.4", "inDirect", None, None, "space", None),
    (f"1.2.3.4\t{SITE}/home.php\th", "1.2.3.4", "inDirect", None, None, "home", None),
    ("1.2.3.4 /x?xfid=007&fid=9 - h", "1.2.3.4", "direct", None, None, None, "007"),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(x[0],) for x in EDGE_LINES], "line string")
    got = df.select(
        "line",
        C.client_ip("line").alias("ip"),
        C.referral_type("line").alias("referral"),
        C.article_url("line").alias("article"),
        C.search_label("line").alias("search"),
        C.navigation_label("line").alias("nav"),
        C.board_id("line").alias("board"),
    ).collect()
    by_line = {r["line"]: tuple(r)[1:] for r in got}
    for line, *want in EDGE_LINES:
        assert by_line[line] == tuple(want), line


@pytest.mark.parametrize(
    "address, number",
    [
        ("119.167.246.0", 2007496192),
        ("119.167.246.255", 2007496447),
        ("255.255.255.255", 4294967295),
        ("010.0.0.1", 167772161),
        ("1.1.1.300", 16843052),
        ("0.0.0.0", 0),
        (None, None),
    ],
)
def test_fold_ipv4(spark, address, number):
    row = spark.createDataFrame([(address,)], "a string").select(C.fold_ipv4("a").alias("n")).first()
    assert row["n"] == number


def test_split_words(spark):
    cases = {"": [""], "   ": [], " a  b ": ["", "a", "", "b"], "a\tb ok,": ["a\tb", "ok,"], "x": ["x"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["w"] for r in df.select("line", C.split_words("line").alias("w")).collect()}
    assert got == cases


def test_rate_prints_as_32_bit_float(spark):
    from logweave.sinks.writer import float_text

    row = spark.createDataFrame([(30 / 94,)], "rate double").select(float_text("rate").alias("t")).first()
    assert row["t"] == "0.31914893"


def test_url_host(spark):
    df = spark.createDataFrame([("HTTPS://Search.Example.ORG/s?q=1",), ("http://h?x",), ("http:///p",)], "u string")
    assert [r[0] for r in df.select(C.url_host("u")).collect()] == ["search.example.org", "h", ""]


_PIECES = [
    f"{SITE}/{p}" for p, _ in SEARCH_RULES + NAVIGATION_RULES
] + [f"{SITE}/home.php?x", f"{SITE}/", "https://www.bitforum.example/home.php", "x", "", "1.2.3.4"]
_SEPS = [" ", "\t", "  ", "\x0b", "\n", "+"]


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.sampled_from(_PIECES), st.sampled_from(_SEPS)), min_size=0, max_size=6))
def test_rule_labels_equal_the_whitespace_patterns(spark, parts):
    """Exact-piece lookup gives the same label as the ``\\s site/p \\s`` regexes."""
    line = "".join(p + s for p, s in parts)
    df = spark.createDataFrame([(line,), (line.strip(),), ("a " + line,)], "line string")
    for rules, fn in ((SEARCH_RULES, C.search_label), (NAVIGATION_RULES, C.navigation_label)):
        expr = None
        for page, label in rules:
            cond = F.col("line").rlike(page_pattern(page, SITE))
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        rows = df.select(fn("line").alias("got"), expr.alias("want")).collect()
        assert all(r["got"] == r["want"] for r in rows), (line, rows)


def test_rule_labels_on_random_log_lines(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/weblog_lines.parquet")
    expr = None
    for page, label in NAVIGATION_RULES:
        cond = F.col("line").rlike(page_pattern(page, SITE))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    bad = lines.where(~F.equal_null(C.navigation_label("line"), expr)).count()
    assert bad == 0
