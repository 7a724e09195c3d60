"""Visits, search terms and the pseudonymised log on lines made up for the tests."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from logweave.jobs import batch as B
from logweave.plans.searches import search_terms
from logweave.plans.visits import entry_exit_pages, pseudonymise


def test_visits_cross_stretches_and_midnight(spark):
    times = [
        ("a", 1, "2026-11-02 23:50:00", "/1"),
        ("a", 2, "2026-11-03 00:19:59", "/2"),  # same visit, other stretch
        ("a", 3, "2026-11-03 00:49:59", "/3"),  # exactly 30 minutes: same visit
        ("a", 4, "2026-11-03 01:20:00", "/1"),  # a visit of one line
        ("b", 5, "2026-11-03 00:00:00", None),
        ("b", 6, "2026-11-03 00:00:00", None),  # written twice: no bounce
        (None, 7, "2026-11-03 00:00:00", "/1"),
    ]
    lines = spark.createDataFrame(times, "client_ip string, line_id long, t string, uri_stem string")
    found = entry_exit_pages(lines.withColumn("event_time", F.to_timestamp("t")))
    assert {tuple(r) for r in found.collect()} == {("/1", 2, 2, 1, 1), ("/2", 1, 0, 0, 0), ("/3", 1, 0, 1, 0), (None, 2, 1, 1, 0)}


def test_search_terms_of_odd_referrers(spark):
    referrers = [
        "http://S.example/find?a=1&q=Red++Fox%0A&kw=no#q=no",
        "http://s.example/find?q=red%20fox",
        "http://s.example/?wd=%E7%8B%90",
        "http://s.example/?wd=\u72d0",
        "http://s.example/?q=100%",  # no hex digits
        "http://s.example/?q=%+1",
        "http://s.example/?q=%FF",  # not UTF-8
        "http://s.example/?q=&kw=second",  # the first one counts, and is empty
        "http://s.example/?Q=upper",
        "http://s.example/#?q=fragment",
        "/find?q=nowhere",
        None,
    ]
    rows = spark.createDataFrame([("1.1.1.1", r) for r in referrers], "client_ip string, referrer string")
    assert {tuple(r) for r in search_terms(rows).collect()} == {("s.example", "red fox", 2, 1), ("s.example", "\u72d0", 2, 1)}


def test_pseudonyms_depend_on_address_and_key_only(spark, sf0001):
    parsed = B.parsed_of(spark, sf0001)
    for key in (b"made up for this test", b"k" * 100):
        copy = pseudonymise(parsed, key)
        assert "client_ip" not in copy.columns
        pairs = copy.join(parsed.select("line_id", "client_ip"), "line_id").select("client_ip", "visitor").distinct().collect()
        assert len(pairs) > 10
        for ip, visitor in pairs:
            assert visitor == (ip and hmac.new(key, ip.encode(), hashlib.sha256).hexdigest())
        assert copy.where(F.col("referrer").rlike("[?#]")).count() == 0


def test_plans_do_not_show_the_key(spark, sf0001):
    key = b"made up for this test"
    copy = pseudonymise(B.parsed_of(spark, sf0001), key)
    copy.collect()
    plan = copy._jdf.queryExecution().toString().lower()
    assert "sha2" in plan
    for pad in (0, 0x36, 0x5C):
        shown = bytes(b ^ pad for b in key)
        assert shown.hex() not in plan and shown.decode("latin-1").lower() not in plan and str(list(shown))[1:-1] not in plan


def test_pseudonymised_copies_without_a_key_are_unrelated(spark, sf0001):
    names = [{r[0] for r in B.pseudonymised_log(spark, sf0001).select("visitor").where("visitor is not null").collect()} for _ in range(2)]
    assert names[0] and not names[0] & names[1]
