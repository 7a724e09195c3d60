"""Attacks against a search over all bursts, on lines made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logweave.plans.attacks import attack_periods

MIDNIGHT = 1_793_577_600  # a UTC day's start


def _brute_force(times, lines, seconds):
    """First and last time and number of lines of each attack."""
    times, attacks = sorted(times), []
    for i in range(len(times) - lines + 1):
        if times[i + lines - 1] - times[i] <= seconds:
            burst = {*range(i, i + lines)}
            if attacks and attacks[-1] & burst:
                attacks[-1] |= burst
            else:
                attacks.append(burst)
    return {(times[min(a)], times[max(a)], len(a)) for a in attacks}


def test_attacks_equal_brute_force_across_midnights(spark):
    rng, times = random.Random(5), {}
    for k in range(40):
        start = MIDNIGHT - rng.randrange(3000)
        times[f"10.0.0.{k}"] = [start + rng.randrange(4000) for _ in range(rng.randrange(5, 60))]
    times["long"] = [MIDNIGHT - 100 + 200 * k for k in range(1000)]  # one attack over three midnights
    rows = [(ip, t, rng.choice(["/a", "/b", None])) for ip, all_times in times.items() for t in all_times]
    parsed = spark.createDataFrame(rows, "client_ip string, at long, uri_stem string").withColumn("event_time", F.timestamp_seconds("at"))
    for lines, seconds in ((3, 100), (4, 600)):
        found = attack_periods(parsed, lines, seconds).select("client_ip", F.unix_seconds("started"), F.unix_seconds("ended"), "lines").collect()
        assert sorted(map(tuple, found)) == sorted((ip, *a) for ip, all_times in times.items() for a in _brute_force(all_times, lines, seconds))
