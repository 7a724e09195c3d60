"""Visits: pages where they begin and end, returning visitors, and a log safe to hand out.

A busy crawler may send a good part of all lines, so nothing here sorts or collects all lines
of one client in one task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.plans.visitors import with_event_day

VISIT_GAP_MINUTES = 30
#: Lines of one client are put in order within stretches of so many seconds.
_STRETCH_SECONDS = 600
SEARCH_PAGE = "/search.php"
THREAD_PAGE = r"^/thread-\d+-\d+-\d+\.html\z"


def visitor_retention(lines: DataFrame) -> DataFrame:
    """``cohort, days_later, visitors, rate``: who comes back how many days after the first visit.

    A visitor's cohort is the day of its earliest line. ``rate`` is relative to the cohort's size.
    Each visitor is reduced to its set of days before anything is counted.
    """
    days = (
        with_event_day(lines)
        .select("day", C.client_ip("line").alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.collect_set("day").alias("days"))
    )
    cohort = F.array_min("days").alias("cohort")
    seen = days.select(cohort, F.explode("days").alias("day"))
    counts = seen.groupBy("cohort", F.datediff("day", "cohort").alias("days_later")).agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("rate", F.col("visitors") / size)


def entry_exit_pages(parsed: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """``page, views, entries, exits, bounces`` of the visits of all clients.

    A client's visit ends when its next line comes more than ``gap_minutes`` later. A visit of a
    single line is a bounce. Lines without a client are left out.

    Each line needs the times of its neighbours only. These are found within short stretches of
    time; the first and last lines of the stretches then find theirs among each other.
    """
    at = F.unix_seconds("event_time")
    lines = parsed.where(F.col("client_ip").isNotNull()).select(
        "client_ip", "line_id", F.col("uri_stem").alias("page"), at.alias("at"), F.floor(at / _STRETCH_SECONDS).alias("stretch")
    )
    order = ["at", "line_id"]
    within = Window.partitionBy("client_ip", "stretch").orderBy(*order)
    near = lines.withColumns({"before": F.lag("at").over(within), "after": F.lead("at").over(within)}).drop("stretch")
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    across = Window.partitionBy("client_ip").orderBy(*order)
    edges = near.where(at_edge).withColumns(
        {
            "before": F.coalesce("before", F.lag("at").over(across)),
            "after": F.coalesce("after", F.lead("at").over(across)),
        }
    )
    gap = gap_minutes * 60
    first = F.coalesce(F.col("at") - F.col("before") > gap, F.lit(True))
    last = F.coalesce(F.col("after") - F.col("at") > gap, F.lit(True))
    return (
        near.where(~at_edge)
        .unionByName(edges)
        .groupBy("page")
        .agg(
            F.count("*").alias("views"),
            F.count_if(first).alias("entries"),
            F.count_if(last).alias("exits"),
            F.count_if(first & last).alias("bounces"),
        )
    )


def search_success(parsed: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """``day, visits, searching, found, gave_up`` by the day on which visits begin.

    ``searching`` visits use the site's search; those that reach a thread page after it have
    ``found`` something, those whose last line is a search ``gave_up``. Lines without a client are
    left out.

    A stretch of time is shorter than the gap between visits, so all of a client's lines in it
    belong to one visit. Each stretch is summed up before any are put in order.
    """
    gap = gap_minutes * 60
    if gap < _STRETCH_SECONDS:
        raise ValueError(f"visits less than {_STRETCH_SECONDS} seconds apart can't be told")
    at = F.unix_seconds("event_time")
    place = F.struct(at.alias("at"), "line_id")
    search, thread = F.col("uri_stem") == SEARCH_PAGE, F.col("uri_stem").rlike(THREAD_PAGE)
    stretches = parsed.where(F.col("client_ip").isNotNull()).groupBy("client_ip", F.floor(at / _STRETCH_SECONDS).alias("stretch")).agg(
        F.min(at).alias("begins"),
        F.max(at).alias("ends"),
        F.min(F.when(search, place)).alias("first_search"),
        F.max(F.when(search, place)).alias("last_search"),
        F.max(F.when(thread, place)).alias("last_thread"),
        F.max(place).alias("last"),
    )
    order = Window.partitionBy("client_ip").orderBy("stretch")
    starts = F.coalesce(F.col("begins") - F.lag("ends").over(order) > gap, F.lit(True)).cast("int")
    visits = stretches.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order)).groupBy("client_ip", "visit").agg(
        F.min("begins").alias("begins"), F.min("first_search").alias("first_search"), *[F.max(c).alias(c) for c in ("last_search", "last_thread", "last")]
    )
    return visits.groupBy(F.date_from_unix_date(F.floor(F.col("begins") / 86400).cast("int")).alias("day")).agg(
        F.count("*").alias("visits"),
        F.count("first_search").alias("searching"),
        F.count_if(F.col("last_thread") > F.col("first_search")).alias("found"),
        F.count_if(F.col("last_search") == F.col("last")).alias("gave_up"),
    )


def pseudonymise(parsed: DataFrame, key: bytes) -> DataFrame:
    """The parsed log with ``visitor`` in place of the client's address.

    ``visitor`` is the HMAC-SHA256 of the address under the secret ``key``: the same for all lines
    of an address, and not to be found by trying all addresses without the key. Referrers lose
    their query and fragment, which may hold search words or tokens.

    Spark logs its plans, so the key isn't in the plan: it is read from a table of one row.
    """
    if not key:
        raise ValueError("a secret key is needed")
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    pads = parsed.sparkSession.createDataFrame([[bytes(b ^ pad for b in block) for pad in (0x36, 0x5C)]], "inner binary, outer binary")
    inner, outer = (pads.select(c).scalar() for c in ("inner", "outer"))
    digest = F.unhex(F.sha2(F.concat(inner, F.col("client_ip").cast("binary")), 256))
    return parsed.select(
        "line_id",
        "event_time",
        F.sha2(F.concat(outer, digest), 256).alias("visitor"),
        "method",
        "uri_stem",
        F.regexp_extract("referrer", r"^[^?#]*", 0).alias("referrer"),
        "user_agent",
        "status",
        "sc_bytes",
        "cs_bytes",
        "time_taken",
    )
