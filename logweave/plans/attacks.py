"""Attacks: times in which one address flooded the site with requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Times are compared within days, each with what lies just before and after it.
_DAY = 86400


def attack_periods(parsed: DataFrame, lines: int = 10, seconds: int = 600) -> DataFrame:
    """``client_ip, started, ended, lines, pages`` of each attack.

    Any ``lines`` lines of one address within ``seconds`` are a burst; bursts that share a line are
    one attack, however long it lasts. ``pages`` counts distinct pages. Lines without an address
    are left out.

    One address may send a good part of all lines, so lines are first counted per second and page,
    and bursts are looked for day by day. Only the last start of each day is carried to the next.
    """
    if lines < 2 or not 0 <= seconds <= _DAY:
        raise ValueError("a burst has at least two lines and lasts for a day at most")
    at = F.unix_seconds("event_time")
    counted = parsed.where(F.col("client_ip").isNotNull()).groupBy("client_ip", at.alias("at"), F.col("uri_stem").alias("page")).agg(F.count("*").alias("n"))
    days = F.array_distinct(F.array(*[F.floor((F.col("at") + shift) / _DAY) for shift in (-seconds, 0, seconds)]))
    near = counted.withColumn("day", F.explode(days))

    by_time = Window.partitionBy("client_ip", "day").orderBy("at")
    opens = F.sum("n").over(by_time.rangeBetween(0, seconds)) >= lines
    marked = near.withColumn("opened", F.when(opens, F.col("at")))
    # a line is in a burst if one opened at most `seconds` before; it starts an attack if none did so before the line
    marked = marked.withColumns({
        "burst": F.max("opened").over(by_time.rangeBetween(-seconds, 0)).isNotNull(),
        "goes_on": F.max("opened").over(by_time.rangeBetween(-seconds, -1)).isNotNull(),
    }).where(F.col("burst") & (F.col("day") == F.floor(F.col("at") / _DAY)))
    started = F.max(F.when(~F.col("goes_on"), F.col("at"))).over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    parts = marked.withColumn("started", started).groupBy("client_ip", "day", "started", "page").agg(
        F.sum("n").alias("n"), F.max("at").alias("ended")
    )
    before = F.max("last").over(Window.partitionBy("client_ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.groupBy("client_ip", "day").agg(F.max("started").alias("last")).select("client_ip", "day", before.alias("carried"))
    whole = parts.join(carried, ["client_ip", "day"]).withColumn("started", F.coalesce("started", "carried"))
    return (
        whole.groupBy("client_ip", "started", "page").agg(F.sum("n").alias("n"), F.max("ended").alias("ended"))
        .groupBy("client_ip", "started").agg(F.max("ended").alias("ended"), F.sum("n").alias("lines"), F.count("page").alias("pages"))
        .select("client_ip", F.timestamp_seconds("started").alias("started"), F.timestamp_seconds("ended").alias("ended"), "lines", "pages")
    )
