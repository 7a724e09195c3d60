"""Threads that the same visitors read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

#: Threads of one reader that are paired in one step; a heavier reader's are cut into blocks.
BLOCK = 500


def thread_readers(parsed: DataFrame) -> DataFrame:
    """`client_ip, thread_id`, once for each thread that a client opened."""
    thread = F.nullif(F.regexp_extract("uri_stem", r"^/thread-(\d+)-\d+-\d+\.html$", 1), F.lit("")).try_cast("bigint")
    return parsed.select("client_ip", thread.alias("thread_id")).where("client_ip is not null and thread_id is not null").distinct()


def common_readers(reads: DataFrame, block: int = BLOCK) -> DataFrame:
    """`a, b, common` for every two threads (`a < b`) with readers in common.

    A reader's threads are dealt into blocks, and every two blocks are paired on their own, so a
    client that opens every thread is spread over many tasks. Pairs are counted before they
    are shuffled.
    """
    sizes = reads.groupBy("client_ip").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = reads.join(sizes, "client_ip").withColumn("own", F.pmod(F.xxhash64("thread_id"), F.col("blocks")).cast("int"))
    units = (
        dealt.select("client_ip", "thread_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("client_ip", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("thread_id"))).alias("left"), F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("thread_id"))).alias("right"))
    )
    pairs = units.select(F.explode("left").alias("x"), "right", "low", "high").select("x", F.explode("right").alias("y"), "low", "high")
    # within one block each pair comes both ways round
    pairs = pairs.where((F.col("low") != F.col("high")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("common"))


def related_threads(parsed: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The `k` threads that share most readers with each thread: `thread_id, related_id, common, place`.

    Ties go to the thread with fewer readers in all, then to the smaller number.
    """
    reads = materialize(thread_readers(parsed), "thread_readers")
    pairs = materialize(common_readers(reads, block), "common_readers")
    both = pairs.select(F.col("a").alias("thread_id"), F.col("b").alias("related_id"), "common").unionByName(pairs.select(F.col("b").alias("thread_id"), F.col("a").alias("related_id"), "common"))
    readers = reads.groupBy(F.col("thread_id").alias("related_id")).agg(F.count("*").alias("readers"))
    place = F.row_number().over(Window.partitionBy("thread_id").orderBy(F.desc("common"), "readers", "related_id"))
    return both.join(readers, "related_id").withColumn("place", place).where(F.col("place") <= k).select("thread_id", "related_id", "common", "place")
