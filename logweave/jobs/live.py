"""The tables of the live topic, as a program that runs until it is stopped.

    python -m logweave.jobs.live --servers broker1:9092 --topics weblog,weblog_m --out /tables --work /progress

Started again with the same folders, it goes on where it ended. With `--captured` it reads files of
captured messages instead, and ends after the last one.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.jobs.streams import AVAILABLE_NOW, topic_messages
from logweave.session import build_session, new_work_dir
from logweave.sources.messages import DEFAULT_TOPICS, kafka_options, read_topic_stream
from logweave.streaming.arrivals import finish
from logweave.streaming.live import live_table_sizes, start_live_tables


def live_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four tables from the captured topic of a data folder; returns their sizes."""
    work = new_work_dir(spark, "live_topic_tables")
    finish(start_live_tables(topic_messages(spark, data_dir), f"{work}/out", f"{work}/work", AVAILABLE_NOW))
    return live_table_sizes(spark, f"{work}/out")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logweave.jobs.live", description="Keep the tables of the log topic current.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka servers, as in host1:9092,host2:9092")
    source.add_argument("--captured", help="files of captured messages to read instead")
    parser.add_argument("--topics", default=DEFAULT_TOPICS, help="topics, separated by commas")
    parser.add_argument("--every", default="10 seconds", help="time between batches")
    parser.add_argument("--most", type=int, help="most messages (of files: most files) in a batch")
    parser.add_argument("--out", required=True, help="folder of the tables")
    parser.add_argument("--work", required=True, help="folder for progress, on shared storage")
    given = parser.parse_args(arguments)
    spark = build_session(app_name="live topic tables")
    if given.servers:
        messages = read_topic_stream(spark, kafka=kafka_options(given.servers, given.topics), max_offsets_per_trigger=given.most)
    else:
        messages = read_topic_stream(spark, given.captured, max_files_per_trigger=given.most)
    finish(start_live_tables(messages, given.out, given.work, {"processingTime": given.every} if given.servers else AVAILABLE_NOW))


if __name__ == "__main__":
    main()
