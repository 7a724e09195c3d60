"""The log topic: Kafka records, or a captured copy of them in a table.

Both forms are normalised to the captured-table schema::

    topic string, kafka_partition int, msg_offset bigint,
    msg_key binary, msg_value binary, msg_ts timestamp

and then decoded by :func:`decode_messages` into one access-log line per
message. A Kafka source needs the ``spark-sql-kafka`` package on the
classpath; the captured table replays the same records from files, which is
how backfills and tests run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_ts", TimestampType()),
    ]
)

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
LINE_COLUMNS = ["topic", "kafka_partition", "msg_offset", "msg_ts", "key", "line"]

DEFAULT_TOPICS = "weblog,weblog_m"


def kafka_options(bootstrap_servers: str, topics: str = DEFAULT_TOPICS, group_id_prefix: str = "logweave") -> dict:
    """Options of the Kafka source: both topics, from the earliest offset."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "groupIdPrefix": group_id_prefix,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the captured-table schema."""
    return records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records, from Kafka or captured files."""
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return from_kafka_records(reader.load())
    if path is None:
        raise ValueError("give either a captured-table path or Kafka options")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of captured topic records."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def decode_value(value: str = "msg_value"):
    """Message bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Records with a value, decoded: ``topic .. msg_ts, key, line``.

    Does not deduplicate; streams get new messages only (``streaming.arrivals``),
    bounded reads use :func:`deduplicate_batch`.
    """
    return records.where(F.col("msg_value").isNotNull()).select(
        "topic",
        "kafka_partition",
        "msg_offset",
        "msg_ts",
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key"),
        decode_value().alias("line"),
    )


def deduplicate_batch(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical."""
    return records.dropDuplicates(MESSAGE_KEY)


def topic_lines_batch(spark: SparkSession, path: str, since=None) -> DataFrame:
    """Bounded, deduplicated, decoded topic lines (for backfills and checks).

    ``since`` keeps messages that arrived at or after it; copies of a message
    share their arrival time, so filtering before deduplication is exact.
    """
    records = read_topic_batch(spark, path)
    if since is not None:
        records = records.where(F.col("msg_ts") >= F.lit(since))
    return decode_messages(deduplicate_batch(records))
