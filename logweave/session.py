"""Spark session settings and the shared working folder.

Jobs that write tables of their own (stream outputs, checkpoints, landed
lines) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should have. Sizes of shuffle
# partitions and file splits are left to the deployment; adaptive execution
# coalesces small shuffles and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # For stateful queries that users add; the streams of this library keep tables instead.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "logweave",
    conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write tables"
        )
    return root.rstrip("/")


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint root and read it back.

    Cuts the lineage (a lost executor recomputes nothing before this point)
    and computes ``df`` exactly once; the result carries file statistics that
    the optimizer uses for join planning.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logweave/{job}/{uuid.uuid4().hex}"
