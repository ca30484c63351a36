"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library expects.  Shuffle partitions are a
# starting point: adaptive execution coalesces small partitions and splits
# skewed ones (one property can hold a large share of all charges).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster (hundreds of executors, tens of TB of
# input).  Shuffles start wide and adaptive execution coalesces them towards
# the advisory size; scans split files into partitions of about the same
# size; a join side is broadcast only below the threshold, as measured by the
# planner or, at run time, by adaptive execution.  Stream state (repeat
# detection, open days, latest ticket images) lives in RocksDB, off the JVM
# heap and spilling to local disk, so a large first batch over a whole feed
# does not have to fit in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 * 1024 ** 2, minimum: int = 200) -> int:
    """Initial shuffle partitions so that each holds about ``target_bytes`` of the
    largest expected shuffle (for example the deduplicated charge table);
    adaptive execution then merges partitions that turn out small."""
    return max(minimum, -(-shuffle_bytes // target_bytes))


def cluster_settings(shuffle_bytes: int) -> dict[str, str]:
    """CLUSTER_SETTINGS with the shuffle width sized for ``shuffle_bytes``."""
    return {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions_for(shuffle_bytes))}


def settings_for(master: str, shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings of a local session (8 shuffle partitions unless given) or of one on a cluster."""
    conf = dict(SESSION_DEFAULTS)
    conf.update({"spark.sql.shuffle.partitions": "8"} if is_local(master) else CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master.startswith("local") and not master.startswith("local-cluster")


def build_session(master: str = "local[8]", shuffle_partitions: int | None = None,
                  app_name: str = "rentscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**settings_for(master, shuffle_partitions), **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir``).  Only when the session
    names none, as in a local test session, a fresh folder is made and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not is_local(spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="rentscope-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that writes tables, under the shared folder."""
    return _join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
