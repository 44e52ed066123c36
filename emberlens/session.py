"""Spark session settings and the shared work folder.

Jobs that write tables (reports, ingest, upserts, stream state) write below
the folder the cluster names in ``spark.checkpoint.dir``: it is the shared,
fault-tolerant location every executor can reach.  The setting is read from
the running session.  Only a local session that names none gets a temporary
folder, because it runs on one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime join choice,
# partition coalescing and skew splitting), UTC wall clock, no web UI, and stream
# state on the executors' disks instead of their memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "emberlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred MB at the target scale; AQE coalesces it down for small data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per shuffle partition and per scan split at cluster scale.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes`` on ``cores`` cores.

    The shuffle gets one partition per ``target_bytes`` of input, at least two
    and at most four per core: more tasks than that only cost scheduling, and
    larger partitions spill.  Adaptive execution coalesces small partitions and splits
    skewed ones at run time, with the same target as its advisory size.
    """
    partitions = min(4 * cores, max(2 * cores, -(-input_bytes // target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Raises when a cluster's session names none, rather than guessing a local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^,]*(,[^,]*)?\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="emberlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write tables")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/emberlens/{job}/{uuid.uuid4().hex}"
