"""Spark session settings and the shared folder used to cut lineage.

The defaults favour large batch jobs: adaptive query execution re-plans joins
from runtime sizes (a side is broadcast only when its measured size is under
the threshold), splits skewed join partitions and coalesces small shuffle
partitions.  Timestamps in the hospital tables carry no zone, so every report
works on ``timestamp_ntz`` values and gives the same answer in any session
time zone; the session zone is still pinned to UTC so that printed values and
file names are stable.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication keeps one state entry per appointment id;
    # RocksDB keeps that state on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "clinic_analytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the library's defaults.

    ``master`` is left to the cluster manager when it is None.  On a cluster,
    set ``spark.sql.shuffle.partitions`` so one partition holds roughly
    100-200 MB of shuffle data; adaptive execution coalesces from there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or a directory set
    with ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh private folder; on a cluster the setting is required, because a
    folder on one machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinic-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

