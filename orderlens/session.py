"""SparkSession construction and shared working folders.

The defaults favour large jobs: adaptive execution re-plans joins and partition
counts at run time and splits skewed shuffle partitions, streaming state is kept
in RocksDB, and the web UI stays off. Working folders for checkpoints and streaming state always live under
the session's ``spark.checkpoint.dir`` so that they are on shared storage on a
cluster; only a local session without that setting gets a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (for example running totals per customer) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    max_partition_mb: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` should be sized so a shuffle partition holds roughly
    100-200 MB at the target scale (about total shuffled bytes / 150 MB);
    adaptive execution coalesces it downwards. ``max_partition_mb`` caps the
    bytes of input per scan task (Spark's default is 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_mb is not None:
        settings["spark.sql.files.maxPartitionBytes"] = f"{max_partition_mb}m"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder,
    which is then registered as the session's checkpoint directory. On a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for checkpoints and streaming state"
        )
    folder = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    The data is written under the session's checkpoint folder (shared storage on
    a cluster), so later stages that reuse it neither recompute its plan nor
    depend on the executors that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
