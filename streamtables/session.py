"""Session defaults and the shared work folder for sinks, archives and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "streamtables") -> SparkSession:
    """A local session with the settings the library is tuned for (tests, laptops)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor and the driver can
    reach. Only a local session without the setting gets a fresh temporary folder, which
    is then registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="streamtables-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def finer_splits(spark: SparkSession, per_core: int = 4) -> Iterator[None]:
    """Files read by the jobs run inside are split into about ``per_core`` tasks per core.

    Spark plans one task per core, but files seldom divide evenly: one or two tasks are left for
    a second round, in which the other cores idle. With a costly step per row, such as decoding
    messages, that can double the time. A setting of the session's own is kept.
    """
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(per_core * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(setting)
