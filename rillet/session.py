"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or results put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage (HDFS, S3, ...), so it is always read from the session
and never invented here.
"""

from __future__ import annotations

import math
import os
import uuid
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "rillet", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    UTC session time, adaptive execution with skew handling, Arrow transfer
    for pandas UDFs, the UI off, streaming state kept in RocksDB (off heap,
    spilling to local disk and checkpointed incrementally, so running counts
    over many keys do not live on the JVM heap), and cleanup of checkpoint
    files once nothing refers to them.  Further settings are
    passed with their full names: ``**{"spark.sql.shuffle.partitions": "64"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        # Each batch checkpoints only its state changes, not a full snapshot.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Checkpoint files of frames that are no longer referenced are removed.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must not fall back to a machine-local
    folder, which other executors could not read after a failure.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/rillet-runs/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote storage."""
    parsed = urlparse(path)
    if parsed.scheme == "file":
        return parsed.path
    if parsed.scheme == "":
        return path
    return None


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty frame of ``schema`` if nothing was written there.

    Only Spark itself can say whether a path exists on the session's file
    system, so the table is read, and every error but a missing path rises.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def sized_shuffle_partitions(
    input_bytes: int, target_partition_bytes: int = 256 * 2**20, minimum: int = 200
) -> int:
    """A shuffle partition count for ``input_bytes`` of input.

    Partitions of about ``target_partition_bytes`` fit comfortably in an
    executor task's memory; adaptive execution then merges partitions that
    turn out small.  For 100 TB this gives about 400,000 partitions.
    """
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))
