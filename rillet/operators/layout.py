"""Data layout choices made before a per-partition step or a write.

These are thin calls: Spark does the routing.  ``partition_id`` columns show
where rows ended up and are only for inspection.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import local_path
from rillet.sinks.folders import is_plain, write_folders


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` near-equal partitions."""
    return df.repartition(partitions)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys (nulls included) share a partition.

    The partition count is explicit (the session's shuffle partitions by
    default), so adaptive execution keeps it instead of merging partitions.
    """
    return df.repartition(partitions or _shuffle_partitions(df), *keys)


def parts_of_text(df: DataFrame, column: str, size: int) -> int:
    """How many partitions hold about ``size`` bytes of the text in ``column`` each; at least one per core."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(math.ceil(total / size), df.sparkSession.sparkContext.defaultParallelism)


def single(df: DataFrame) -> DataFrame:
    """Gather a small final result into one partition.

    A shuffle into one partition rather than ``coalesce(1)``, so the work
    before it keeps its parallelism.  Aggregate first; never gather raw rows.
    """
    return df.repartition(1)


def by_batch(df: DataFrame, batch_col: str = "batch_id", partitions: int | None = None) -> DataFrame:
    """Keep each batch together in one partition."""
    return by_key(df, [batch_col], partitions)


def write_by_batch(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Write one folder per batch, replacing only the batches present in ``df``.

    Lay the rows out with :func:`by_batch` first, so each batch's folder is
    written by one task and holds one file.  A new table on a mounted file
    system is written by :func:`write_folders`, as it may have very many
    folders; Spark's writer does the rest.
    """

    def write(rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col).parquet(path)

    folder = local_path(path)
    if folder and not os.path.exists(folder) and is_plain(df, batch_col):
        # Spark makes the empty folder; if it is not seen here, the path is on another file system.
        write(df.sparkSession.createDataFrame([], df.schema))
        if os.path.isdir(folder):
            return write_folders(df, folder, batch_col)
    write(df)


def replicate(df: DataFrame, copies: int, replica_col: str = "replica") -> DataFrame:
    """Give each of ``copies`` consumers a full copy: the row count grows ``copies`` times."""
    return df.withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def custom(df: DataFrame, partitions: int, rule: Column) -> DataFrame:
    """Route each row to the partition chosen by ``rule`` (an int column in [0, partitions))."""
    return df.repartitionById(partitions, rule)
