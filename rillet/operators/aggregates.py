"""Batch-scoped aggregates and per-batch extremes.

Every aggregate here groups by the batch column first, so counts and sums
reset at each batch.  Built-in aggregates get a map-side partial aggregate,
so a hot key is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_count(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows per batch and processing partition, with no merge across partitions.

    A skew profile: which partition holds which rows is Spark's choice.
    """
    return (
        df.select(batch_col, F.spark_partition_id().alias("partition_id"))
        .groupBy(batch_col, "partition_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def batch_count(df: DataFrame, batch_col: str = "batch_id", out: str = "count") -> DataFrame:
    """Rows per batch, nulls included."""
    return df.groupBy(batch_col).agg(F.count(F.lit(1)).alias(out))


def sum_long(column: str) -> Column:
    """64-bit sum of non-null values; 0 when there are none."""
    return F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0).cast("long"))


def batch_sum(df: DataFrame, column: str, out: str, batch_col: str = "batch_id") -> DataFrame:
    """64-bit sum of ``column`` per batch, starting from 0."""
    return df.groupBy(batch_col).agg(sum_long(column).alias(out))


def batch_aggregates(df: DataFrame, aggregates: Mapping[str, Column], batch_col: str = "batch_id") -> DataFrame:
    """Several aggregates of each batch in one output row, in one pass."""
    return df.groupBy(batch_col).agg(*[expr.alias(name) for name, expr in aggregates.items()])


def batch_group_count(df: DataFrame, keys: list[str], batch_col: str = "batch_id", out: str = "count") -> DataFrame:
    """Rows per key within each batch; a null key is its own group."""
    return df.groupBy(batch_col, *keys).agg(F.count(F.lit(1)).alias(out))


def batch_group_sum(
    df: DataFrame, keys: list[str], column: str, out: str, batch_col: str = "batch_id"
) -> DataFrame:
    """64-bit sum of ``column`` per key within each batch."""
    return df.groupBy(batch_col, *keys).agg(F.sum(F.col(column).cast("long")).alias(out))


def extreme_row(
    df: DataFrame,
    group_keys: list[str],
    value_col: str,
    tie_col: str,
    *,
    largest: bool,
    fields: list[str] | None = None,
) -> DataFrame:
    """The whole row with the largest (or least) ``value_col`` per group.

    Among equal values the row with the smallest ``tie_col`` wins, so the
    answer never depends on partitioning.  Rows with a null value are ignored
    and a group without values gives no row.  Planned as a partial and a final
    aggregate: only one candidate per group and task crosses the shuffle.
    """
    fields = fields or [c for c in df.columns if c not in group_keys]
    row = F.struct(*fields)
    value = F.col(value_col)
    if largest:
        picked = F.max_by(row, F.struct(value, -F.col(tie_col)))
    else:
        picked = F.min_by(row, F.struct(value, F.col(tie_col)))
    return (
        df.where(value.isNotNull())
        .groupBy(*group_keys)
        .agg(picked.alias("_row"))
        .select(*group_keys, *[F.col(f"_row.{f}").alias(f) for f in fields])
    )


def top_group(df: DataFrame, batch_col: str, key: str, value_col: str) -> DataFrame:
    """Per batch, the key with the largest value; ties go to the smallest key."""
    picked = F.min_by(F.struct(key, value_col), F.struct(-F.col(value_col), F.col(key)))
    return df.groupBy(batch_col).agg(picked.alias("_top")).select(
        batch_col, F.col(f"_top.{key}").alias(key), F.col(f"_top.{value_col}").alias(value_col)
    )
