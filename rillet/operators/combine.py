"""Joins and unions: the batch-scoped join, positional merge, and size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count a side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A broadcast hint for ``df`` when it has at most ``limit`` rows.

    The count is checked first (one cheap action on what should be a small
    table); a larger side is returned unhinted and Spark picks a shuffle join.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def batch_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    batch_col: str = "batch_id",
) -> DataFrame:
    """Inner equi-join of two batched inputs, matching only within the same batch.

    Keys may have different names; null keys never match.  The batch id is
    part of the join key, so a key that is hot overall is spread over batches
    and no join state outlives a batch.
    """
    cond = left[batch_col] == right[batch_col]
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (left[lk] == right[rk])
    return left.join(right, cond, "inner").drop(right[batch_col])


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    return a if a == b else T.StringType()


def merge_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union keeping duplicates, columns aligned by position under ``first``'s names.

    The result has ``first``'s width: extra columns of ``second`` are dropped
    and missing ones are null.  Where the types of a position differ, both
    sides become text.
    """
    names = first.columns
    types_first = [f.dataType for f in first.schema.fields]
    types_second = [f.dataType for f in second.schema.fields]
    out_first, out_second = [], []
    for i, name in enumerate(names):
        t1 = types_first[i]
        if i < len(types_second):
            target = _common_type(t1, types_second[i])
            out_second.append(F.col(second.columns[i]).cast(target).alias(name))
        else:
            target = t1
            out_second.append(F.lit(None).cast(target).alias(name))
        out_first.append(F.col(name).cast(target).alias(name))
    return first.select(*out_first).unionAll(second.select(*out_second))


def merge_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union keeping duplicates, matching columns by name; missing columns are null."""
    return first.unionByName(second, allowMissingColumns=True)
