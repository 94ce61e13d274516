"""Numbered batches over ordered rows and over partitioned logs.

Batch scope is explicit: every batch-scoped operator groups or joins on a
``batch_id`` column, so the same code serves a static table (where the batch
is computed from an order) and a stream (where it is the micro-batch id).

Count-based batches need the 0-based position of each row in a total order.
A plain ``row_number()`` over an unpartitioned window would pull every row
into one task, so :func:`number_rows` numbers a large input in two levels:

1. the rows are range-partitioned on the order keys (Spark samples the keys,
   composite ones included, and splits heavy keys) and sorted inside each
   partition; in that same job every row's partition and place within it
   are stored with it, as a Parquet table in the shared checkpoint folder;
2. each partition's row count is read from that table (one row per
   partition), an exclusive prefix sum over those counts gives each
   partition's first position, and a row's position is that start plus its
   place in the partition.

Only the partition-start table is broadcast; its size is the partition
count.  No second shuffle, no window over the rows and no single-task sort
is needed, whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import new_run_dir

BUCKET = "_rank_bucket"
START = "_rank_start"
PLACE = "_rank_place"

DEFAULT_ROWS_PER_BUCKET = 2_000_000
DEFAULT_MAX_BUCKETS = 100_000
# Bounds used only to find a key range again (replays): a comparison tree
# with at most this many leaves stays small enough for generated code.
MAX_RANGE_BUCKETS = 1024
SAMPLES_PER_BUCKET = 64
# monotonically_increasing_id() keeps the record number within its partition
# in the lower 33 bits.
PLACE_MASK = (1 << 33) - 1


def integer_div(column: str, divisor: int) -> Column:
    """Exact 64-bit integer division of a non-negative column, with no detour through doubles."""
    return F.expr(f"CAST(`{column}` AS BIGINT) div {int(divisor)}")


def bucket_count(df: DataFrame, total: int, rows_per_bucket: int, max_buckets: int) -> int:
    """How many range partitions to number ``total`` rows in.

    At least one per shuffle partition (so every core takes part), at most
    ``rows_per_bucket`` rows each, never more partitions than rows.
    """
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(math.ceil(total / rows_per_bucket), parallelism)
    return max(1, min(max_buckets, buckets, total))


def number_rows(
    df: DataFrame,
    order_by: list[str],
    rank_col: str = "rank",
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
    total: int | None = None,
) -> DataFrame:
    """Append the 0-based position of each row when sorted by ``order_by``.

    The order must be total (the key columns unique and not null); ties would
    be numbered in an arbitrary order.  ``total`` is the row count when the
    caller already knows it.

    The work happens when this is called, not at the first action: the input
    is counted, range-partitioned and written once under the shared
    checkpoint folder, and the returned frame reads that table.
    """
    total = df.count() if total is None else total
    buckets = bucket_count(df, total, rows_per_bucket, max_buckets)
    order = [F.col(c).asc() for c in order_by]
    ranged = df.repartitionByRange(buckets, *order).sortWithinPartitions(*order)
    # Partition and place are fixed in the same job as the range shuffle and
    # stored with the rows, so later reads of the table agree with them.
    placed = ranged.withColumns(
        {
            BUCKET: F.spark_partition_id(),
            PLACE: F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_MASK)),
        }
    )
    path = new_run_dir(df.sparkSession, "numbering")
    placed.write.parquet(path)
    stored = df.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = stored.groupBy(BUCKET).agg((F.max(PLACE) + 1).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias(START))
    return (
        stored.join(F.broadcast(starts), BUCKET)
        .withColumn(rank_col, (F.col(START) + F.col(PLACE)).cast("long"))
        .drop(BUCKET, START, PLACE)
    )


def fixed_batches(
    df: DataFrame,
    order_by: list[str],
    size: int,
    batch_col: str = "batch_id",
    **numbering_options,
) -> DataFrame:
    """Cut rows, sorted by ``order_by``, into numbered batches of ``size`` rows.

    Batch ``k`` holds the rows of positions ``k*size`` to ``(k+1)*size - 1``;
    only the last batch may be smaller, and ids run from 0 without gaps.
    """
    ranked = number_rows(df, order_by, "_pos", **numbering_options)
    return ranked.withColumn(batch_col, integer_div("_pos", size)).drop("_pos")


# -- finding a range of positions again ---------------------------------------


def _key_columns(df: DataFrame, order_by: list[str]) -> list[tuple[str, Column, T.DataType]]:
    """Comparable key expressions for the order columns.

    Timestamps compare as epoch microseconds so that their bounds can be
    written as plain integer literals.
    """
    keys = []
    for i, name in enumerate(order_by):
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, T.TimestampType):
            col, dtype = F.unix_micros(col), T.LongType()
        elif isinstance(dtype, T.TimestampNTZType):
            col, dtype = F.unix_micros(col.cast("timestamp")), T.LongType()
        elif isinstance(dtype, T.DateType):
            col, dtype = F.unix_date(col), T.IntegerType()
        keys.append((f"k{i}", col, dtype))
    return keys


def _less_than(keys, bound: tuple) -> Column:
    if len(keys) == 1:
        _, col, dtype = keys[0]
        return col < F.lit(bound[0]).cast(dtype)
    left = F.struct(*[col.alias(alias) for alias, col, _ in keys])
    right = F.struct(*[F.lit(v).cast(dtype).alias(alias) for (alias, _, dtype), v in zip(keys, bound)])
    return left < right


def _bucket_expr(keys, bounds: list[tuple]) -> Column:
    """Range index of a row: the number of bounds not greater than its key.

    A balanced tree of comparisons, so a row costs log2(ranges) comparisons.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(_less_than(keys, bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def key_ranges(df: DataFrame, order_by: list[str], total: int, ranges: int, seed: int = 17):
    """Sampled bounds splitting ``df`` into about ``ranges`` key ranges of similar size.

    Collects a sample of at most ``SAMPLES_PER_BUCKET * ranges`` order keys.
    Returns (range column, bounds, key expressions).
    """
    keys = _key_columns(df, order_by)
    bounds: list[tuple] = []
    if ranges > 1 and total > 0:
        fraction = min(1.0, SAMPLES_PER_BUCKET * ranges / total)
        sample = df.select(*[col.alias(alias) for alias, col, _ in keys]).sample(fraction=fraction, seed=seed)
        points = sorted(tuple(row) for row in sample.collect())
        if points:
            bounds = sorted({points[(len(points) * i) // ranges] for i in range(1, ranges)})
    return (_bucket_expr(keys, bounds) if bounds else F.lit(0)), bounds, keys


def replay_batches(
    df: DataFrame,
    order_by: list[str],
    size: int,
    first: int,
    last: int,
    batch_col: str = "batch_id",
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Read batches ``first`` to ``last`` (inclusive) of :func:`fixed_batches` again.

    Sampled key ranges locate the requested positions; only the ranges that
    hold them are read and numbered (their start comes from the sizes of the
    ranges before them).  When the order is one plain column, the key range
    is also pushed into the scan.
    """
    total = df.count()
    ranges = min(MAX_RANGE_BUCKETS, max(1, math.ceil(total / rows_per_range)))
    range_of, bounds, _ = key_ranges(df, order_by, total, ranges)
    tagged = df.withColumn(BUCKET, range_of)
    lo_pos, hi_pos = first * size, (last + 1) * size
    sizes = sorted((r[BUCKET], r["_n"]) for r in tagged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n")).collect())
    wanted, offset, start = [], 0, None
    for bucket, n in sizes:
        if offset < hi_pos and offset + n > lo_pos:
            wanted.append(bucket)
            start = offset if start is None else start
        offset += n
    if not wanted:
        return df.limit(0).withColumn(batch_col, F.lit(0).cast("long"))
    scoped = tagged.where(F.col(BUCKET).between(wanted[0], wanted[-1]))
    plain = not isinstance(df.schema[order_by[0]].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))
    if len(order_by) == 1 and plain:
        col = F.col(order_by[0])
        if wanted[0] > 0:
            scoped = scoped.where(col >= F.lit(bounds[wanted[0] - 1][0]))
        if wanted[-1] < len(bounds):
            scoped = scoped.where(col < F.lit(bounds[wanted[-1]][0]))
    in_scope = sum(n for b, n in sizes if wanted[0] <= b <= wanted[-1])
    ranked = number_rows(scoped.drop(BUCKET), order_by, "_pos", total=in_scope)
    pos = F.col("_pos") + F.lit(start)
    return (
        ranked.withColumn("_pos", pos)
        .where((F.col("_pos") >= lo_pos) & (F.col("_pos") < hi_pos))
        .withColumn(batch_col, integer_div("_pos", size))
        .drop("_pos")
    )


def log_batches(df: DataFrame, size: int, offset_col: str = "offset", batch_col: str = "batch_id") -> DataFrame:
    """Batch ``k`` of each log partition is the offset range ``[k*size, (k+1)*size)``.

    The id is computed from the offset alone, so any batch can be read again
    with exactly the same rows, and no shuffle is needed.
    """
    return df.withColumn(batch_col, integer_div(offset_col, size))
