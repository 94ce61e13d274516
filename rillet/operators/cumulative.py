"""Running (cumulative) sums that stay distributed.

``sum(x) over (partition by key order by t)`` puts every row of a key into one
task; with a hot key, or with no key at all, that is one task for most of the
data.  :func:`running_sum` splits the order column into blocks instead:

1. a window partitioned by (key, block) sums inside each block;
2. block totals are aggregated (one row per key and block) and an exclusive
   prefix over them gives each block's starting offset;
3. the offsets are joined back and added.

No task sees more than one block of one key plus that key's block totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
DEFAULT_BLOCK = 4096
MAX_GLOBAL_BLOCKS = 200_000


def running_sum(
    df: DataFrame,
    value_col: str,
    order_col: str,
    out: str,
    keys: list[str] | None = None,
    *,
    block: int | None = None,
) -> DataFrame:
    """Append ``out`` = sum of ``value_col`` over rows with ``order_col`` up to this row's.

    The order column must be an integer and unique within each key.  Nulls in
    ``value_col`` are skipped (a running sum of only nulls is 0).
    """
    keys = list(keys or [])
    if block is None:
        block = DEFAULT_BLOCK
        if not keys:
            bounds = df.agg(F.min(order_col), F.max(order_col)).first()
            if bounds[0] is not None:
                span = int(bounds[1]) - int(bounds[0]) + 1
                block = max(DEFAULT_BLOCK, -(-span // MAX_GLOBAL_BLOCKS))
    value = F.coalesce(F.col(value_col).cast("long"), F.lit(0).cast("long"))
    # Never null, so the join below infers no extra filter and both of its
    # sides share the exchange under the block window.
    tagged = df.withColumn(BLOCK, F.coalesce(F.expr(f"`{order_col}` div {int(block)}"), F.lit(-1).cast("long")))
    inside = Window.partitionBy(*keys, BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    within = tagged.withColumn("_in", F.sum(value).over(inside))
    # A block's total is the running value at its last row.
    totals = within.groupBy(*keys, BLOCK).agg(F.max_by("_in", F.col(order_col)).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col(BLOCK).alias("_o_blk"),
        F.coalesce(F.sum("_tot").over(before), F.lit(0).cast("long")).alias("_off"),
    )
    conditions = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col(BLOCK) == F.col("_o_blk")]
    joined = within.join(offsets, reduce(lambda a, b: a & b, conditions), "inner")
    return joined.withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop(
        BLOCK, "_in", "_off", "_o_blk", *[f"_o_{k}" for k in keys]
    )
