"""Approximate aggregates with bounded memory, all built into Spark.

Each is a mergeable sketch: tasks build partial sketches, the shuffle moves
only the sketches, and the final merge is per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group_cols: list[str], column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group.

    ``rsd`` is the relative standard deviation; 0.01 keeps errors under 5%
    with overwhelming probability.
    """
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def quantiles(
    df: DataFrame,
    group_cols: list[str],
    column: str,
    probabilities: dict[str, float],
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna summary).

    The rank error is at most ``1/accuracy`` of the group's size, and a group
    smaller than the summary is answered exactly.
    """
    names = list(probabilities)
    qs = F.percentile_approx(column, [probabilities[n] for n in names], accuracy).alias("_q")
    return df.groupBy(*group_cols).agg(qs).select(
        *group_cols, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def top_k(df: DataFrame, column: str, k: int, out_item: str, out_count: str, tracked: int = 65_536) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts.

    A frequent-items sketch tracking ``tracked`` items: estimates are within
    about ``3.5 / tracked`` of the row count of the true counts.
    """
    top = F.expr(f"approx_top_k({column}, {int(k)}, {int(tracked)})").alias("_top")
    return df.agg(top).select(F.inline("_top")).select(
        F.col("item").alias(out_item), F.col("count").cast("long").alias(out_count)
    )
