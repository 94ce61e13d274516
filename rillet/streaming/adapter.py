"""Running batch-scoped operators on streams.

A batch-scoped operator is written once, against a frame with a batch
column.  On a stream, :func:`batch_scoped` tags every micro-batch with its id
and hands it to the same function inside ``foreachBatch``, so batch scope
follows Spark's micro-batches and no state outlives a batch.

Two streams are joined per batch by :func:`batch_join_stream`: both are
tagged and unioned into one stream, and each micro-batch is split again and
joined on its own.  An ordinary stream-stream join would match rows across
batches and keep join state; this keeps none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.combine import batch_join

SIDE = "_side"


def batch_scoped(
    transform: Callable[[DataFrame], DataFrame],
    sink: Callable[[DataFrame, int], None],
    batch_col: str = "batch_id",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: tag the micro-batch, transform it, store it."""

    def run(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn(batch_col, F.lit(epoch).cast("long"))
        sink(transform(tagged), epoch)

    return run


def tag_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """One stream carrying both inputs, each row's fields packed under its side."""
    left_row, right_row = F.struct(*left.columns), F.struct(*right.columns)
    left_type = left.select(left_row.alias("r")).schema["r"].dataType
    right_type = right.select(right_row.alias("r")).schema["r"].dataType
    tagged_left = left.select(
        F.lit("left").alias(SIDE), left_row.alias("_left"), F.lit(None).cast(right_type).alias("_right")
    )
    tagged_right = right.select(
        F.lit("right").alias(SIDE), F.lit(None).cast(left_type).alias("_left"), right_row.alias("_right")
    )
    return tagged_left.unionByName(tagged_right)


def split_union(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two inputs of a micro-batch of :func:`tag_union`."""
    left = batch.where(F.col(SIDE) == F.lit("left")).select("_left.*")
    right = batch.where(F.col(SIDE) == F.lit("right")).select("_right.*")
    return left, right


def batch_join_stream(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    sink: Callable[[DataFrame, int], None],
    batch_col: str = "batch_id",
):
    """A stream writer joining ``left`` and ``right`` within each micro-batch.

    Returns the ``DataStreamWriter``; start it with a checkpoint location.
    """

    def join_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            left_rows, right_rows = split_union(batch)
            tag = F.lit(epoch).cast("long")
            left_tagged, right_tagged = left_rows.withColumn(batch_col, tag), right_rows.withColumn(batch_col, tag)
            joined = batch_join(left_tagged, right_tagged, left_keys, right_keys, batch_col)
            sink(joined, epoch)
        finally:
            batch.unpersist()

    return tag_union(left, right).writeStream.foreachBatch(join_batch)
