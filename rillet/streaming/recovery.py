"""Exactly-once delivery of streamed rows into tables.

Spark's checkpoint records which rows make up each micro-batch before it runs.
A failed micro-batch is delivered again with the same rows, alone, and a job
started again on the same run folder goes on with the rows it hasn't seen.  The
sinks here replace what an earlier attempt of a micro-batch stored, so together
no row is lost or stored twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import read_stored
from rillet.sources.batches import integer_div, number_rows
from rillet.streaming.runner import replace_partition, run_until_caught_up

UNIT = "_unit"


class InjectedFailure(RuntimeError):
    """A failure raised on purpose by a recovery drill."""


class FailOnce:
    """A recovery drill: fails the first micro-batch that holds batch ``batch_id``, once."""

    def __init__(self, batch_id: int, batch_col: str = "batch_id"):
        self.wanted = F.col(batch_col) == F.lit(batch_id)
        self.batch_id = batch_id
        self.fired = False

    def __call__(self, frame: DataFrame) -> None:
        if not self.fired and not frame.where(self.wanted).isEmpty():
            self.fired = True
            raise InjectedFailure(f"drill: batch {self.batch_id} failed once")


class UnitSink:
    """Writes each micro-batch to its own partition of a Parquet table, replacing it on retry.

    Rows lie in folders by the columns ``parts``, so that reads can skip folders.
    """

    def __init__(self, path: str, *parts: str):
        self.path, self.parts = path, parts
        self.schema: T.StructType | None = None

    def __call__(self, frame: DataFrame, unit: int) -> None:
        self.schema = frame.schema
        replace_partition(frame, self.path, UNIT, unit, *self.parts)

    def units(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The stored rows with the micro-batch of each; empty if nothing was written."""
        return read_stored(spark, self.path, T.StructType([*schema.fields, T.StructField(UNIT, T.LongType())]))

    def unit(self, spark: SparkSession, schema: T.StructType, unit: int) -> DataFrame:
        """The stored rows of one micro-batch, read without a look at the others."""
        return spark.read.schema(schema).parquet(f"{self.path}/{UNIT}={unit}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows, of all runs on this path."""
        return (self.units(spark, self.schema) if self.schema else spark.read.parquet(self.path)).drop(UNIT)


class FailAfterPartialWrite:
    """A sink wrapper for recovery drills: the first write of one batch stores
    the rows of that batch only, then fails, as a writer that dies midway would.
    """

    def __init__(self, inner: UnitSink, batch_id: int, batch_col: str = "batch_id"):
        self.inner = inner
        self.batch_id = batch_id
        self.batch_col = batch_col
        self.fired = False

    def __call__(self, frame: DataFrame, unit: int) -> None:
        if not self.fired:
            part = frame.where(F.col(self.batch_col) == F.lit(self.batch_id))
            if not part.isEmpty():
                self.fired = True
                self.inner(part, unit)
                raise InjectedFailure(f"drill: write of batch {self.batch_id} failed after a partial store")
        self.inner(frame, unit)


def deliver(
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    sink: Callable[[DataFrame, int], None],
    run_dir: str,
    *,
    fault: Callable[[DataFrame], None] | None = None,
    restarts: int = 1,
) -> int:
    """Store ``transform(batch, number)`` of every micro-batch; returns the restarts that failures needed."""

    def store(batch: DataFrame, number: int) -> None:
        out = transform(batch, number)
        if fault is not None:
            fault(out)
        sink(out, number)

    return run_until_caught_up(lambda: stream.writeStream.foreachBatch(store), f"{run_dir}/checkpoint", restarts=restarts).restarts


def unseen_rows(batch: DataFrame, number: int, key: str, day: str, *stores: UnitSink) -> DataFrame:
    """The rows of a micro-batch, copies once, whose ``key`` no earlier micro-batch stored.

    Copies agree in ``day``, by which the stores are laid out.  So only the
    stored keys of the days at hand are looked up, nothing is kept in memory
    between micro-batches, and a row is new however late it comes.  The first
    micro-batch has nothing before it, so it is read only once.
    """
    if number == 0:
        return batch.distinct()
    # Every use of a micro-batch reads its files again.
    days = [r[0] for r in batch.select(day).distinct().collect()]
    fresh = batch.distinct()
    for store in stores:
        earlier = store.units(batch.sparkSession, batch.select(key, day).schema)
        fresh = fresh.join(earlier.where((F.col(UNIT) < number) & F.col(day).isin(days)).select(key), key, "left_anti")
    return fresh


def number_new_rows(batch: DataFrame, number: int, run_dir: str, keys: list[str], size: int) -> DataFrame:
    """The rows of a micro-batch that no earlier one held, cut into batches of ``size`` in the order of ``keys``.

    Numbering goes on where the earlier micro-batches ended, so a batch may
    span two of them.  Batches follow the order of the whole table if files
    arrive in the order of ``keys``; otherwise they follow it within each
    micro-batch.  Keys and numbers of rows are kept beside the run; a replayed
    micro-batch looks only at those before it and gets the same numbers.  The
    look is limited to the range of the new keys, which the stored files are
    sorted by, so its cost does not grow with the history.
    """
    landed, sizes = UnitSink(f"{run_dir}/landed"), UnitSink(f"{run_dir}/landed_sizes")
    spark, names, before = batch.sparkSession, batch.select(*keys), F.col(UNIT) < number
    start = sizes.units(spark, spark.range(0).select(F.col("id").alias("n")).schema).where(before).agg(F.sum("n")).first()[0] or 0
    low, high = names.agg(F.min(keys[0]), F.max(keys[0])).first()
    if start and low is not None:
        near = landed.units(spark, names.schema).where(before & (F.col(keys[0]) >= F.lit(low)) & (F.col(keys[0]) <= F.lit(high)))
        batch = batch.join(near.select(*keys), keys, "left_anti")
    numbered = number_rows(batch, keys, "_position")
    landed(numbered.select(*keys), number)
    sizes(numbered.agg(F.count(F.lit(1)).alias("n")), number)
    return numbered.withColumn("_position", F.col("_position") + start).withColumn("batch_id", integer_div("_position", size)).drop("_position")
