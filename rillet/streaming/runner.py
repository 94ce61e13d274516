"""Running streaming queries to completion and reading their results back.

Stateful stream results are kept as a *changelog*: every micro-batch writes
the rows it changed into its own partition (``_epoch``), replacing that
partition if Spark delivers the batch again after a failure.  The current
state is the latest row per key across epochs.  Unlike a ``complete``-mode
sink, no batch rewrites the whole state, so the cost of a batch follows the
size of the batch, not of the state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.session import read_stored

EPOCH = "_epoch"

log = logging.getLogger(__name__)


def replace_partition(batch: DataFrame, path: str, partition_col: str, value: int, *parts: str) -> None:
    """Store ``batch`` as one partition of the table at ``path``, replacing all that was there.

    An attempt without rows leaves the partition empty, whatever an earlier
    attempt stored.  Within it, rows lie in folders by the columns ``parts``.
    """
    batch.write.mode("overwrite").partitionBy(*parts).parquet(f"{path}/{partition_col}={value}")


def changelog_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch under its epoch.

    A replayed epoch replaces what an earlier attempt of it wrote, so the
    changelog holds every batch exactly once.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        out = transform(batch, epoch) if transform else batch
        replace_partition(out, path, EPOCH, epoch)

    return write


def run_until_caught_up(
    start: Callable[[], DataStreamWriter],
    checkpoint: str,
    *,
    restarts: int = 0,
) -> StreamingQuery:
    """Process everything available, then stop; restart after failures.

    ``start`` builds the writer (it is called again for every restart, so
    each attempt gets a fresh plan).  A failed micro-batch is replayed by
    Spark from the offsets recorded in ``checkpoint``.  Returns the finished
    query; its ``restarts`` attribute counts the restarts that were needed.
    """
    attempt = 0
    while True:
        query = start().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
            query.restarts = attempt
            return query
        except StreamingQueryException as err:
            if attempt >= restarts:
                raise
            attempt += 1
            log.warning("stream failed (%s); restarting from %s", str(err).splitlines()[0], checkpoint)


def run_until_idle(start: Callable[[], DataStreamWriter], checkpoint: str) -> None:
    """Process micro-batches until the source has nothing new, then stop.

    For sources that decide themselves how much a micro-batch takes: under
    ``availableNow`` Spark would ask them only once.
    """
    query = start().option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key of a changelog (largest epoch wins).

    A null key is its own group.  With no keys the result is the newest row.
    """
    newest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
    grouped = changes.groupBy(*keys) if keys else changes.groupBy()
    return (
        grouped.agg(newest)
        .where(F.col("_v").isNotNull())
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    )


def run_to_state(
    spark: SparkSession,
    aggregated: DataFrame,
    keys: list[str],
    run_dir: str,
    *,
    restarts: int = 0,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run a streaming aggregate to the end of its input; returns its final state.

    The aggregate runs in ``update`` mode with its state checkpointed under
    ``run_dir``; every micro-batch appends the rows it changed to a changelog,
    and the final state is the newest row per key.  Running it again on the
    same ``run_dir`` resumes from the checkpoint.  ``publish`` gets the whole
    state after each micro-batch.
    """
    values = [c for c in aggregated.columns if c not in keys]
    changes = f"{run_dir}/changes"
    schema = T.StructType([*aggregated.schema.fields, T.StructField(EPOCH, T.LongType())])
    log_changes = changelog_writer(changes)

    def write(batch: DataFrame, epoch: int) -> None:
        log_changes(batch, epoch)
        if publish:
            known = read_stored(batch.sparkSession, changes, schema).where(F.col(EPOCH) <= epoch)
            publish(latest_per_key(known, keys, values), epoch)

    run_until_caught_up(
        lambda: aggregated.writeStream.outputMode("update").foreachBatch(write), f"{run_dir}/checkpoint", restarts=restarts
    )
    return latest_per_key(read_stored(spark, changes, schema), keys, values)
