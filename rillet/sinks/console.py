"""Printing or logging result rows for inspection.

For looking at a stream while it runs, not for delivering results.  The driver
only ever holds the few rows that it shows of each micro-batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

log = logging.getLogger(__name__)


def console_writer(stream: DataFrame, path: str, rows: int = 20, truncate: bool = False) -> DataStreamWriter:
    """Prints ``rows`` rows of every micro-batch and writes all of its rows to ``path``, as lines of JSON.

    The executors write the lines.  Spark's own console sink would send every
    row to the driver first.  A micro-batch that is delivered again after a
    failure may be printed and written again.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        print(f"Batch: {epoch}")
        batch.show(rows, truncate)
        batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")).write.mode("append").text(path)

    return stream.writeStream.foreachBatch(write)


def log_batches(rows: int = 20, logger: logging.Logger | None = None):
    """A ``foreachBatch`` function logging the first ``rows`` rows of each micro-batch."""
    target = logger or log

    def write(batch: DataFrame, epoch: int) -> None:
        for row in batch.take(rows):
            target.info("batch %d: %s", epoch, row.asDict())

    return write
