"""One folder per value of a column, for tables of very many small folders.

Without Hadoop's native library, Spark's writer starts a ``chmod`` process for
every folder and file it makes on a mounted file system, which takes far
longer than the write itself.  Here Arrow writes the files inside Spark's
tasks.  As with Spark's writer, the files are first written beside the table,
and those of the tasks that succeeded are moved into it, again by tasks.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

#: Types that Arrow stores in Parquet just as Spark does.
PLAIN = (T.NumericType, T.BooleanType, T.StringType, T.BinaryType, T.DateType, T.TimestampType, T.TimestampNTZType)


def is_plain(df: DataFrame, column: str) -> bool:
    """Whether :func:`write_folders` can store ``df`` by ``column``: whole numbers, beside columns of plain types."""
    kinds = {field.name: field.dataType for field in df.schema}
    return column.isidentifier() and isinstance(kinds.get(column), T.IntegralType) and all(isinstance(k, PLAIN) for k in kinds.values())


def _pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """The rows cut wherever ``column`` changes: its value and the other columns."""
    for batch in batches:
        runs, others, start = pc.run_end_encode(batch.column(column)), batch.drop_columns([column]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, others.slice(start, end - start)
            start = end


def _stage(staging: str, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a partition, sorted by ``column``, as one file per value into a new folder, and return that folder's name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = uuid.uuid4().hex
        os.mkdir(f"{staging}/{attempt}")
        for value, pieces in groupby(_pieces(batches, column), key=itemgetter(0)):
            _, rows = next(pieces)
            name = NULL_FOLDER if value is None else value
            with pa.OSFile(f"{staging}/{attempt}/{name}", "wb") as file, pq.ParquetWriter(file, rows.schema, store_schema=False) as writer:
                writer.write_batch(rows)
                for _, rows in pieces:
                    writer.write_batch(rows)
        yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    return run


def _publish(staging: str, folder: str, column: str, attempt: str) -> None:
    """Move each file of ``attempt`` into the folder of its value."""
    for name in os.listdir(f"{staging}/{attempt}"):
        target = f"{folder}/{column}={name}"
        with suppress(FileExistsError):
            os.mkdir(target)
        with suppress(FileNotFoundError):  # another run of this task has moved it
            os.replace(f"{staging}/{attempt}/{name}", f"{target}/part-{attempt}.parquet")


def write_folders(df: DataFrame, folder: str, column: str) -> None:
    """Write ``df`` into ``folder``, which all executors can reach and which holds no table yet."""
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    os.mkdir(staging)
    try:
        staged = df.sortWithinPartitions(column).mapInArrow(_stage(staging, column), "attempt string")
        attempts = [row.attempt for row in staged.collect()]
        if attempts:
            move = partial(_publish, staging, folder, column)
            df.sparkSession.sparkContext.parallelize(attempts, len(attempts)).foreach(move)
    finally:
        shutil.rmtree(staging, ignore_errors=True)
