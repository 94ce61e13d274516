"""Streaming a table in micro-batches of one day each.

A stored table doesn't come in days.  :func:`stream_days` sorts it into days
once, lands it day by day in a folder that a running query reads, and waits for
the query between two days.  So a backfill takes the same path as the live
stream, whose files land as they are written.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.session import new_run_dir, read_stored

DAY = "day"
#: Rows of the largest day for each part of a query's state, once every core has one.
ROWS_PER_STATE = 50_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def utc_day(column: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def _start_of(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _by_day(table: DataFrame, time_col: str, first: dt.date, last: dt.date, schema: T.StructType) -> DataFrame:
    """The rows from ``first`` to ``last``, copies once, stored in a folder per day."""
    path = new_run_dir(table.sparkSession, "days")
    # Written as a range of times, so that the scan skips files and row groups of other days.
    near = table.where((F.col(time_col) >= _start_of(first)) & (F.col(time_col) < _start_of(last + dt.timedelta(days=1))))
    near.distinct().withColumn(DAY, utc_day(time_col)).write.partitionBy(DAY).parquet(path)
    return table.sparkSession.read.schema(schema).parquet(path)


def _land(rows: DataFrame, key: str, path: str, begun: bool) -> None:
    """Write a day's rows.  Of a day already ``begun`` only the rows that are missing, if a stop cut it short."""
    if begun:
        rows = rows.join(rows.sparkSession.read.schema(rows.schema).parquet(path).select(key), key, "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)


def state_parts(spark: SparkSession, largest: int) -> int:
    """Into how many parts a query divides its state if its largest micro-batch has so many rows.

    Each part costs time in every micro-batch, however few rows it gets.
    """
    wanted = max(spark.sparkContext.defaultParallelism, math.ceil(largest / ROWS_PER_STATE))
    return min(wanted, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def _start(spark: SparkSession, writer: DataStreamWriter, parts: int) -> StreamingQuery:
    """Start a query with its state in so many ``parts``; it keeps the settings of its start."""
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(parts))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def stream_days(
    spark: SparkSession,
    table: DataFrame,
    time_col: str,
    key: str,
    run_dir: str,
    start: Callable[[DataFrame], DataStreamWriter],
    days: int | None = None,
) -> None:
    """Run a streaming query over ``table``, one day of ``time_col`` after the other.

    ``start`` gets the stream, with its rows' ``day``, and returns the writer.
    Exact copies of a row are streamed once; ``key`` tells other rows apart.
    ``days`` stops after so many new days.  A later call with the same
    ``run_dir`` goes on from there, with the query's state.
    """
    sizes = {r[0]: r[1] for r in table.groupBy(utc_day(time_col)).count().collect()}
    folder, schema = f"{run_dir}/landed", T.StructType([*table.schema.fields, T.StructField(DAY, T.DateType())])
    last = read_stored(spark, folder, schema).agg(F.max(DAY)).first()[0]
    wanted = [d for d in sorted(sizes) if last is None or d >= last][: days and days + (last is not None)]
    if not wanted:
        return
    sorted_rows, query = _by_day(table, time_col, wanted[0], wanted[-1], schema), None
    for day in wanted:
        _land(sorted_rows.where(F.col(DAY) == F.lit(day)).drop(DAY), key, f"{folder}/{DAY}={day}", day == last)
        if query is None:
            writer = start(spark.readStream.schema(schema).parquet(folder)).option("checkpointLocation", f"{run_dir}/checkpoint")
            query = _start(spark, writer, state_parts(spark, max(sizes.values())))
        query.processAllAvailable()
    query.stop()
