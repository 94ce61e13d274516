"""Timed flushes: buffer values and emit them as one list per time interval.

Intervals are tumbling windows of event time aligned to the epoch.  Values wait
in the query's state until the watermark passes the end of their window; a timer
then emits the window's list.  A value that comes later still is emitted by
itself and joins its list when the lists are read, so none is lost.  When the
stream ends, the lists still waiting are read from the state and stored too.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.streaming.recovery import UnitSink
from rillet.streaming.runner import run_until_caught_up
from rillet.streaming.stateful import BUCKET, HELD, pack, unpack

#: Windows of one key wait in so many entries of the state, so that a busy key is spread over tasks.
SPREAD = 16
LASTING = "_lasting"


def window_lists(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
    order_col: str,
    interval: str,
) -> DataFrame:
    """Per key and window: the non-null values of the window in ``order_col`` order."""
    items = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.window(time_col, interval).alias("_w"))
        .agg(items.alias("_items"))
        .select(
            *keys,
            F.col("_w.start").alias("window_start"),
            F.transform("_items", lambda x: x["v"]).alias("numbers"),
        )
    )


def _lists(held: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """One row per window: its key, its start and each other column as a list."""
    if not len(held):
        return held
    held = held.sort_values("window", kind="stable").reset_index(drop=True)
    starts = np.flatnonzero(held["window"].diff().ne(0))
    lists = {c: np.split(held[c].to_numpy(), starts[1:]) for c in held.columns if c not in ("window", *keys)}
    return held.loc[starts, [*keys, "window"]].assign(**lists)


def buffered_windows(stream: DataFrame, keys: list[str], time_col: str, value_col: str, order_by: list[str], interval: str, lateness: str) -> DataFrame:
    """(keys, window, order columns and value as lists): each window once it has closed, and later values by themselves.

    ``window`` is its start in microseconds.  Run it in ``append`` mode.
    """
    window = F.window(time_col, interval)
    number = lambda c: F.unix_micros(c) if isinstance(stream.schema[c].dataType, T.TimestampType) else F.col(c).cast("long")
    order = [f"order{k}" for k in range(len(order_by))]
    rows = stream.withWatermark(time_col, lateness).where(F.col(value_col).isNotNull()).select(
        time_col,
        *keys,
        F.unix_micros(window["start"]).alias("window"),
        F.unix_micros(window["end"]).alias("until"),
        *(number(c).alias(o) for c, o in zip(order_by, order)),
        F.col(value_col).alias("value"),
    )
    held_schema = to_arrow_schema(rows.drop(time_col).schema)
    as_list = lambda f: f if f.name in (*keys, "window") else T.StructField(f.name, T.ArrayType(f.dataType))
    out = T.StructType([as_list(f) for f in rows.schema.fields if f.name not in ("until", time_col)])
    # Spark drops rows whose time has passed before the state function sees them.  This time never passes.
    rows = rows.withColumn(LASTING, F.window(time_col, "400000 days")).drop(time_col)
    spread = F.pmod(F.expr("window div (until - window)"), F.lit(SPREAD)).alias(BUCKET)

    def run(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [unpack(state.get[0])] if state.exists else []
        if not state.hasTimedOut:
            held += (chunk.drop(columns=[BUCKET, LASTING]) for chunk in chunks)
        held = pd.concat(held)
        passed = state.getCurrentWatermarkMs()
        closed = held["until"] <= passed * 1000
        waiting = held[~closed]
        if len(waiting):
            state.update((pack(waiting, held_schema),))
            state.setTimeoutTimestamp(int(waiting["until"].min() // 1000))
        else:
            state.remove()
        if closed.any():
            yield _lists(held[closed].drop(columns="until"), keys)

    return rows.select("*", spread).groupBy(*keys, BUCKET).applyInPandasWithState(run, out, HELD, "append", GroupStateTimeout.EventTimeTimeout)


def waiting_windows(stream: DataFrame, checkpoint: str, keys: list[str]) -> DataFrame:
    """The lists that wait in the state of a query on ``stream``, which must have stopped."""
    held = stream.sparkSession.read.format("statestore").load(checkpoint).select("value.groupState.held")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packed in frame["held"]:
                yield _lists(unpack(packed).drop(columns="until"), keys)

    return held.mapInPandas(run, stream.schema)


def timed_flush(
    stream: DataFrame,
    run_dir: str,
    *,
    keys: list[str],
    time_col: str,
    value_col: str,
    order_by: list[str],
    interval: str = "5 seconds",
    lateness: str = "1 minute",
) -> DataFrame:
    """Run the windowed flush over ``stream`` to its end; returns one list per key and window.

    ``lateness`` is how long a window stays open after the newest value has
    passed its end.  A run on the same ``run_dir`` goes on with new values.
    """
    lists = UnitSink(f"{run_dir}/lists")
    buffered = buffered_windows(stream, keys, time_col, value_col, order_by, interval, lateness)
    checkpoint = f"{run_dir}/checkpoint"
    run_until_caught_up(lambda: buffered.writeStream.outputMode("append").foreachBatch(lists), checkpoint)
    # Stored for this run alone, since these windows may go on in the next.
    last = f"{run_dir}/waiting/{uuid4().hex}"
    waiting_windows(buffered, checkpoint, keys).write.parquet(last)
    closed = lists.units(stream.sparkSession, buffered.schema).select(buffered.columns)
    columns = [c for c in buffered.columns if c not in (*keys, "window")]
    items = F.sort_array(F.flatten(F.collect_list(F.arrays_zip(*columns)))).alias("items")
    whole = closed.union(stream.sparkSession.read.schema(buffered.schema).parquet(last)).groupBy(*keys, "window").agg(items)
    return whole.select(*keys, F.timestamp_micros("window").alias("window_start"), F.col("items.value").alias("numbers"))


def flush_lists(keys: list[str], value_col: str, order_col: str, sink, flush_col: str = "flush_id"):
    """A ``foreachBatch`` function emitting, per key, the micro-batch's values as one list.

    With a processing-time trigger every micro-batch is one interval of wall
    clock, so each list holds what arrived during that interval; an interval
    with no rows gives nothing.  Lists are in ``order_col`` order.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        items = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
        lists = (
            batch.where(F.col(value_col).isNotNull())
            .groupBy(*keys)
            .agg(items.alias("_items"))
            .select(
                *keys,
                F.lit(epoch).cast("long").alias(flush_col),
                F.transform("_items", lambda x: x["v"]).alias("numbers"),
            )
        )
        sink(lists, epoch)

    return run


def processing_time_flush(
    stream: DataFrame, interval: str, keys: list[str], value_col: str, order_col: str, sink
):
    """A stream writer flushing buffered values every ``interval`` of processing time.

    Start it with a checkpoint location; each trigger is one flush.
    """
    return stream.writeStream.trigger(processingTime=interval).foreachBatch(
        flush_lists(keys, value_col, order_col, sink)
    )
