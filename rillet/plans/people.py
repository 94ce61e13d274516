"""Jobs over ``people``: (name, age) rows arriving in order of ``seq``.

The batch of a row is its 0-based position by ``seq`` divided by three, so
each batch holds three rows and only the last may hold fewer.  Every
aggregate here is batch-scoped unless its name says *running*.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants state the same results in plain SQL over tables of the same names;
the tests compare the two.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import text
from rillet.operators import aggregates, custom, layout, rows
from rillet.operators.cumulative import running_sum
from rillet.session import new_run_dir
from rillet.sources.batches import fixed_batches, replay_batches
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import recovery
from rillet.sinks.console import console_writer
from rillet.streaming.runner import run_to_state, run_until_caught_up

BATCH_SIZE = 3


def batched_people(spark: SparkSession, tables_dir: str, *columns: str, **numbering_options) -> DataFrame:
    """People with ``batch_id`` = position by seq div 3, carrying ``columns`` (all by default)."""
    people = read_table(spark, tables_dir, "people")
    if columns:
        people = people.select("seq", *[c for c in columns if c != "seq"])
    return fixed_batches(people, ["seq"], BATCH_SIZE, **numbering_options)


PEOPLE_BATCHES_SQL = """
SELECT seq, CAST((row_number() OVER (ORDER BY seq) - 1) // 3 AS BIGINT) AS batch_id, name, age
FROM people
"""


def source_fixed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut people, ordered by seq, into numbered batches of at most three rows."""
    return batched_people(spark, tables_dir, "name", "age").select("seq", "batch_id", "name", "age")


REPLAY_FIRST, REPLAY_LAST = 10, 19

PEOPLE_REPLAY_SQL = f"""
SELECT batch_id, seq, name, age FROM ({PEOPLE_BATCHES_SQL})
WHERE batch_id BETWEEN {REPLAY_FIRST} AND {REPLAY_LAST}
"""


def source_replay_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read batches 10 to 19 again; the same rows on every read."""
    people = read_table(spark, tables_dir, "people")
    return replay_batches(people, ["seq"], BATCH_SIZE, REPLAY_FIRST, REPLAY_LAST).select(
        "batch_id", "seq", "name", "age"
    )


def partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per batch and processing partition, with no final merge: a skew profile."""
    return aggregates.partition_count(batched_people(spark, tables_dir, "seq"))


BATCH_COUNT_SQL = f"SELECT batch_id, COUNT(*) AS count FROM ({PEOPLE_BATCHES_SQL}) GROUP BY batch_id"


def batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each batch, nulls included."""
    return aggregates.batch_count(batched_people(spark, tables_dir, "seq"))


BATCH_SUM_SQL = f"""
SELECT batch_id, CAST(COALESCE(SUM(CAST(age AS BIGINT)), 0) AS BIGINT) AS age_sum
FROM ({PEOPLE_BATCHES_SQL}) GROUP BY batch_id
"""


def batch_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit sum of ages in each batch, starting from zero."""
    return aggregates.batch_sum(batched_people(spark, tables_dir, "age"), "age", "age_sum")


BATCH_CHAINED_SQL = f"""
SELECT batch_id, COUNT(*) AS count1, COUNT(*) AS count2,
       CAST(COALESCE(SUM(CAST(age AS BIGINT)), 0) AS BIGINT) AS sum
FROM ({PEOPLE_BATCHES_SQL}) GROUP BY batch_id
"""


def batch_chained_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two row counts and an age sum of each batch, in one output row and one pass."""
    return aggregates.batch_aggregates(
        batched_people(spark, tables_dir, "age"),
        {
            "count1": F.count(F.lit(1)),
            "count2": F.count(F.lit(1)),
            "sum": aggregates.sum_long("age"),
        },
    )


BATCH_GROUP_COUNT_SQL = f"""
SELECT batch_id, name, COUNT(*) AS count FROM ({PEOPLE_BATCHES_SQL}) GROUP BY batch_id, name
"""


def batch_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per name within each batch; counts reset at every batch."""
    return aggregates.batch_group_count(batched_people(spark, tables_dir, "name"), ["name"])


RUNNING_TOTAL_SQL = "SELECT CAST(COALESCE(SUM(CAST(age AS BIGINT)), 0) AS BIGINT) AS sum FROM people"


def running_total(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One global sum of ages kept in checkpointed streaming state.

    People are read as a file stream; the total lives in the state store and
    survives restarts from ``run_dir``.  Returns the final total.
    """
    run_dir = run_dir or new_run_dir(spark, "running_total")
    stream = stream_table(spark, tables_dir, "people")
    total = stream.agg(F.sum(F.col("age").cast("long")).alias("sum"))
    state = run_to_state(spark, total, [], run_dir)
    return state.agg(F.coalesce(F.max("sum"), F.lit(0).cast("long")).alias("sum"))


RUNNING_CHANGES_SQL = f"""
SELECT batch_id, CAST(SUM(age_sum) OVER (ORDER BY batch_id) AS BIGINT) AS running_sum
FROM ({BATCH_SUM_SQL})
"""


def running_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each batch, the updated global age total.

    The per-batch sums are combined with a distributed running sum (blocks of
    batches, then block offsets), never a single-partition window.
    """
    sums = batch_sum(spark, tables_dir)
    return running_sum(sums, "age_sum", "batch_id", "running_sum").select("batch_id", "running_sum")


def running_changes_stream(stream: DataFrame) -> DataFrame:
    """The streaming form: the global age total re-emitted after each micro-batch.

    Run it in ``update`` mode; every trigger emits one row with the new total.
    """
    return stream.agg(F.coalesce(F.sum(F.col("age").cast("long")), F.lit(0).cast("long")).alias("running_sum"))


def _add_age(total: int, row: dict) -> int:
    age = row["age"]
    return total if age is None or pd.isna(age) else total + int(age)


def udaf_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user fold over each batch in seq order: starts at 0 and adds each age."""
    return custom.fold_groups(
        batched_people(spark, tables_dir, "age").select("batch_id", "seq", "age"),
        ["batch_id"],
        "seq",
        init=lambda: 0,
        step=_add_age,
        out="age_sum",
        out_type=T.LongType(),
    )


def udaf_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user associative sum of ages per batch: partials per partition, then merged."""
    return custom.combine_groups(
        batched_people(spark, tables_dir, "age").select("batch_id", "age"),
        "batch_id",
        lift=lambda frame: frame["age"].fillna(0).astype("int64"),
        combine=lambda a, b: int(a) + int(b),
        zero=0,
        out="age_sum",
        out_type=T.LongType(),
    )


PEEK_SQL = "SELECT seq, name, age FROM people"

PEEK_METRICS_SQL = f"""
SELECT batch_id, COUNT(*) AS rows, COUNT(*) - COUNT(name) AS null_names,
       CAST(COALESCE(SUM(CAST(age AS BIGINT)), 0) AS BIGINT) AS age_sum
FROM ({PEOPLE_BATCHES_SQL}) GROUP BY batch_id
"""


def batch_metrics(batched: DataFrame) -> DataFrame:
    """Per batch: row count, rows with a null name, sum of non-null ages."""
    return aggregates.batch_aggregates(
        batched,
        {
            "rows": F.count(F.lit(1)),
            "null_names": F.count_if(F.col("name").isNull()),
            "age_sum": aggregates.sum_long("age"),
        },
    )


def peek_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics the peek job publishes: per batch, rows, null names and the age sum."""
    return batch_metrics(batched_people(spark, tables_dir, "name", "age"))


def peek_observe(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows pass through unchanged while per-batch metrics are published.

    The metrics are written beside the run as a table (one row per batch);
    overall totals are also attached to the rows' own plan as observed
    metrics, which Spark reports when the rows are consumed.
    """
    run_dir = run_dir or new_run_dir(spark, "peek_observe")
    people = read_table(spark, tables_dir, "people")
    batched = fixed_batches(people.select("seq", "name", "age"), ["seq"], BATCH_SIZE)
    batch_metrics(batched).write.mode("overwrite").parquet(f"{run_dir}/batch_metrics")
    observed, _ = rows.observe(
        people,
        {
            "rows": F.count(F.lit(1)),
            "null_names": F.count_if(F.col("name").isNull()),
            "age_sum": aggregates.sum_long("age"),
        },
    )
    return observed.select("seq", "name", "age")


def layout_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rows by name so equal names share a partition, then upper-case them there."""
    people = read_table(spark, tables_dir, "people").select("seq", "name")
    routed = layout.by_key(people, ["name"])
    return layout.with_partition_id(routed.withColumn("name_upper", text.upper_full("name"))).select(
        "seq", "name_upper", "partition_id"
    )


def layout_by_batch(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep each batch in one partition and write one folder per batch.

    Returns the rows as written, with the partition that held each row.
    """
    run_dir = run_dir or new_run_dir(spark, "layout_by_batch")
    batched = layout.by_batch(batched_people(spark, tables_dir, "name", "age"))
    placed = layout.with_partition_id(batched).select("seq", "batch_id", "name", "age", "partition_id")
    layout.write_by_batch(placed, f"{run_dir}/by_batch")
    return placed


SINK_RETRY_SAFE_SQL = f"SELECT batch_id, seq, name, age FROM ({PEOPLE_BATCHES_SQL})"

RETRY_DRILL_BATCH = 1


def sink_retry_safe(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store batches through a writer that fails midway once; no row is stored twice.

    The writer stores one batch of a micro-batch and fails; the micro-batch is
    delivered again and replaces everything the failed attempt stored.
    """
    run_dir = run_dir or new_run_dir(spark, "sink_retry_safe")
    target = recovery.UnitSink(f"{run_dir}/stored")
    recovery.deliver(
        stream_table(spark, tables_dir, "people").select("seq", "name", "age"),
        lambda rows, number: recovery.number_new_rows(rows, number, run_dir, ["seq"], BATCH_SIZE).select("batch_id", "seq", "name", "age"),
        recovery.FailAfterPartialWrite(target, RETRY_DRILL_BATCH),
        run_dir,
    )
    return target.read(spark)


def sink_console(spark: SparkSession, tables_dir: str, rows_to_print: int = 20, run_dir: str | None = None) -> DataFrame:
    """Write all rows as text for inspection and print a few of each micro-batch.

    People are read as a stream; their lines are in the folder ``lines`` of the
    run.  The same rows are returned in batches for further use.
    """
    run_dir = run_dir or new_run_dir(spark, "sink_console")
    stream = stream_table(spark, tables_dir, "people")
    run_until_caught_up(lambda: console_writer(stream, f"{run_dir}/lines", rows_to_print), f"{run_dir}/checkpoint")
    return batched_people(spark, tables_dir, "name", "age").select("seq", "batch_id", "name", "age")
