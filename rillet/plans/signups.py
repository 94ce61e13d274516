"""Jobs over ``signups``: user names arriving for registration, in order of ``seq``.

Names are used exactly as given: no trimming, no normalisation.  A null name
stays null through every derivation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import text
from rillet.functions.clock import clock_column
from rillet.operators import combine, history, layout, rows
from rillet.plans import literals
from rillet.session import new_run_dir
from rillet.sinks.tables import ParquetTableSink
from rillet.sources.batches import fixed_batches
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import recovery

# The clock used when a job is replayed for checking: 2026-04-01 00:00:00 UTC.
CHECK_CLOCK = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
CHECK_CLOCK_MS = 1775001600000


def signups_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signups")


# Duckdb upper-cases "ß" to "ẞ" where Spark (full Unicode mapping) gives "SS".
EACH_APPEND_SQL = """
SELECT seq, name, channel, arrived_at, upper(replace(name, 'ß', 'ss')) AS name_upper FROM signups
"""


def each_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ``name_upper`` to every signup, keeping all input fields."""
    return rows.each_append(signups_table(spark, tables_dir), {"name_upper": text.upper_full("name")})


FAN_OUT_SQL = """
SELECT seq, 'star' AS branch, name || '**' AS value FROM signups
UNION ALL
SELECT seq, 'well' AS branch, name || '####' AS value FROM signups
"""

BRANCHES = literals.BRANCH_SUFFIXES


def fan_out_branches(signups: DataFrame) -> DataFrame:
    """Every signup to both branches: "star" appends ``**``, "well" appends ``####``."""
    return rows.fan_out(
        signups,
        ["seq"],
        {name: F.concat(F.col("name"), F.lit(suffix)) for name, suffix in BRANCHES.items()},
    )


def fan_out(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Read signups once, feed both branches and write each branch to its own folder."""
    run_dir = run_dir or new_run_dir(spark, "fan_out")
    tagged = fan_out_branches(signups_table(spark, tables_dir).select("seq", "name"))
    rows.write_branches(tagged, f"{run_dir}/branches")
    return spark.read.schema(tagged.schema).parquet(f"{run_dir}/branches").select("seq", "branch", "value")


REPLICATE_SQL = """
SELECT seq, CAST(r.replica AS INTEGER) AS replica, name
FROM signups, (SELECT unnest(range(2)) AS replica) r
"""

REPLICAS = 2


def layout_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each of two consumers a full copy of every signup."""
    copies = layout.replicate(signups_table(spark, tables_dir).select("seq", "name"), REPLICAS)
    return copies.select("seq", "replica", "name")


CUSTOM_SQL = "SELECT seq, name, 3 AS partition_id FROM signups"

CUSTOM_PARTITIONS = 4


def layout_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rows by a user rule; the rule here always picks the highest of four partitions."""
    rule = F.lit(CUSTOM_PARTITIONS - 1)
    routed = layout.custom(signups_table(spark, tables_dir).select("seq", "name"), CUSTOM_PARTITIONS, rule)
    return layout.with_partition_id(routed).select("seq", "name", "partition_id")


STAMP_SQL = f"SELECT seq, CAST({CHECK_CLOCK_MS} AS BIGINT) AS ingest_ms FROM signups"


def stamp_ingest_time(spark: SparkSession, tables_dir: str, clock=CHECK_CLOCK) -> DataFrame:
    """Stamp each signup with the ingest clock in epoch milliseconds."""
    return signups_table(spark, tables_dir).select("seq", clock_column(clock).alias("ingest_ms"))


TEXT_LENGTH_SQL = "SELECT seq, CAST(length(name) AS INTEGER) AS name_length FROM signups"


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each name in Unicode code points."""
    return signups_table(spark, tables_dir).select(
        "seq", text.codepoint_length("name").cast("int").alias("name_length")
    )


USER_ENRICHMENT_SQL = f"""
SELECT seq, CAST(length(name) AS INTEGER) AS user_id, 'U-' || name AS user_name,
       'D-' || name AS dept_name, CAST({CHECK_CLOCK_MS} AS BIGINT) AS create_date
FROM signups
"""


def user_rows(signups: DataFrame, clock=None) -> DataFrame:
    """User rows derived from names: length as id, prefixed user and department names."""
    name = F.col("name")
    return signups.select(
        "seq",
        text.codepoint_length(name).cast("int").alias("user_id"),
        text.affix(name, prefix=literals.USER_NAME_PREFIX).alias("user_name"),
        text.affix(name, prefix=literals.DEPT_NAME_PREFIX).alias("dept_name"),
        clock_column(clock).alias("create_date"),
    )


def _new_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "signups")


def user_enrichment(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, sink=None, clock=CHECK_CLOCK
) -> DataFrame:
    """Derive user rows from arriving names and store them, batch by batch, in a table.

    ``sink`` is any unit sink (a JDBC table in production); by default a
    Parquet table under the run folder.  A retried unit replaces its rows.
    """
    run_dir = run_dir or new_run_dir(spark, "user_enrichment")
    sink = sink or ParquetTableSink(f"{run_dir}/users")
    recovery.deliver(_new_signups(spark, tables_dir), lambda rows, _: user_rows(rows, clock), sink, run_dir)
    return sink.contents(spark).select("seq", "user_id", "user_name", "dept_name", "create_date")


SINK_DATABASE_SQL = "SELECT seq, name, channel FROM signups"


def sink_database(spark: SparkSession, tables_dir: str, run_dir: str | None = None, sink=None) -> DataFrame:
    """Append the columns seq, name and channel of each batch to a table; read it back."""
    run_dir = run_dir or new_run_dir(spark, "sink_database")
    sink = sink or ParquetTableSink(f"{run_dir}/signup_table")
    recovery.deliver(_new_signups(spark, tables_dir), lambda rows, _: rows.select("seq", "name", "channel"), sink, run_dir)
    return sink.contents(spark).select("seq", "name", "channel")


NAME_UPPER_SQL = """
SELECT seq, CAST((row_number() OVER (ORDER BY seq) - 1) // 3 AS BIGINT) AS batch_id,
       upper(replace(name, 'ß', 'ss')) AS name_upper
FROM signups
"""

NAME_BATCH_SIZE = 3
# The drill fails the first batch that holds position 6.
NAME_DRILL_BATCH = 6 // NAME_BATCH_SIZE


def name_upper_restartable(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Upper-case names in batches of three; one batch fails once and is retried.

    The failed micro-batch is delivered again with the same rows and replaces
    whatever it stored.  Rerunning on the same ``run_dir`` reads the names that
    have arrived since, and numbering goes on.
    """
    run_dir = run_dir or new_run_dir(spark, "name_upper_restartable")
    sink = ParquetTableSink(f"{run_dir}/names")
    recovery.deliver(
        _new_signups(spark, tables_dir).select("seq", "name"),
        lambda rows, number: recovery.number_new_rows(rows, number, run_dir, ["seq"], NAME_BATCH_SIZE).select(
            "seq", "batch_id", text.upper_full("name").alias("name_upper")
        ),
        sink,
        run_dir,
        fault=recovery.FailOnce(NAME_DRILL_BATCH),
    )
    return sink.contents(spark).select("seq", "batch_id", "name_upper")


BATCH_JOIN_SQL = """
WITH p AS (SELECT *, CAST((row_number() OVER (ORDER BY seq) - 1) // 3 AS BIGINT) AS batch_id FROM people),
     s AS (SELECT *, CAST((row_number() OVER (ORDER BY seq) - 1) // 3 AS BIGINT) AS batch_id FROM signups)
SELECT p.batch_id, p.name, p.age, s.channel, p.seq AS people_seq, s.seq AS signup_seq
FROM p JOIN s ON p.batch_id = s.batch_id AND p.name = s.name
"""

JOIN_BATCH_SIZE = 3


def batch_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join people and signups by name, only within the same batch of each stream."""
    people = read_table(spark, tables_dir, "people").select("seq", "name", "age")
    signups = signups_table(spark, tables_dir).select("seq", "name", "channel")
    people = fixed_batches(people, ["seq"], JOIN_BATCH_SIZE)
    signups = fixed_batches(signups, ["seq"], JOIN_BATCH_SIZE)
    left = people.select("batch_id", "name", "age", F.col("seq").alias("people_seq"))
    right = signups.select(
        "batch_id", F.col("name").alias("signup_name"), "channel", F.col("seq").alias("signup_seq")
    )
    joined = combine.batch_join(left, right, ["name"], ["signup_name"])
    return joined.select("batch_id", "name", "age", "channel", "people_seq", "signup_seq")


HOURLY_JOIN_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, p.ts) AS batch_start, p.name, p.age, s.channel, p.seq AS people_seq, s.seq AS signup_seq
FROM people p JOIN signups s ON p.name = s.name AND time_bucket(INTERVAL 1 HOUR, p.ts) = time_bucket(INTERVAL 1 HOUR, s.arrived_at)
"""


def _landed_by_hour(spark: SparkSession, tables_dir: str, run_dir: str, table: str, time_col: str) -> DataFrame:
    """Stream a table into a Parquet table with the hour of each row; returns all that has landed."""
    hour = F.window(time_col, "1 hour")["start"].alias("batch_start")
    stream = stream_table(spark, tables_dir, table)
    landed = recovery.UnitSink(f"{run_dir}/{table}")
    recovery.deliver(stream, lambda batch, _: batch.select(hour, *stream.columns), landed, f"{run_dir}/{table}-stream")
    return landed.read(spark)


def batch_join_micro_batches(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Join the people and signups streams by name, only among rows that arrived in the same hour.

    The files of an hour may come in several micro-batches, and those of one
    stream before the other's.  So both streams land first, and an hour's rows
    are joined with each other when the result is read; no join state is kept.
    """
    run_dir = run_dir or new_run_dir(spark, "batch_join_micro_batches")
    people = _landed_by_hour(spark, tables_dir, run_dir, "people", "ts")
    signups = _landed_by_hour(spark, tables_dir, run_dir, "signups", "arrived_at")
    left = people.select("batch_start", "name", "age", F.col("seq").alias("people_seq"))
    right = signups.select("batch_start", F.col("name").alias("signup_name"), "channel", F.col("seq").alias("signup_seq"))
    joined = combine.batch_join(left, right, ["name"], ["signup_name"], "batch_start")
    return joined.select("batch_start", "name", "age", "channel", "people_seq", "signup_seq")


SIGNUP_KNOWN_AGE_SQL = """
SELECT seq, name, channel, arrived_at, known.age AS age, known.seq AS people_seq
FROM (SELECT s.*, (SELECT max({'ts': p.ts, 'seq': p.seq, 'age': p.age}) FROM people p
                   WHERE p.name = s.name AND p.age IS NOT NULL AND p.ts <= s.arrived_at) AS known FROM signups s)
"""


def signup_known_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signup with the age last recorded for its name by then, and the record it comes from.

    Later records never change a signup, and a record counts however old it
    is.  Signups without one, or without a name, stay with a null age.
    """
    people = read_table(spark, tables_dir, "people").where(F.col("age").isNotNull())
    recorded = people.select("name", F.col("ts").alias("arrived_at"), "seq", "age")
    matched = history.latest_known(signups_table(spark, tables_dir), recorded, ["name"], "arrived_at", ["seq"], ["age"])
    return matched.select("seq", "name", "channel", "arrived_at", F.col("known.age").alias("age"), F.col("known.seq").alias("people_seq"))


MERGE_SQL = """
SELECT name, CAST(age AS VARCHAR) AS age FROM people
UNION ALL
SELECT name, channel AS age FROM signups
"""


def merge_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union (name, age) people with (name, channel) signups by position, keeping duplicates."""
    people = read_table(spark, tables_dir, "people").select("name", "age")
    signups = signups_table(spark, tables_dir).select("name", "channel")
    return combine.merge_by_position(people, signups)
