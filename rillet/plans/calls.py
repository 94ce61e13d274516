"""Jobs over ``call_logs``: call records from switches, in arrival order.

Records sharing a ``call_id`` are redelivered copies of one call and count
once.  Numbers are compared as written (exact text).  Copies are exact, so
a hash aggregate over the whole record drops them, collapsing copies inside
each task before an evenly spread shuffle; per-caller aggregates then
combine map-side, so the hot caller never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import layout, rows, sketches
from rillet.operators.cumulative import running_sum
from rillet.operators.history import stretch_start
from rillet.session import new_run_dir, read_stored
from rillet.sources.batches import fixed_batches, number_rows
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.daily import DAY, utc_day
from rillet.streaming.recovery import UNIT, UnitSink, unseen_rows
from rillet.streaming.runner import run_to_state, run_until_caught_up
from rillet.streaming.stateful import keyed_state

CALL_COLUMNS = ["call_id", "caller", "callee", "call_time", "started_at", "received_at"]


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id: records sharing a call_id are exact copies."""
    return rows.drop_copies(calls)


def streamed_calls(stream: DataFrame) -> DataFrame:
    """Copies dropped from a call stream; every call_id seen stays in the state store."""
    return stream.dropDuplicates(["call_id"])


def call_problem():
    """Why a call is invalid, or null when it is valid."""
    return (
        F.when(F.col("callee").isNull(), F.lit("null_callee"))
        .when(F.col("caller") == F.col("callee"), F.lit("self_call"))
        .when(F.col("call_time").isNull(), F.lit("null_call_time"))
        .when(F.col("call_time") < 0, F.lit("negative_call_time"))
    )


CALL_LOG_INGEST_SQL = """
SELECT DISTINCT ON (call_id) call_id, caller, callee, call_time, started_at, received_at
FROM call_logs
WHERE callee IS NOT NULL AND caller <> callee AND call_time IS NOT NULL AND call_time >= 0
"""


def store_by_validity(calls: DataFrame, number: int, clean: UnitSink, quarantine: UnitSink) -> None:
    """Store valid calls in one table, and the others with what is wrong with them in another."""
    checked = calls.withColumn("reason", call_problem()).persist()
    try:
        clean(checked.where(F.col("reason").isNull()).drop("reason"), number)
        quarantine(checked.where(F.col("reason").isNotNull()), number)
    finally:
        checked.unpersist()


def call_log_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land streamed call records in a clean call table; quarantine invalid calls.

    Each micro-batch writes its valid calls to the call table and its invalid
    calls, with a reason, to a quarantine table; both writes replace the
    batch's own partition, so a restart from the checkpoint stores nothing
    twice.  Returns the call table.
    """
    run_dir = run_dir or new_run_dir(spark, "call_log_ingest")
    calls = streamed_calls(stream_table(spark, tables_dir, "call_logs"))
    clean, quarantine = UnitSink(f"{run_dir}/calls"), UnitSink(f"{run_dir}/quarantine")
    land = lambda batch, number: store_by_validity(batch, number, clean, quarantine)
    run_until_caught_up(lambda: calls.writeStream.foreachBatch(land), f"{run_dir}/checkpoint")
    return read_stored(spark, f"{run_dir}/calls", calls.schema).select(*CALL_COLUMNS)


def call_log_ingest_horizon(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land streamed call records as ``call_log_ingest`` does, without keeping call ids in state.

    Calls are stored by the day they were received.  A record is compared with
    the stored calls of its own day, so memory does not grow with the stream,
    and neither a late first record nor a late copy is mistaken.
    """
    run_dir = run_dir or new_run_dir(spark, "call_log_ingest_horizon")
    calls = stream_table(spark, tables_dir, "call_logs", max_files_per_trigger=max_files_per_trigger)
    clean, quarantine = UnitSink(f"{run_dir}/calls", DAY), UnitSink(f"{run_dir}/quarantine", DAY)

    def land(batch: DataFrame, number: int) -> None:
        fresh = unseen_rows(batch.withColumn(DAY, utc_day("received_at")), number, "call_id", DAY, clean, quarantine)
        store_by_validity(fresh, number, clean, quarantine)

    run_until_caught_up(lambda: calls.writeStream.foreachBatch(land), f"{run_dir}/checkpoint")
    return read_stored(spark, f"{run_dir}/calls", calls.schema).select(*CALL_COLUMNS)


CALL_QUARANTINE_SQL = """
SELECT call_id, caller, callee, call_time, started_at, received_at,
  CASE WHEN callee IS NULL THEN 'null_callee' WHEN caller = callee THEN 'self_call'
       WHEN call_time IS NULL THEN 'null_call_time' ELSE 'negative_call_time' END AS reason
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs)
WHERE callee IS NULL OR caller = callee OR call_time IS NULL OR call_time < 0
"""


def call_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calls that fail validation, each with the first rule it breaks.

    The same rules decide what the ingest job lands; together the two hold
    every distinct call exactly once.
    """
    checked = distinct_calls(read_table(spark, tables_dir, "call_logs")).withColumn("reason", call_problem())
    return checked.where(F.col("reason").isNotNull()).select(*CALL_COLUMNS, "reason")


RUNNING_PAIR_COUNT_SQL = """
SELECT caller, callee, COUNT(*) AS calls
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) GROUP BY caller, callee
"""


def running_pair_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Calls per directed (caller, callee) pair since the stream began, in checkpointed state."""
    run_dir = run_dir or new_run_dir(spark, "running_pair_count")
    calls = streamed_calls(stream_table(spark, tables_dir, "call_logs"))
    counts = calls.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("calls"))
    return run_to_state(spark, counts, ["caller", "callee"], run_dir)


RUNNING_CALLER_TALK_TIME_SQL = """
SELECT caller, SUM(call_time) AS total_time, COUNT(*) AS calls
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) GROUP BY caller
"""


def running_caller_talk_time(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Total talk time and calls per caller since the stream began."""
    run_dir = run_dir or new_run_dir(spark, "running_caller_talk_time")
    calls = streamed_calls(stream_table(spark, tables_dir, "call_logs"))
    totals = calls.groupBy("caller").agg(
        F.sum("call_time").alias("total_time"), F.count(F.lit(1)).alias("calls")
    )
    return run_to_state(spark, totals, ["caller"], run_dir).select("caller", "total_time", "calls")


CALL_BATCH_SIZE = 10


def batched_calls(spark: SparkSession, tables_dir: str, *columns: str, **numbering_options) -> DataFrame:
    """Distinct calls in batches of ten, in order of (received_at, call_id).

    Only ``columns`` (all by default) are carried, so the numbered rows that
    are stored for numbering stay narrow.
    """
    calls = read_table(spark, tables_dir, "call_logs")
    if columns:
        calls = calls.select("call_id", "received_at", *[c for c in columns if c not in ("call_id", "received_at")])
    calls = distinct_calls(calls)
    return fixed_batches(calls, ["received_at", "call_id"], CALL_BATCH_SIZE, **numbering_options)


CALL_BATCHES_SQL = """
SELECT *, CAST((row_number() OVER (ORDER BY received_at, call_id) - 1) // 10 AS BIGINT) AS batch_id
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs)
"""

BATCH_CALLER_TIME_SQL = f"""
SELECT batch_id, caller, SUM(call_time) AS total_time, COUNT(*) AS calls
FROM ({CALL_BATCHES_SQL}) GROUP BY batch_id, caller
"""


def batch_caller_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk time and calls per caller within each batch of ten calls."""
    return (
        batched_calls(spark, tables_dir, "caller", "call_time")
        .groupBy("batch_id", "caller")
        .agg(F.sum("call_time").alias("total_time"), F.count(F.lit(1)).alias("calls"))
    )


BATCH_PAIR_COUNT_SQL = f"""
SELECT batch_id, caller, callee, COUNT(*) AS calls FROM ({CALL_BATCHES_SQL}) GROUP BY batch_id, caller, callee
"""


def batch_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per directed pair within each batch of ten calls."""
    return (
        batched_calls(spark, tables_dir, "caller", "callee")
        .groupBy("batch_id", "caller", "callee")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


RANK_CALLERS_SQL = """
SELECT caller, calls, CAST(row_number() OVER (ORDER BY calls DESC, caller) AS INTEGER) AS position
FROM (SELECT caller, COUNT(*) AS calls FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) GROUP BY caller)
"""


def calls_per_caller(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = distinct_calls(read_table(spark, tables_dir, "call_logs").select("call_id", "caller"))
    return calls.groupBy("caller").agg(F.count(F.lit(1)).alias("calls"))


def rank_callers_by_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every caller with its calls and 1-based position (calls descending, then caller)."""
    counts = calls_per_caller(spark, tables_dir).withColumn("_fewer", -F.col("calls"))
    ranked = number_rows(counts, ["_fewer", "caller"], "_pos")
    return ranked.select("caller", "calls", (F.col("_pos") + 1).cast("int").alias("position")).orderBy(
        "position"
    )


def call_day(column: str = "started_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(unix_micros(`{column}`) div 86400000000 AS INT))")


def distinct_callers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callers per UTC day of call start, with a HyperLogLog++ sketch."""
    calls = read_table(spark, tables_dir, "call_logs").select(call_day().alias("day"), "caller")
    return sketches.distinct_estimate(calls, ["day"], "caller", "callers_estimate")


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def call_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per UTC day."""
    calls = distinct_calls(read_table(spark, tables_dir, "call_logs").select("call_id", "started_at", "call_time"))
    timed = calls.where(F.col("call_time").isNotNull()).select(call_day().alias("day"), "call_time")
    return sketches.quantiles(timed, ["day"], "call_time", QUANTILES)


def udf_stateful(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Calls per directed pair kept by a user state function across micro-batches."""
    run_dir = run_dir or new_run_dir(spark, "udf_stateful")
    calls = streamed_calls(stream_table(spark, tables_dir, "call_logs")).select("call_id", "caller", "callee")
    counted = keyed_state(calls, ["caller", "callee"], T.StructType([T.StructField("calls", T.LongType())]))
    return run_to_state(spark, counted, ["caller", "callee"], run_dir)


PROJECT_FIELDS_SQL = "SELECT caller, callee, call_time FROM call_logs"


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only caller, callee and call_time of every record, copies included."""
    return read_table(spark, tables_dir, "call_logs").select("caller", "callee", "call_time")


LAYOUT_SINGLE_SQL = """
SELECT caller, COUNT(*) AS calls, 0 AS partition_id
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) GROUP BY caller
"""


def layout_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calls per caller, aggregated first and then gathered into one partition."""
    gathered = layout.single(calls_per_caller(spark, tables_dir))
    return layout.with_partition_id(gathered).select("caller", "calls", "partition_id")


PEAK_CONCURRENT_CALLS_SQL = """
WITH counted AS (
  SELECT started_at AS s, started_at + to_microseconds(CAST(round(call_time * 1e6) AS BIGINT)) AS e
  FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) WHERE isfinite(call_time) AND round(call_time * 1e6) > 0),
changes AS (SELECT t, SUM(d) AS d, SUM(n) AS n FROM (SELECT s AS t, 1 AS d, 1 AS n FROM counted UNION ALL SELECT e, -1, 0 FROM counted) GROUP BY t),
loads AS (SELECT t, n, SUM(d) OVER (ORDER BY t) AS load FROM changes)
SELECT date_trunc('hour', t) AS hour_start, CAST(MAX(load) AS BIGINT) AS peak_calls, arg_max(t, (load, -epoch_us(t))) AS peak_at
FROM loads WHERE n > 0 GROUP BY 1
"""


#: About 7,900 years.
MAX_CALL_SECONDS = 2.5e11


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour, the most calls in progress at any start of a call, and the first such moment.

    Starts and ends change the load.  The load at the beginning of each minute
    is a running sum over minutes, and the changes within a minute are added to
    it, so no task sorts more than one minute.
    """
    calls = read_table(spark, tables_dir, "call_logs").select("call_id", "started_at", "call_time").distinct()
    # No call ends after the last moment that a timestamp can hold.
    length = F.round(F.least(F.col("call_time"), F.lit(MAX_CALL_SECONDS)) * 1_000_000)
    finite = ~F.isnan("call_time") & (F.abs("call_time") < float("inf")) & (length > 0)
    start = F.unix_micros("started_at")
    ends = calls.where(finite).select(start.alias("start"), (start + length.cast("long")).alias("end"))
    change = lambda at, by, starts: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"), F.lit(starts).alias("starts"))
    each = ends.select(F.explode(F.array(change("start", 1, 1), change("end", -1, 0))).alias("c"))
    changes = each.groupBy(F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"), F.sum("c.starts").alias("starts"))
    changes = changes.withColumn("minute", F.expr("`at` div 60000000"))
    totals = running_sum(changes.groupBy("minute").agg(F.sum("by").alias("total")), "total", "minute", "after")
    before = totals.select("minute", (F.col("after") - F.col("total")).alias("before"))
    within = F.sum("by").over(Window.partitionBy("minute").orderBy("at"))
    loads = changes.withColumn("within", within).join(before, "minute").where("starts > 0")
    best = F.max(F.struct((F.col("before") + F.col("within")).alias("load"), (-F.col("at")).alias("at"))).alias("best")
    hours = loads.groupBy(F.expr("`at` div 3600000000").alias("hour")).agg(best)
    moment = lambda micros: F.timestamp_micros(micros)
    return hours.select(
        moment(F.col("hour") * 3_600_000_000).alias("hour_start"), F.col("best.load").alias("peak_calls"), moment(-F.col("best.at")).alias("peak_at")
    )


CALLER_PEAK_REACH_SQL = """
WITH c AS (SELECT DISTINCT caller, callee, started_at FROM call_logs WHERE callee <> caller),
reached AS (
  SELECT a.caller, a.started_at, COUNT(DISTINCT b.callee) AS n
  FROM c a JOIN c b ON a.caller = b.caller AND b.started_at >= a.started_at AND b.started_at < a.started_at + INTERVAL 60 MINUTE
  GROUP BY a.caller, a.started_at)
SELECT caller, MAX(n) AS most_numbers, arg_max(started_at, (n, -epoch_us(started_at))) AS window_start FROM reached GROUP BY caller
"""

HOUR_MICROS = 3_600_000_000


def caller_peak_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each caller, the most different numbers called within any 60 minutes, and the first such window.

    Automatic diallers stand out by it.  A window that begins in one hour of
    the clock ends in the next one at the latest.  So each call is given to its
    own hour and to the one before, and no task has to sort more than two hours
    of one caller.  A window at the start of an hour holds the numbers called in
    that hour.  As its start moves on, it loses a number after the last call to
    it, and gains one when a call of the next hour comes within 60 minutes.
    Copies of a call change nothing in this, so they may stay.
    """
    calls = read_table(spark, tables_dir, "call_logs").where(F.col("callee") != F.col("caller"))
    starts = calls.select("caller", "callee", F.unix_micros("started_at").alias("at"))
    own_hour = stretch_start(F.col("at"))
    given = starts.withColumn("hour", F.explode(F.array(own_hour, own_hour - HOUR_MICROS)))
    near = given.select("caller", "callee", "hour", (F.col("at") - F.col("hour")).alias("since")).repartition("caller", "hour")

    same_number = Window.partitionBy("caller", "hour", "callee").orderBy("since")
    linked = near.withColumns({"before": F.lag("since").over(same_number), "after": F.lead("since").over(same_number)})
    since, is_next = F.col("since"), F.col("since") >= HOUR_MICROS
    far = lambda earlier, later: F.coalesce(F.col(later) - F.col(earlier) > HOUR_MICROS, F.lit(True))
    moves = linked.select(
        "caller",
        "hour",
        "since",
        # A window gains a call of the next hour just after the moment 60 minutes before it.
        F.when(is_next, since - HOUR_MICROS).otherwise(since).alias("moved"),
        (~is_next & F.col("before").isNull()).alias("held"),
        F.when(is_next, far("before", "since").cast("int")).when(~is_next, -far("since", "after").cast("int")).alias("change"),
    )
    by_move = Window.partitionBy("caller", "hour").orderBy("moved")
    held = F.count_if("held").over(by_move.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    changed = F.sum("change").over(by_move.rangeBetween(Window.unboundedPreceding, -1))
    windows = moves.withColumn("reach", held + F.coalesce(changed, F.lit(0))).where(since.isNull() | ~is_next)
    best = windows.groupBy("caller").agg(F.max(F.struct("reach", (-F.col("hour") - since).alias("at"))).alias("best"))
    return best.select("caller", F.col("best.reach").alias("most_numbers"), F.timestamp_micros(-F.col("best.at")).alias("window_start"))


CALLER_DAILY_REPORT_SQL = """
SELECT CAST(started_at AS DATE) AS day, caller, COUNT(*) AS calls, SUM(call_time) AS talk_time, COUNT(DISTINCT callee) AS numbers_called,
       COUNT(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(started_at AS DATE)) AS late_calls
FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) WHERE callee <> caller AND call_time >= 0 AND isfinite(call_time)
GROUP BY day, caller
"""


def daily_report(calls: DataFrame) -> DataFrame:
    """Calls, talk time, different numbers and late arrivals per day and caller.

    Calls are first added up by the number called, so that a busy caller
    reaches the last step as one row per number.
    """
    late = F.count_if(utc_day("received_at") > F.col(DAY)).alias("late_calls")
    numbers = calls.groupBy(DAY, "caller", "callee").agg(F.count(F.lit(1)).alias("calls"), F.sum("call_time").alias("talk_time"), late)
    return numbers.groupBy(DAY, "caller").agg(
        F.sum("calls").alias("calls"), F.sum("talk_time").alias("talk_time"), F.count(F.lit(1)).alias("numbers_called"), F.sum("late_calls").alias("late_calls")
    )


def caller_daily_report(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The daily report per caller, kept up to date from the call stream.

    Calls are stored by the day they began.  A micro-batch reports anew the
    days that its new calls belong to, from all calls stored for them, so
    records that arrive days late correct their own day and no other.  The
    newest report of each day counts.  Both tables replace what a failed
    attempt wrote, and a later run on the same ``run_dir`` goes on from there.
    """
    run_dir = run_dir or new_run_dir(spark, "caller_daily_report")
    stream = stream_table(spark, tables_dir, "call_logs", max_files_per_trigger=max_files_per_trigger)
    valid = stream.where(call_problem().isNull() & (F.col("call_time") < float("inf"))).withColumn(DAY, utc_day("started_at"))
    calls, reports = UnitSink(f"{run_dir}/calls", DAY), UnitSink(f"{run_dir}/reports", DAY)

    def update(batch: DataFrame, number: int) -> None:
        calls(unseen_rows(batch, number, "call_id", DAY, calls), number)
        stored = calls.units(batch.sparkSession, valid.schema).where(F.col(UNIT) <= number)
        days = [r[0] for r in stored.where(F.col(UNIT) == number).select(DAY).distinct().collect()]
        reports(daily_report(stored.where(F.col(DAY).isin(days))), number)

    run_until_caught_up(lambda: valid.writeStream.foreachBatch(update), f"{run_dir}/checkpoint")
    versions = reports.units(spark, daily_report(read_stored(spark, f"{run_dir}/calls", valid.schema)).schema)
    newest = versions.groupBy(DAY).agg(F.max(UNIT).alias(UNIT))
    return versions.join(newest, [DAY, UNIT]).select(DAY, "caller", "calls", "talk_time", "numbers_called", "late_calls")
