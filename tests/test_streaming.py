"""Streams over staged files: restarts resume without loss or double counting."""

from __future__ import annotations

import glob
import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.plans import calls, people, signups, text
from rillet.session import read_stored
from rillet.sources.batches import fixed_batches
from rillet.sources.tables import stream_table
from rillet.streaming import recovery, timers
from rillet.streaming.daily import utc_day
from rillet.streaming.runner import changelog_writer, latest_per_key, run_to_state, run_until_caught_up

from .helpers import duck, rows_of, sql_rows


def stage(source_dir: str, table: str, target_dir: str, parts: int, *, first: int = 0, last: int | None = None,
          sort_by: str | None = None) -> None:
    """Copy ``table`` into ``parts`` files under ``target_dir/table.parquet``, oldest first.

    Only parts ``first`` to ``last`` are written, so a test can add the rest later.
    """
    frame = pq.read_table(f"{source_dir}/{table}.parquet")
    if sort_by:
        frame = frame.sort_by(sort_by)
    folder = f"{target_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-frame.num_rows // parts)
    last = parts - 1 if last is None else last
    base = time.time() - 1000
    for i in range(first, last + 1):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(frame.slice(i * size, size), path)
        os.utime(path, (base + i, base + i))


def test_word_count_resumes_after_a_stop(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "text_lines", tables, 3, last=1)
    first = text.word_count(spark, tables, run_dir, max_files_per_trigger=1)
    assert first.count() > 0
    stage(sf001, "text_lines", tables, 3, first=2)
    resumed = text.word_count(spark, tables, run_dir, max_files_per_trigger=1)
    whole = text.word_counts_of(text.distinct_lines(spark, sf001, "line"))
    assert rows_of(resumed) == rows_of(whole)


def test_stateful_pairs_survive_a_restart(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "call_logs", tables, 2, last=0)
    calls.udf_stateful(spark, tables, run_dir).count()
    stage(sf001, "call_logs", tables, 2, first=1)
    resumed = calls.udf_stateful(spark, tables, run_dir)
    whole = calls.distinct_calls(spark.read.parquet(f"{sf001}/call_logs.parquet")).groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls")
    )
    assert rows_of(resumed) == rows_of(whole)


def test_failed_micro_batch_is_replayed_once(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "people", tables, 3)
    stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/people.parquet").schema).option(
        "maxFilesPerTrigger", "1"
    ).parquet(f"{tables}/people.parquet")
    totals = stream.agg(F.sum(F.col("age").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))
    write = changelog_writer(f"{run_dir}/changes")
    failed = []

    def flaky(batch, epoch):
        write(batch, epoch)
        if epoch == 1 and not failed:
            failed.append(epoch)
            # Made up for the test: the batch fails after its output was stored.
            raise RuntimeError("drill: lost the batch after writing it")

    query = run_until_caught_up(
        lambda: totals.writeStream.outputMode("update").foreachBatch(flaky), f"{run_dir}/checkpoint", restarts=1
    )
    assert query.restarts == 1 and failed == [1]
    changes = spark.read.parquet(f"{run_dir}/changes")
    assert sorted(r["_epoch"] for r in changes.collect()) == [0, 1, 2]
    final = latest_per_key(changes, [], ["total", "n"]).first()
    people = spark.read.parquet(f"{sf001}/people.parquet")
    assert final["n"] == people.count()
    assert final["total"] == people.agg(F.sum(F.col("age").cast("long"))).first()[0]


def test_only_the_failed_micro_batch_is_delivered_again(spark, sf001, scratch):
    tables, seen = f"{scratch}/tables", []
    stage(sf001, "people", tables, 3, sort_by="seq")
    sink = recovery.UnitSink(f"{scratch}/stored")
    stream = stream_table(spark, tables, "people", max_files_per_trigger=1).select("seq", "name")

    def numbered(rows, number):
        seen.append(number)
        return recovery.number_new_rows(rows, number, f"{scratch}/run", ["seq"], 3)

    last = spark.read.parquet(f"{sf001}/people.parquet").count() // 3 - 1
    assert recovery.deliver(stream, numbered, sink, f"{scratch}/run", fault=recovery.FailOnce(last)) == 1
    assert seen == [0, 1, 2, 2]
    whole = fixed_batches(spark.read.parquet(f"{sf001}/people.parquet").select("seq", "name"), ["seq"], 3)
    assert rows_of(sink.read(spark)) == rows_of(whole)


def test_numbering_goes_on_when_files_arrive_out_of_order(spark, scratch):
    numbers = {}
    for number, keys in enumerate([[10, 11, 12, 13], [2, 11, 3, 30, 31], [], [1, 30]]):
        batch = spark.createDataFrame([(k,) for k in keys], "seq long")
        for _ in range(2):  # a micro-batch that is delivered again gets the same numbers
            found = {r.seq: r.batch_id for r in recovery.number_new_rows(batch, number, scratch, ["seq"], 3).collect()}
        assert not numbers.keys() & found.keys()
        numbers |= found
    assert numbers == {10: 0, 11: 0, 12: 0, 13: 1, 2: 1, 3: 1, 30: 2, 31: 2, 1: 2}


def test_a_retry_without_rows_replaces_the_old_ones(spark, scratch):
    sink = recovery.UnitSink(f"{scratch}/stored")
    rows = spark.range(5)
    sink(rows, 0)
    sink(rows.limit(0), 0)
    assert sink.read(spark).count() == 0


def test_missing_tables_are_empty_and_other_errors_rise(spark, scratch):
    schema = spark.range(1).schema
    assert read_stored(spark, f"{scratch}/none", schema).isEmpty()
    with pytest.raises(Exception, match="nosuchscheme"):
        read_stored(spark, "nosuchscheme://x/y", schema).count()


def test_a_missing_table_is_no_empty_stream(spark, scratch):
    with pytest.raises(AnalysisException):
        stream_table(spark, scratch, "people")


def test_each_list_is_written_once_when_its_window_closes(spark, sf001, scratch):
    tables, run = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "counter_log", tables, 4, sort_by="emitted_at")
    stream = stream_table(spark, tables, "counter_log", max_files_per_trigger=1)
    options = {"keys": ["partition"], "time_col": "emitted_at", "value_col": "number", "order_by": ["offset"]}
    whole = timers.timed_flush(stream, run, **options)
    written = recovery.UnitSink(f"{run}/lists").read(spark)
    windows = written.select("partition", "window")
    assert windows.count() == windows.distinct().count() > 0.7 * whole.count()
    assert whole.count() > windows.count(), "the last windows wait until the stream ends"
    # Made-up values for a window that closed long ago, and for one that still waits.
    late = spark.read.parquet(f"{sf001}/counter_log.parquet").where("number is not null")
    ends = late.orderBy("emitted_at").limit(1).union(late.orderBy(F.desc("emitted_at")).limit(1)).withColumns({"offset": F.lit(-1).cast("long"), "number": F.lit(7)})
    ends.coalesce(1).write.mode("append").parquet(f"{tables}/counter_log.parquet")
    after = {tuple(r[:2]): r[2] for r in rows_of(timers.timed_flush(stream, run, **options))}
    before = {tuple(r[:2]): r[2] for r in rows_of(whole)}
    changed = {k: v for k, v in after.items() if v != before[k]}
    assert len(after) == len(before) and len(changed) == 2 and all(v == (7, *before[k]) for k, v in changed.items())


def test_ingest_restart_stores_each_line_once(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "text_lines", tables, 3, last=0)
    text.source_text_lines(spark, tables, run_dir).count()
    stage(sf001, "text_lines", tables, 3, first=1)
    landed = text.source_text_lines(spark, tables, run_dir)
    distinct = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line_id").distinct().count()
    assert landed.count() == distinct == landed.select("line_id").distinct().count()


def test_running_total_stream_emits_a_total_per_micro_batch(spark, sf001, scratch):
    from rillet.plans import people
    from rillet.streaming.runner import EPOCH

    tables = f"{scratch}/tables"
    stage(sf001, "people", tables, 3, sort_by="seq")
    stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/people.parquet").schema).option(
        "maxFilesPerTrigger", "1"
    ).parquet(f"{tables}/people.parquet")
    changes = f"{scratch}/changes"
    run_until_caught_up(
        lambda: people.running_changes_stream(stream).writeStream.outputMode("update").foreachBatch(
            changelog_writer(changes)
        ),
        f"{scratch}/checkpoint",
    )
    totals = [r["running_sum"] for r in spark.read.parquet(changes).orderBy(EPOCH).collect()]
    per_file = [
        pq.read_table(f"{tables}/people.parquet/part-{i:03d}.parquet").column("age").to_pylist() for i in range(3)
    ]
    expected, running = [], 0
    for ages in per_file:
        running += sum(a for a in ages if a is not None)
        expected.append(running)
    assert totals == expected


def test_daily_word_counts_go_on_after_a_stop_between_or_within_days(spark, odd, scratch):
    run = f"{scratch}/run"
    first = text.word_count_running_changes_stream(spark, odd, run, days=3)
    assert first.select("day").distinct().count() == 3
    # A stop while the fourth day landed: half of its lines are there.
    lines = text.lines(spark, odd).select("line_id", "line", "received_at")
    days = sorted(r[0] for r in lines.select(utc_day("received_at")).distinct().collect())
    part = lines.where(utc_day("received_at") == days[3]).distinct()
    part.limit(part.count() // 2).write.parquet(f"{run}/landed/day={days[3]}")
    text.word_count_running_changes_stream(spark, odd, run, days=2)
    found = text.word_count_running_changes_stream(spark, odd, run)
    assert rows_of(found) == sql_rows(duck(odd), text.WORD_COUNT_CHANGES_DAILY_SQL)


def test_small_days_keep_their_state_in_no_more_parts_than_cores(spark, odd, scratch):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        text.word_count_running_changes_stream(spark, odd, f"{scratch}/run", days=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [d for d in os.listdir(f"{scratch}/run/checkpoint/state/0") if d.isdigit()]
    assert len(parts) == min(64, spark.sparkContext.defaultParallelism)


def test_stream_join_matches_only_within_a_micro_batch(spark, sf001, scratch):
    from rillet.streaming.adapter import batch_join_stream
    from rillet.streaming.recovery import UnitSink

    tables = f"{scratch}/tables"
    stage(sf001, "people", tables, 2, sort_by="seq")
    stage(sf001, "signups", tables, 2, sort_by="seq")

    def stream_of(table):
        schema = spark.read.parquet(f"{sf001}/{table}.parquet").schema
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{tables}/{table}.parquet")

    left = stream_of("people").select("name", "age", F.col("seq").alias("people_seq"))
    right = stream_of("signups").select(F.col("name").alias("signup_name"), "channel", F.col("seq").alias("signup_seq"))
    sink = UnitSink(f"{scratch}/joined")
    run_until_caught_up(lambda: batch_join_stream(left, right, ["name"], ["signup_name"], sink), f"{scratch}/checkpoint")
    got = sink.read(spark).select("batch_id", "people_seq", "signup_seq")

    # The same join, with each staged file's position as its batch.
    def static(table, seq_name):
        parts = [pq.read_table(f"{tables}/{table}.parquet/part-{i:03d}.parquet").to_pandas().assign(batch_id=i) for i in range(2)]
        import pandas as pd

        return spark.createDataFrame(pd.concat(parts)[["batch_id", "seq", "name"]]).withColumnRenamed("seq", seq_name)

    expected = static("people", "people_seq").join(static("signups", "signup_seq"), ["batch_id", "name"]).select(
        "batch_id", "people_seq", "signup_seq"
    )
    assert rows_of(got) == rows_of(expected)
    assert got.count() > 0


def test_batch_scoped_adapter_tags_micro_batches(spark, sf001, scratch):
    from rillet.operators import aggregates
    from rillet.streaming.adapter import batch_scoped
    from rillet.streaming.recovery import UnitSink

    tables = f"{scratch}/tables"
    stage(sf001, "people", tables, 3, sort_by="seq")
    schema = spark.read.parquet(f"{sf001}/people.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{tables}/people.parquet")
    sink = UnitSink(f"{scratch}/counts")
    run_until_caught_up(
        lambda: stream.writeStream.foreachBatch(batch_scoped(aggregates.batch_count, sink)), f"{scratch}/checkpoint"
    )
    sizes = [pq.read_metadata(f"{tables}/people.parquet/part-{i:03d}.parquet").num_rows for i in range(3)]
    assert sorted((r["batch_id"], r["count"]) for r in sink.read(spark).collect()) == list(enumerate(sizes))


def test_observed_metrics_are_published_per_micro_batch(spark, sf001, scratch):
    from rillet.operators import rows as row_ops

    tables = f"{scratch}/tables"
    stage(sf001, "people", tables, 2, sort_by="seq")
    schema = spark.read.parquet(f"{sf001}/people.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{tables}/people.parquet")
    observed, _ = row_ops.observe(
        stream, {"rows": F.count(F.lit(1)), "null_names": F.count_if(F.col("name").isNull())}, name="people_metrics"
    )
    query = run_until_caught_up(
        lambda: observed.writeStream.format("noop"), f"{scratch}/checkpoint"
    )
    published = [p["observedMetrics"]["people_metrics"] for p in query.recentProgress if p.get("observedMetrics")]
    sizes = [pq.read_metadata(f"{tables}/people.parquet/part-{i:03d}.parquet").num_rows for i in range(2)]
    assert [m["rows"] for m in published] == sizes


def test_plain_text_files_stream_into_running_word_counts(spark, scratch):
    from rillet.sources.tables import read_text, stream_text
    from rillet.streaming.runner import run_to_state

    folder = f"{scratch}/lines"
    os.makedirs(folder)
    texts = ["red fox runs\nred hen\n", "a red  hat\n"]
    for i, body in enumerate(texts):
        with open(f"{folder}/part-{i}.txt", "w", encoding="utf-8") as handle:
            handle.write(body)
        os.utime(f"{folder}/part-{i}.txt", (time.time() - 100 + i, time.time() - 100 + i))
    counts = text.word_counts_of(stream_text(spark, folder, max_files_per_trigger=1))
    state = run_to_state(spark, counts, ["word"], f"{scratch}/run")
    assert rows_of(state) == rows_of(text.word_counts_of(read_text(spark, folder)))
    assert dict((r["word"], r["count"]) for r in state.collect())["red"] == 3


def test_call_ingest_restart_stores_each_call_once(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "call_logs", tables, 3, last=1)
    calls.call_log_ingest(spark, tables, run_dir).count()
    stage(sf001, "call_logs", tables, 3, first=2)
    landed = calls.call_log_ingest(spark, tables, run_dir)
    whole = calls.distinct_calls(spark.read.parquet(f"{sf001}/call_logs.parquet"))
    valid = whole.where(calls.call_problem().isNull())
    assert rows_of(landed) == rows_of(valid)
    quarantined = spark.read.parquet(f"{run_dir}/quarantine").select("call_id").distinct().count()
    assert landed.count() + quarantined == whole.count()


def test_late_first_records_stay_and_late_copies_go(spark, sf001, scratch):
    tables, run_dir = f"{scratch}/tables", f"{scratch}/run"
    # The newest calls come first, and the last file repeats calls of all days.
    stage(sf001, "call_logs", tables, 4, sort_by=[("received_at", "descending")])
    whole = calls.distinct_calls(spark.read.parquet(f"{sf001}/call_logs.parquet"))
    again = whole.where("call_id % 3 = 0").toArrow()
    pq.write_table(again, f"{tables}/call_logs.parquet/part-9.parquet")
    landed = calls.call_log_ingest_horizon(spark, tables, run_dir, max_files_per_trigger=1)
    assert rows_of(landed) == rows_of(whole.where(calls.call_problem().isNull()))
    quarantined = spark.read.parquet(f"{run_dir}/quarantine")
    assert landed.count() + quarantined.count() == whole.count()
    batch = whole.where("received_at < '2026-03-03'").withColumn("day", utc_day("received_at"))
    stored = recovery.UnitSink(f"{run_dir}/calls", "day")
    looked_up = recovery.unseen_rows(batch, 9, "call_id", "day", stored)._jdf.queryExecution().toString()
    assert "PartitionFilters" in looked_up and "day#" in looked_up.split("PartitionFilters")[1]
    assert recovery.unseen_rows(batch, 9, "call_id", "day", stored, recovery.UnitSink(f"{run_dir}/quarantine", "day")).isEmpty()


def test_the_first_micro_batch_is_not_read_to_look_for_earlier_rows(spark, scratch):
    store = recovery.UnitSink(f"{scratch}/stored", "day")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")], "id long, day string")
    context = spark.sparkContext
    try:
        for number in range(2):
            context.setJobGroup(f"{scratch}/{number}", "finding new rows")
            fresh = recovery.unseen_rows(rows, number, "id", "day", store)
            assert bool(context.statusTracker().getJobIdsForGroup(f"{scratch}/{number}")) == (number > 0)
            # Stored twice, as after a failed attempt; a row without an id or a day is new each time.
            store(fresh, number)
            store(recovery.unseen_rows(rows, number, "id", "day", store), number)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    found = [tuple(r) for r in store.units(spark, rows.schema).select("_unit", "id", "day").collect()]
    assert sorted(found, key=str) == [(0, 1, "a"), (0, 2, None), (0, None, "b"), (1, 2, None), (1, None, "b")]


def test_word_counts_are_published_in_order_after_each_micro_batch(spark, sf001, scratch):
    tables, run = f"{scratch}/tables", f"{scratch}/run"
    stage(sf001, "text_lines", tables, 3)
    final = [tuple(r) for r in text.word_count(spark, tables, run, max_files_per_trigger=1).collect()]
    seen = []
    for epoch in range(3):
        seen.append(f"{tables}/text_lines.parquet/part-{epoch:03d}.parquet")
        counts = text.word_counts_of(spark.read.parquet(*seen).dropDuplicates(["line_id"])).collect()
        files = sorted(glob.glob(f"{run}/published/_epoch={epoch}/*.parquet"))
        published = [tuple(r.values()) for f in files for r in pq.ParquetFile(f).read().to_pylist()]
        assert published == sorted(map(tuple, counts), key=lambda r: (-r[1], r[0]))
    assert published == final


@pytest.mark.parametrize(
    "job, tables, split_by",
    [
        (signups.batch_join_micro_batches, ["people", "signups"], "seq"),
    ],
)
def test_rows_of_one_interval_meet_however_their_files_arrive(spark, sf001, scratch, job, tables, split_by):
    staged, run = f"{scratch}/tables", f"{scratch}/run"
    for table in tables:
        stage(sf001, table, staged, 3, last=0, sort_by=split_by)
    first = job(spark, staged, run).count()
    for table in tables:
        stage(sf001, table, staged, 3, first=1, sort_by=split_by)
    whole = rows_of(job(spark, staged, run))
    assert whole == rows_of(job(spark, sf001))
    assert 0 < first < len(whole)
    assert rows_of(job(spark, staged, run)) == whole


def test_text_files_that_arrive_later_add_to_the_counts(spark, scratch):
    folder = f"{scratch}/lines"
    os.makedirs(folder)
    # Made-up lines with each kind of line end, and an empty line.
    for name, body in [("a", b"red fox\r\nred\rhen\n"), ("b", b"red\t hat\n\nhen\n")]:
        with open(f"{folder}/{name}.txt", "wb") as handle:
            handle.write(body)
        counts = [tuple(r) for r in text.file_word_count(spark, folder, f"{scratch}/run").collect()]
    assert counts == [("red", 3), ("hen", 2), ("", 1), ("fox", 1), ("hat", 1)]


def test_late_calls_correct_the_report_of_their_own_day(spark, odd, scratch):
    """Calls arrive in four files, mixed over all days; the second run brings the last two."""
    stage(odd, "call_logs", f"{scratch}/in", 4, last=1, sort_by="call_time")
    first = rows_of(calls.caller_daily_report(spark, f"{scratch}/in", f"{scratch}/run", max_files_per_trigger=1))
    stage(odd, "call_logs", f"{scratch}/in", 4, first=2, sort_by="call_time")
    after = rows_of(calls.caller_daily_report(spark, f"{scratch}/in", f"{scratch}/run", max_files_per_trigger=1))
    assert after == sql_rows(duck(odd), calls.CALLER_DAILY_REPORT_SQL)
    assert 0 < sum(r[2] for r in first) < sum(r[2] for r in after)
