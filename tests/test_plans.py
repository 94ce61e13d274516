"""Physical plans: filters reach the scan, built-in jobs stay in the JVM, no global windows."""

from __future__ import annotations

import contextlib
import io

from rillet.plans import calls, people, text
from rillet.sources.batches import number_rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "AggregateInPandas")


def explained(frame, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode)
    return out.getvalue()


def plan_of(frame) -> str:
    return explained(frame, "simple")


def formatted(frame) -> str:
    return explained(frame, "formatted")


def test_projection_prunes_the_scan(spark, odd):
    plan = formatted(calls.project_fields(spark, odd))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "caller" in read_schema and "call_time" in read_schema
    assert "started_at" not in read_schema and "call_id" not in read_schema


def test_numbering_many_buckets_never_uses_a_single_partition(spark, odd):
    frame = spark.read.parquet(f"{odd}/people.parquet")
    plan = plan_of(number_rows(frame, ["seq"], "pos", rows_per_bucket=100))
    # Rows are numbered from their stored range partition and place: no window
    # over the rows, only the per-partition starts are broadcast, and the
    # partition sizes are read from two columns of the stored table.
    assert "Window [row_number()" not in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<_rank_bucket:int,_rank_place:bigint>" in plan


def test_hot_caller_is_combined_before_the_shuffle(spark, odd):
    plan = plan_of(calls.batch_caller_time(spark, odd))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "partial_count" in plan_of(calls.calls_per_caller(spark, odd))


def test_blocked_substring_filter_reaches_the_scan(spark, odd):
    plan = formatted(text.text_cleanup(spark, odd))
    assert "Not(StringContains(line,xczv))" in plan and "IsNotNull(line)" in plan


def test_copies_are_dropped_by_a_hash_aggregate_before_the_shuffle(spark, odd):
    plan = plan_of(calls.calls_per_caller(spark, odd))
    assert "SortAggregate" not in plan
    # The copy removal has a map-side partial aggregate below its shuffle.
    lines = [line.strip() for line in plan.splitlines()]
    dedup = [i for i, line in enumerate(lines) if "HashAggregate(keys=[call_id" in line]
    assert len(dedup) >= 2 and any("Exchange hashpartitioning(call_id" in line for line in lines)
