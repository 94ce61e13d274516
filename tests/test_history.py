"""Joins with the past and sliding windows against plain loops over small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rillet.operators import history
from rillet.plans import calls

START = dt.datetime(2026, 3, 1, 9, 59)


def moments(seed: int, n: int) -> list[tuple]:
    """Keys and times around full hours, some keys null, many times equal."""
    rng = random.Random(seed)
    return [(i, rng.choice(["a", "a", "a", "", "b", None]), START + dt.timedelta(seconds=rng.choice([0, 59, 60, 61, 3660, 86_400, rng.randrange(20_000)]))) for i in range(n)]


@pytest.fixture(scope="module")
def past_and_rows(spark):
    past, rows = moments(1, 80), moments(2, 120)
    schema = "seq long, key string, at timestamp"
    return past, rows, spark.createDataFrame(past, schema), spark.createDataFrame(rows, schema)


def test_the_latest_record_up_to_a_moment_is_found(past_and_rows):
    past, rows, past_frame, row_frame = past_and_rows
    found = history.latest_known(row_frame, past_frame, ["key"], "at", ["seq"], ["seq"])
    expected = {}
    for seq, key, at in rows:
        known = [(t, s) for s, k, t in past if k is not None and k == key and t <= at]
        expected[seq] = max(known)[1] if known else None
    assert {r["seq"]: r["known"] and r["known"]["seq"] for r in found.collect()} == expected


def test_records_up_to_a_moment_are_counted(past_and_rows):
    past, rows, past_frame, row_frame = past_and_rows
    found = history.count_until(row_frame, past_frame, ["key"], "at", "n")
    expected = {seq: sum(k is not None and k == key and t <= at for _, k, t in past) for seq, key, at in rows}
    assert {r["seq"]: r["n"] for r in found.collect()} == expected


def test_without_records_every_row_stays(past_and_rows):
    _, rows, past_frame, row_frame = past_and_rows
    nothing = past_frame.where(F.lit(False))
    assert history.latest_known(row_frame, nothing, ["key"], "at", ["seq"], ["seq"]).where("known IS NULL").count() == len(rows)
    assert history.count_until(nothing, past_frame, ["key"], "at").count() == 0


def test_reach_of_windows_across_full_hours(spark, scratch):
    rng = random.Random(3)
    # Numbers made up for this test; calls lie around full hours and exactly 60 minutes apart.
    rows = [
        (i, rng.choice("xy"), rng.choice("pqrstu"), 1.0, START + dt.timedelta(minutes=rng.choice([0, 1, 60, 61, rng.randrange(400)]), microseconds=rng.choice([0, 1])))
        for i in range(150)
    ]
    spark.createDataFrame(rows, "call_id long, caller string, callee string, call_time double, started_at timestamp").write.parquet(f"{scratch}/call_logs.parquet")
    expected = {}
    for caller in "xy":
        mine = [(r[4], r[2]) for r in rows if r[1] == caller]
        reach = lambda t: len({c for at, c in mine if t <= at < t + dt.timedelta(hours=1)})
        best = max(reach(t) for t, _ in mine)
        expected[caller] = (best, min(t for t, _ in mine if reach(t) == best))
    found = calls.caller_peak_reach(spark, scratch).collect()
    assert {r["caller"]: (r["most_numbers"], r["window_start"]) for r in found} == expected


def test_reach_with_copies_and_missing_values(spark, scratch):
    # Numbers made up for this test.
    rows = [
        (1, "x", "p", START),
        (1, "x", "p", START),
        (2, "x", "q", START),
        (3, "x", "x", START),
        (4, "x", None, START),
        (5, "x", "r", None),
        (6, "y", "p", None),
        (7, "y", "q", None),
        (8, None, "p", START),
        (9, "z", None, START),
        (10, "", "p", START),
    ]
    spark.createDataFrame(rows, "call_id long, caller string, callee string, started_at timestamp").write.parquet(f"{scratch}/call_logs.parquet")
    found = {tuple(r) for r in calls.caller_peak_reach(spark, scratch).collect()}
    assert found == {("x", 2, START), ("y", 0, None), ("", 1, START)}


def test_reach_reads_calls_once_and_shuffles_them_once(spark, sf001):
    plan = calls.caller_peak_reach(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The second exchange holds one row per caller and task.
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 2)
