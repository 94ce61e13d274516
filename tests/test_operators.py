"""Operators on small inputs built here, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import parse, text
from rillet.operators import aggregates, combine, custom, layout, rows
from rillet.operators.cumulative import running_sum
from rillet.plans import requests as request_jobs
from rillet.plans import signups as signup_jobs
from rillet.sources.batches import fixed_batches, number_rows

# Four batches of three: a name twice in one batch ("ada"), and in two batches ("ben", "fay").
PEOPLE = [
    ("ada", 40), ("ben", 31), ("ada", 22),
    ("cleo", 5), ("ben", 17), ("dov", 9),
    ("eli", 70), ("fay", 44), ("ada", 1),
    ("gus", 12), ("gus", 13), ("fay", 50),
]


@pytest.fixture()
def people(spark):
    data = [(i * 7 + 100, name, age) for i, (name, age) in enumerate(PEOPLE)]
    return fixed_batches(spark.createDataFrame(data, "seq long, name string, age int"), ["seq"], 3)


def collect(frame, *cols):
    return sorted(tuple(r[c] for c in cols) for r in frame.collect())


def test_batch_scope_resets_counts(people):
    counts = collect(aggregates.batch_group_count(people, ["name"]), "batch_id", "name", "count")
    assert (0, "ada", 2) in counts and (0, "ben", 1) in counts
    # A count of 2 in either batch would mean that batch scope was lost.
    assert (2, "fay", 1) in counts and (3, "fay", 1) in counts
    assert sum(c for _, _, c in counts) == 12


def test_batch_sums_and_running_sums(people):
    sums = aggregates.batch_sum(people, "age", "age_sum")
    assert collect(sums, "batch_id", "age_sum") == [(0, 93), (1, 31), (2, 115), (3, 75)]
    running = running_sum(sums, "age_sum", "batch_id", "running", block=2)
    assert collect(running, "batch_id", "running") == [(0, 93), (1, 124), (2, 239), (3, 314)]


def test_batch_counts_and_chained_aggregates(people):
    counts = collect(aggregates.batch_count(people), "batch_id", "count")
    assert counts == [(0, 3), (1, 3), (2, 3), (3, 3)]
    chained = aggregates.batch_aggregates(
        people, {"n1": F.count(F.lit(1)), "n2": F.count(F.lit(1)), "s": aggregates.sum_long("age")}
    )
    assert collect(chained, "batch_id", "n1", "n2", "s")[0] == (0, 3, 3, 93)


def test_partition_counts_add_up_to_batch_sizes(people):
    parts = aggregates.partition_count(people.repartition(4)).collect()
    per_batch: dict = {}
    for row in parts:
        assert row["count"] >= 1 and row["partition_id"] >= 0
        per_batch[row["batch_id"]] = per_batch.get(row["batch_id"], 0) + row["count"]
    assert per_batch == {0: 3, 1: 3, 2: 3, 3: 3}


def test_user_fold_and_user_combine_equal_the_builtin_sum(people):
    def add(total, row):
        return total + (0 if pd.isna(row["age"]) else int(row["age"]))

    folded = custom.fold_groups(people, ["batch_id"], "seq", lambda: 0, add, "s", T.LongType())
    combined = custom.combine_groups(
        people.repartition(3), "batch_id", lambda f: f["age"].fillna(0).astype("int64"),
        lambda a, b: int(a) + int(b), 0, "s", T.LongType(),
    )
    expected = [(0, 93), (1, 31), (2, 115), (3, 75)]
    assert collect(folded, "batch_id", "s") == expected
    assert collect(combined, "batch_id", "s") == expected


def test_last_batch_may_be_short(spark):
    ten = spark.createDataFrame([(i * 3,) for i in range(10)], "seq long")
    sizes = collect(aggregates.batch_count(fixed_batches(ten, ["seq"], 3)), "batch_id", "count")
    assert sizes == [(0, 3), (1, 3), (2, 3), (3, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, 37, 1000, 10**9])
def test_number_rows_matches_a_global_sort(spark, rows_per_bucket):
    import random

    rng = random.Random(5)
    seqs = rng.sample(range(10**12), 3000)
    frame = spark.createDataFrame([(s, f"r{s}") for s in seqs], "seq long, tag string").repartition(5)
    ranked = number_rows(frame, ["seq"], "pos", rows_per_bucket=rows_per_bucket)
    assert collect(ranked, "pos", "seq") == list(enumerate(sorted(seqs)))


def test_number_rows_on_a_composite_timestamp_key(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(base + dt.timedelta(seconds=i // 4), 1000 - i) for i in range(400)]
    frame = spark.createDataFrame(data, "received_at timestamp, call_id long")
    ranked = number_rows(frame, ["received_at", "call_id"], "pos", rows_per_bucket=30)
    expected = sorted(data)
    got = sorted((r["pos"], r["received_at"].replace(tzinfo=None), r["call_id"]) for r in ranked.collect())
    local = [(t.astimezone().replace(tzinfo=None), c) for t, c in expected]
    assert [(t, c) for _, t, c in got] == local
    assert [p for p, _, _ in got] == list(range(400))


def test_running_sum_with_a_hot_key_equals_a_plain_window(spark):
    from pyspark.sql import Window

    data = [("hot", b, b % 7) for b in range(3000)] + [("cold", b, 1) for b in range(0, 3000, 97)]
    frame = spark.createDataFrame(data, "word string, batch_id long, n long")
    blocked = running_sum(frame, "n", "batch_id", "total", keys=["word"], block=64)
    window = Window.partitionBy("word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    plain = frame.withColumn("total", F.sum("n").over(window))
    assert collect(blocked, "word", "batch_id", "total") == collect(plain, "word", "batch_id", "total")


def test_word_splitting_edges(spark):
    frame = spark.createDataFrame([(" a  b ",), ("",), (None,), ("x\ty\u000bz",)], "line string")
    got = [r[0] for r in frame.select(text.split_whitespace("line")).collect()]
    assert got == [["", "a", "b", ""], [""], None, ["x", "y", "z"]]
    spaced = [r[0] for r in frame.select(text.split_spaces("line")).collect()]
    assert spaced == [["a", "b"], [], None, ["x\ty\u000bz"]]


LINES = ["red fox runs", "red hen sleeps red", "blue fox sleeps", "a hen runs far"]


def test_word_count_of_lines(spark):
    from rillet.plans.text import word_counts_of

    frame = spark.createDataFrame([(line,) for line in LINES], "line string")
    counts = dict(collect(word_counts_of(frame), "word", "count"))
    assert counts == {"red": 3, "fox": 2, "hen": 2, "runs": 2, "sleeps": 2, "a": 1, "blue": 1, "far": 1}


def test_word_counts_stay_within_a_batch(spark):
    from rillet.plans.text import batch_word_counts

    lines = [(0, "tea milk tea"), (0, "salt tea"), (1, "milk  salt"), (1, "rice tea")]
    counts = collect(batch_word_counts(spark.createDataFrame(lines, "batch_id long, line string")), "batch_id", "word", "counts")
    assert counts == [(0, "milk", 1), (0, "salt", 1), (0, "tea", 3), (1, "milk", 1), (1, "rice", 1), (1, "salt", 1), (1, "tea", 1)]


#: Caller, callee and seconds; one pair calls in both directions.
CALLS = [("north", "south", 4), ("south", "north", 6), ("north", "south", 10), ("east", "north", 3), ("north", "east", 2)]


def test_call_sums_and_directed_pairs(spark):
    frame = spark.createDataFrame([(0, *c) for c in CALLS], "batch_id long, caller string, callee string, t int")
    times = collect(aggregates.batch_group_sum(frame, ["caller"], "t", "total"), "caller", "total")
    assert times == [("east", 3), ("north", 16), ("south", 6)]
    pairs = collect(aggregates.batch_group_count(frame, ["caller", "callee"]), "caller", "callee", "count")
    assert pairs == [("east", "north", 1), ("north", "east", 1), ("north", "south", 2), ("south", "north", 1)]


def test_join_matches_only_within_a_batch(spark):
    left = fixed_batches(spark.createDataFrame([(5, 7, 1), (6, 8, 2), (7, 9, 3)], "seq long, a int, b int"), ["seq"], 3)
    right_rows = [(1, 8, "same batch", 10), (2, 6, "no match", 20), (3, 5, "no match", 30), (4, 9, "next batch", 40)]
    right = fixed_batches(spark.createDataFrame(right_rows, "seq long, x int, c string, b int"), ["seq"], 3)
    joined = combine.batch_join(
        left.select("batch_id", "a", F.col("b").alias("e")),
        right.select("batch_id", "x", "c", F.col("b").alias("g")),
        ["a"], ["x"],
    )
    assert collect(joined, "a", "e", "c", "g") == [(8, 2, "same batch", 10)]


def test_merge_by_position_and_by_name(spark):
    first = spark.createDataFrame([(3, 10), (4, 20)], "a int, b int")
    second = spark.createDataFrame(
        [(5, "pear", 1), (6, "fig", 2), (6, "fig", 2)], "a int, c string, b int"
    )
    by_position = combine.merge_by_position(first, second)
    assert by_position.columns == ["a", "b"]
    assert sorted(r["b"] for r in by_position.collect()) == ["10", "20", "fig", "fig", "pear"]
    by_name = combine.merge_by_name(first, second)
    assert sorted(r["b"] for r in by_name.collect()) == [1, 2, 2, 10, 20]


def test_map_replace_keeps_only_the_new_fields(spark):
    frame = spark.createDataFrame([(1, 9, 0, 21), (2, 8, 0, 22)], "a int, b int, c int, d int")
    mapped = rows.map_replace(frame, {"name": text.affix("d", prefix="Name:"), "level": F.col("b")})
    assert mapped.columns == ["name", "level"]
    assert collect(mapped, "name", "level") == [("Name:21", 9), ("Name:22", 8)]


def test_text_cleanup(spark):
    from rillet.plans.text import cleaned

    words = ["low tide 7", "has xczv in it", "über see  12", "straße XCZV"]
    frame = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "line_id long, line string")
    assert collect(cleaned(frame), "line_id", "trim_result") == [
        (0, "LOWTIDE7"), (2, "ÜBERSEE12"), (3, "STRASSEXCZV"),
    ]


def test_user_rows_use_code_point_lengths(spark):
    names = ["ann", "joanna", "", None, "a😀"]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "seq long, name string")
    users = collect(signup_jobs.user_rows(frame, clock=1775001600000), "seq", "user_id", "user_name", "create_date")
    assert [u[1] for u in users] == [3, 6, 0, None, 2]
    assert users[2] == (2, 0, "U-", 1775001600000)
    assert users[3] == (3, None, None, 1775001600000)


@pytest.mark.parametrize(
    "function,args,result,status",
    [
        ("add", "10,-3,+5,0", "12", "ok"),
        ("add", "1,2,,", "3", "ok"),
        ("add", ",", "0", "ok"),
        ("add", "1,,2", None, "bad_args"),
        ("add", "", None, "bad_args"),
        ("add", ",1", None, "bad_args"),
        ("add", "1, 2", None, "bad_args"),
        ("add", "2147483647,2147483647", "4294967294", "ok"),
        ("add", "2147483648", None, "bad_args"),
        ("add", None, None, "bad_args"),
        ("echo", "a, b", "echo:a, b", "ok"),
        ("echo", "", "echo:", "ok"),
        ("echo", None, None, "bad_args"),
        ("ADD", "1", None, "unknown_function"),
        (" add", "1", None, "unknown_function"),
        (None, "1", None, "unknown_function"),
    ],
)
def test_request_dispatch(spark, function, args, result, status):
    frame = spark.createDataFrame([(1, "c", function, args)], "request_id long, client string, function string, args string")
    row = request_jobs.responses(frame).first()
    assert (row["result"], row["status"]) == (result, status)


@pytest.mark.parametrize(
    "text_value,valid",
    [("12", True), ("+12", True), ("-0", True), (" 1", False), ("1 ", False), ("1\n", False),
     ("1.0", False), ("", False), ("2147483647", True), ("-2147483648", True), ("-2147483649", False),
     ("99999999999999999999", False), ("１２", False), ("0012", True)],
)
def test_strict_int(spark, text_value, valid):
    frame = spark.createDataFrame([(text_value,)], "t string")
    assert frame.select(parse.strict_int_valid(F.col("t"))).first()[0] is valid


def test_layouts(spark):
    words = spark.createDataFrame([(str(i),) for i in range(1, 7)], "word string")
    assert layout.replicate(words, 2).count() == 12
    routed = layout.with_partition_id(layout.custom(words, 4, F.lit(3)))
    assert {r["partition_id"] for r in routed.collect()} == {3}
    names = spark.createDataFrame([("left" if i % 2 else "right",) for i in range(32)], "name string")
    keyed = layout.with_partition_id(layout.by_key(names, ["name"], 4)).collect()
    by_name: dict = {}
    for r in keyed:
        by_name.setdefault(r["name"], set()).add(r["partition_id"])
    assert all(len(p) == 1 for p in by_name.values()) and sum(1 for _ in keyed) == 32
    # All rows start in one partition and end up in equal shares.
    spread = layout.with_partition_id(layout.rebalance(spark.range(600).coalesce(1), 3)).collect()
    assert sorted(r["id"] for r in spread) == list(range(600))
    assert all(abs(sum(r["partition_id"] == k for r in spread) - 200) <= 8 for k in range(3))


def test_window_lists(spark):
    from rillet.streaming.timers import window_lists

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [("p", i, i, epoch + dt.timedelta(seconds=i)) for i in range(12)]
    frame = spark.createDataFrame(data, "partition string, offset long, number int, ts timestamp")
    lists = sorted(r["numbers"] for r in window_lists(frame, ["partition"], "ts", "number", "offset", "5 seconds").collect())
    assert lists == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11]]


def test_fan_out_gives_every_branch_every_row(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "seq long, name string")
    out = collect(signup_jobs.fan_out_branches(frame), "seq", "branch", "value")
    assert out == [(1, "star", "a**"), (1, "well", "a####"), (2, "star", None), (2, "well", None)]


def test_user_predicate_mapping_and_expansion(spark):
    frame = spark.createDataFrame([(1, "ab xczv"), (2, "straße b"), (3, None)], "line_id long, line string")
    from rillet.plans.text import UDTF_SCHEMA, keep_unblocked, split_line, upper_case

    kept = custom.apply_predicate(frame, keep_unblocked, ["line"])
    mapped = custom.apply_mapping(kept, upper_case, ["line"], "upper", T.StringType())
    assert collect(mapped, "line_id", "upper") == [(2, "STRASSE B")]
    expanded = custom.expand_rows(frame, split_line, UDTF_SCHEMA)
    assert collect(expanded, "line_id", "pos", "word") == [(1, 0, "ab"), (1, 1, "xczv"), (2, 0, "straße"), (2, 1, "b")]


def test_observe_reports_metrics_without_changing_rows(spark):
    frame = spark.createDataFrame([(1, None, 5), (2, "a", None)], "seq long, name string, age int")
    observed, observation = rows.observe(
        frame, {"rows": F.count(F.lit(1)), "null_names": F.count_if(F.col("name").isNull())}
    )
    assert observed.collect() == frame.collect()
    assert observation.get == {"rows": 2, "null_names": 1}


@pytest.mark.parametrize("rows_per_range", [50, 400, 10**9])
def test_replay_reads_exactly_the_batches_of_a_full_numbering(spark, rows_per_range):
    import random

    from rillet.sources.batches import replay_batches

    rng = random.Random(11)
    seqs = rng.sample(range(10**9), 2500)
    frame = spark.createDataFrame([(s, s % 7) for s in seqs], "seq long, v long").repartition(4)
    whole = fixed_batches(frame, ["seq"], 3).where(F.col("batch_id").between(100, 140))
    replayed = replay_batches(frame, ["seq"], 3, 100, 140, rows_per_range=rows_per_range)
    assert collect(replayed, "batch_id", "seq", "v") == collect(whole, "batch_id", "seq", "v")
    assert replay_batches(frame, ["seq"], 3, 5000, 5001, rows_per_range=rows_per_range).count() == 0


def two_partition_log(spark):
    rows_ = [("1", offset, offset) for offset in range(10)] + [("2", offset, offset + 10) for offset in range(10)]
    return spark.createDataFrame(rows_, "partition string, offset long, number int")


def test_processing_time_flush_lists_each_interval(spark):
    from rillet.streaming.timers import flush_lists

    stored = []
    batch = spark.createDataFrame(
        [("1", 3, 30), ("1", 1, 10), ("2", 2, None), ("2", 5, 50), ("3", 4, None)], "partition string, offset long, number int"
    )
    flush_lists(["partition"], "number", "offset", lambda frame, epoch: stored.extend(frame.collect()))(batch, 4)
    assert sorted((r["partition"], r["flush_id"], r["numbers"]) for r in stored) == [("1", 4, [10, 30]), ("2", 4, [50])]


def test_batch_extremes_of_a_counter(spark):
    from rillet.sources.batches import log_batches

    counter = spark.createDataFrame([("p", i, f"label-{i}", i) for i in range(17)], "partition string, offset long, label string, number int")
    batched = log_batches(counter, 5)
    fields = ["offset", "label", "number"]
    top = aggregates.extreme_row(batched, ["partition", "batch_id"], "number", "offset", largest=True, fields=fields)
    low = aggregates.extreme_row(batched, ["partition", "batch_id"], "number", "offset", largest=False, fields=fields)
    assert collect(top, "batch_id", "number", "label") == [(0, 4, "label-4"), (1, 9, "label-9"), (2, 14, "label-14"), (3, 16, "label-16")]
    assert collect(low, "batch_id", "number", "label") == [(0, 0, "label-0"), (1, 5, "label-5"), (2, 10, "label-10"), (3, 15, "label-15")]


def test_combining_puts_null_keys_in_one_group(spark):
    rows = [(k, v) for v in range(1, 41) for k in (None, v % 3)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    total = custom.combine_groups(df, "k", lambda b: b["v"], lambda a, b: a + b, 0, "total", T.LongType())
    expected = {k: sum(v for key, v in rows if key == k) for k in (None, 0, 1, 2)}
    assert sorted(map(str, total.collect())) == sorted(f"Row(k={k}, total={v})" for k, v in expected.items())
