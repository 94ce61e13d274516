"""Properties checked on generated inputs against plain-Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions import parse
from rillet.plans import requests as request_jobs
from rillet.sources.batches import fixed_batches

STRICT = re.compile(r"[+-]?[0-9]+")

pieces = st.sampled_from(["", "0", "7", "-", "+", " ", ",", "1.5", "\n", "٣", "2147483647", "2147483648",
                          "-2147483648", "-2147483649", "99999999999999999999", "00012", "x"])
texts = st.lists(pieces, min_size=0, max_size=5).map("".join)


def python_strict_int(text):
    if text is None or not STRICT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def python_list_sum(args):
    if args is None or args == "":
        return None
    items = args.split(",")
    while items and items[-1] == "":
        items.pop()
    values = [python_strict_int(item) for item in items]
    if any(v is None for v in values):
        return None
    return str(sum(values))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=300))
def test_strict_parsing_matches_python(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, t string")
    parsed = {r["i"]: r["v"] for r in frame.select("i", parse.strict_int("t").alias("v")).collect()}
    assert [parsed[i] for i in range(len(values))] == [python_strict_int(v) for v in values]
    requests = frame.select(F.col("i").alias("request_id"), F.lit("c").alias("client"), F.lit("add").alias("function"),
                            F.col("t").alias("args"))
    answered = {r["request_id"]: r["result"] for r in request_jobs.responses(requests).collect()}
    assert [answered[i] for i in range(len(values))] == [python_list_sum(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=500),
       st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=9))
def test_batches_do_not_depend_on_partitioning(spark, seqs, size, partitions):
    frame = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(partitions)
    got = sorted((r["seq"], r["batch_id"]) for r in fixed_batches(frame, ["seq"], size, rows_per_bucket=50).collect())
    assert got == [(s, i // size) for i, s in enumerate(sorted(seqs))]
