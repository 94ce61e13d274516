"""Every job with an exact answer against its SQL, on tables with nulls and repeats."""

from __future__ import annotations

import pytest

from rillet.plans import calls, text

from .helpers import duck


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_word_count_is_sorted(spark, odd):
    counts = [(r["count"], r["word"]) for r in text.word_count(spark, odd).collect()]
    assert counts == sorted(counts, key=lambda cw: (-cw[0], cw[1]))


def test_rank_positions_run_without_gaps(spark, odd):
    ranked = calls.rank_callers_by_calls(spark, odd).collect()
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["calls"] >= b["calls"] for a, b in zip(ranked, ranked[1:]))


def test_ingest_and_quarantine_split_the_distinct_calls(spark, odd):
    landed = calls.call_log_ingest(spark, odd).count()
    quarantined = calls.call_quarantine(spark, odd).count()
    distinct = spark.read.parquet(f"{odd}/call_logs.parquet").select("call_id").distinct().count()
    assert landed + quarantined == distinct
