"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from rillet.plans import calls, text

from .helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_callers_within_five_percent(spark, tables):
    exact = dict(
        duck(tables).execute(
            "SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE), COUNT(DISTINCT caller) FROM call_logs GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["callers_estimate"] for r in calls.distinct_callers_approx(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def exact_quantile(values: list[float], q: float) -> float:
    """The smallest v with at least q*n values at most v."""
    ordered = sorted(values)
    return ordered[max(1, math.ceil(q * len(ordered))) - 1]


def test_call_time_quantiles_within_two_percent(spark, tables):
    rows = duck(tables).execute(
        "SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, call_time "
        "FROM (SELECT DISTINCT ON (call_id) * FROM call_logs) WHERE call_time IS NOT NULL"
    ).fetchall()
    per_day: dict = {}
    for day, value in rows:
        per_day.setdefault(day, []).append(value)
    got = {r["day"]: r for r in calls.call_time_quantiles_approx(spark, tables).collect()}
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        for name, q in calls.QUANTILES.items():
            want = exact_quantile(values, q)
            assert abs(got[day][name] - want) <= 0.02 * abs(want)


def test_top_words_within_bounds(spark, tables):
    counts = duck(tables).execute(
        "SELECT word, COUNT(*) FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+')) AS word "
        "FROM (SELECT DISTINCT ON (line_id) line FROM text_lines) WHERE line IS NOT NULL) GROUP BY word"
    ).fetchall()
    exact = dict(counts)
    pieces = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r["word"]: r["est_count"] for r in text.word_top_k_approx(spark, tables).collect()}
    assert len(got) == min(100, len(exact))
    for word, estimate in got.items():
        assert abs(estimate - exact.get(word, 0)) <= 0.001 * pieces
    for word, count in exact.items():
        if count > c100 + 0.002 * pieces:
            assert word in got
