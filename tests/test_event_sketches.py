"""Approximate event jobs stay within their stated error of exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from matchday.plans import events, events_sql
from tests.compare import duckdb_result
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_matches_per_day_within_five_percent(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = {r["day"]: r["matches_est"]
           for r in events.approx_distinct_event_matches(spark, tables_dir).collect()}
    exact = duckdb_result(tables_dir, events_sql.EXACT_DISTINCT_EVENT_MATCHES)
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.matches_est
            for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minute_quantile_ranks_within_one_percent(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = {r["event_type"]: r for r in events.approx_minute_quantiles(spark, tables_dir).collect()}
    exact = duckdb_result(tables_dir, events_sql.EVENT_MINUTES)
    assert len(got) == len(exact)
    for row in exact.itertuples():
        minutes = list(row.minutes)
        n = len(minutes)
        est = got[row.event_type]
        assert est["p50"] <= est["p90"] <= est["p99"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = est[name]
            lo, hi = bisect.bisect_left(minutes, value), bisect.bisect_right(minutes, value)
            assert lo < hi, f"{name} {value} not in the data"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (row.event_type, name, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_event_teams_counts(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = events.approx_top_event_teams(spark, tables_dir).collect()
    exact = duckdb_result(tables_dir, events_sql.EXACT_TEAM_COUNTS)
    true = dict(zip(exact.team, exact.n))
    total = sum(true.values())
    assert len(got) == min(20, len(true))
    for r in got:
        assert abs(r["n_est"] - true[r["team"]]) <= 0.001 * total
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    listed = {r["team"] for r in got}
    for team, n in true.items():
        if n > twentieth + 0.002 * total:
            assert team in listed
