"""Results over zoneless timestamps do not depend on the session time zone."""

from __future__ import annotations

import os

from matchday.plans import events, teams
from tests.conftest import data_root


def test_durations_ignore_session_time_zone(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    jobs = [teams.rest_days, teams.fixture_congestion, events.late_events]
    utc = [sorted(map(tuple, job(spark, tables_dir).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [sorted(map(tuple, job(spark, tables_dir).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
