"""The daily refresh writes the merged tables, the team tables and the gate, and reruns safely."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from matchday.plans import dashboard, landing, loading, reports, teams
from matchday.plans.refresh import SEED, STEPS, DailyRefresh, current_table
from matchday.sources.tables import read_table
from tests.conftest import data_root


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_tables_and_rerun(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    log = DailyRefresh(spark, warehouse, tables_dir, tables_dir).run()
    assert [r["step"] for r in log.collect()] == STEPS
    assert _same(current_table(spark, warehouse, "matches"),
                 loading.upsert_matches(spark, tables_dir))
    assert _same(current_table(spark, warehouse, "teams"), loading.upsert_teams(spark, tables_dir))
    assert _same(current_table(spark, warehouse, "standings"),
                 loading.append_standings(spark, tables_dir))
    stats = current_table(spark, warehouse, "team_stats_agg")
    assert stats.count() > 0
    again = DailyRefresh(spark, warehouse, tables_dir, tables_dir).run()
    assert {r["status"] for r in again.collect()} == {"skipped: already done"}
    assert current_table(spark, warehouse, "standings").count() == \
        loading.append_standings(spark, tables_dir).count()


def test_partial_run_then_resume(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    DailyRefresh(spark, warehouse, tables_dir, tables_dir).run(stop_after="teams")
    log = DailyRefresh(spark, warehouse, tables_dir, tables_dir).run().collect()
    assert [r["status"] for r in log][:2] == ["skipped: already done"] * 2
    assert all(r["status"] == "done" for r in log[2:])
    form = current_table(spark, warehouse, "team_form")
    merged = loading.upsert_matches(spark, tables_dir)
    from matchday.operators import matches as m
    from matchday.operators import teams as team_ops
    want = team_ops.team_form(m.team_games(m.finished_matches(merged)))
    joined = lambda df: df.select("team_id", F.concat_ws(",", "last_5_form").alias("f"))
    assert _same(joined(form), joined(want))


def test_first_refresh_without_stored_tables(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    DailyRefresh(spark, warehouse, tables_dir, seed_dir=None).run()
    matches = current_table(spark, warehouse, "matches")
    sent = loading.flatten_matches(spark, tables_dir).select("id").distinct()
    assert matches.count() > 0
    assert matches.select("id").subtract(sent).count() == 0


def test_second_day_reads_only_new_syncs_and_reports_read_the_warehouse(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    warehouse, first_day = str(tmp_path / "warehouse"), str(tmp_path / "first-day")
    payloads = read_table(spark, tables_dir, "api_payloads")
    newest = payloads.agg(F.max("sync_id")).first()[0]
    payloads.where(F.col("sync_id") < newest).write.parquet(f"{first_day}/api_payloads.parquet")
    DailyRefresh(spark, warehouse, first_day, tables_dir).run()
    earlier = current_table(spark, warehouse, "standings").collect()
    DailyRefresh(spark, warehouse, tables_dir, tables_dir).run()

    after = current_table(spark, warehouse, "standings")
    assert sorted(map(str, after.where(F.col("sync_id") < newest).collect())) == sorted(map(str, earlier))
    assert after.exceptAll(loading.append_standings(spark, tables_dir).select(after.columns)).select(
        "sync_id").where(F.col("sync_id") == newest).count() == 0
    rejects = current_table(spark, warehouse, "payload_rejects")
    assert rejects.where(F.col("sync_id") < newest).count() == 0

    stats = current_table(spark, warehouse, "team_stats_agg")
    assert _same(teams.team_stats(spark, warehouse).select(stats.columns), stats)
    assert reports.top_teams(spark, warehouse).count() == 10
    assert reports.league_table(spark, warehouse).count() > 0
    assert reports.overview_counts(spark, warehouse).first()["total_matches"] == \
        current_table(spark, warehouse, "matches").count()


def _land(payloads, folder) -> str:
    """Write each document to its own file below ``folder``."""
    for n, row in enumerate(payloads.collect()):
        target = folder / f"sync_id={row.sync_id}" / f"code={row.code}" / f"endpoint={row.endpoint}"
        target.mkdir(parents=True, exist_ok=True)
        (target / f"{n}.json").write_text(row.body)
    return str(folder)


def test_landed_files_load_like_the_table(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    payloads = read_table(spark, tables_dir, "api_payloads").where("body is not null")
    landed, warehouse = _land(payloads, tmp_path / "landed"), str(tmp_path / "warehouse")
    load_time = payloads.agg(F.max("fetched_at")).first()[0]
    DailyRefresh(spark, warehouse, landed, tables_dir, load_time=load_time).run("matches")
    run = DailyRefresh(spark, warehouse, "", tables_dir, run_id=payloads.agg(F.max("sync_id")).first()[0])
    assert _same(run.read("matches"), loading.upsert_matches(spark, tables_dir))


def test_syncs_load_one_by_one_and_once(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    payloads = read_table(spark, tables_dir, "api_payloads").where("body is not null")
    warehouse = str(tmp_path / "warehouse")
    newest = payloads.agg(F.max("sync_id")).first()[0]
    # The first load sees all but the newest sync, the second one everything.
    landing.load_syncs(spark, _land(payloads.where(F.col("sync_id") < newest), tmp_path / "landed"), warehouse, tables_dir)
    landed = _land(payloads.where(F.col("sync_id") == newest), tmp_path / "landed")
    report = sorted(map(tuple, landing.load_syncs(spark, landed, warehouse, tables_dir).collect()))

    run = DailyRefresh(spark, warehouse, landed, tables_dir, run_id=newest)
    stored, merged = read_table(spark, tables_dir, "matches"), run.read("matches")
    assert _same(merged.drop("created_at"), loading.upsert_matches(spark, tables_dir).drop("created_at"))
    assert len(report) == 4 * payloads.select("sync_id").distinct().count()
    inserted = {name: sum(r[2] for r in report if r[1] == name) for name in ("matches", "standings")}
    assert inserted["matches"] == merged.count() - stored.select("id").distinct().count()
    assert inserted["standings"] == run.read("standings").count() - read_table(spark, tables_dir, "standings").count()
    last = next(r for r in report if r[:2] == (newest, "matches"))
    before, after = run.input_table("matches").distinct(), merged
    assert last[2] + last[3] == after.exceptAll(before).count()

    again = sorted(map(tuple, landing.load_syncs(spark, landed, warehouse, tables_dir).collect()))
    assert again == report and _same(run.read("matches"), merged)


def test_many_syncs_load_in_one_run_with_a_report_for_each(spark, tmp_path):
    # Made-up documents: match 5 is refused until its team 2 has been sent, then stored, left alone and changed.
    for sync_id, (team_ids, status) in enumerate([([1], "TIMED"), ([1, 2], "TIMED"), ([1], "TIMED"), ([1], "FINISHED")], 1):
        match = {"id": 5, "homeTeam": {"id": 1}, "awayTeam": {"id": 2}, "status": status}
        for endpoint, body in {"competition": {"id": 10}, "matches": {"matches": [match]},
                               "teams": {"teams": [{"id": i, "name": f"Team {i}"} for i in team_ids]}}.items():
            folder = tmp_path / "landed" / f"sync_id={sync_id}" / "code=PL" / f"endpoint={endpoint}"
            folder.mkdir(parents=True)
            (folder / "0.json").write_text(json.dumps(body))
    warehouse = str(tmp_path / "warehouse")
    report = {(r.sync_id, r.table_name): (r.inserted, r.changed, r.unchanged)
              for r in landing.load_syncs(spark, str(tmp_path / "landed"), warehouse).collect()}
    assert len(report) == 4 * 4
    assert [report[n, "matches"] for n in range(1, 5)] == [(0, 0, 0), (1, 0, 0), (0, 0, 1), (0, 1, 0)]
    assert [report[n, "teams"] for n in range(1, 5)] == [(1, 0, 0), (1, 0, 1), (0, 0, 1), (0, 0, 1)]
    assert DailyRefresh(spark, warehouse, "").keyed("matches").versions() == [SEED, 4]


def test_dashboard_pages_come_from_the_refreshed_tables(spark, tmp_path):
    tables_dir, warehouse = os.path.join(data_root(), "sf0.001"), str(tmp_path / "warehouse")
    pages = dashboard.refresh_dashboard(spark, tables_dir, warehouse).collect()
    figures = {(r.page, r.item, r.metric): r.value for r in pages}
    assert len(figures) == len(pages)
    overview = reports.overview_counts(spark, warehouse).first().asDict()
    assert {m: figures["overview", 0, m] for m in overview} == overview
    for row in reports.team_analysis(spark, warehouse).collect():
        assert figures["teams", row.team_id, "wins"] == row.wins
        assert figures["teams", row.team_id, "win_rate"] == row.win_rate
    competition = next(i for page, i, _ in figures if page == "standings")
    assert figures["standings", competition, "rows"] == reports.league_table(spark, warehouse, competition).count()
    assert sorted(map(str, dashboard.refresh_dashboard(spark, tables_dir, warehouse).collect())) == sorted(map(str, pages))

    text = "SELECT sum(wins) AS n FROM team_stats_agg WHERE wins > :least AND team_id IN (SELECT id FROM teams)"
    wins = dashboard.sql_query(spark, warehouse, text, {"least": 1})
    assert wins.first()["n"] == sum(r.value for r in pages if (r.page, r.metric) == ("teams", "wins") and r.value > 1)
