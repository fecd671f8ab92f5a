"""Loading documents that land as files, with a report of what each sync changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import loading
from matchday.plans.refresh import LOAD_STEPS, DailyRefresh
from matchday.sources.payloads import tracked_documents

CHANGES = "sync_changes"


def load_syncs(spark: SparkSession, landing_dir: str, warehouse: str, seed_dir: str | None = None) -> DataFrame:
    """Load every landed sync that ``warehouse`` does not hold yet.

    All new syncs are merged in one run of the daily refresh's load steps.
    The tables and the reports are those of loading one sync after the other,
    oldest first, but the number of passes over the tables does not grow with the number of syncs.
    An interrupted load goes on where it stopped.  Returns the reports for all
    landed syncs: sync_id, table_name, inserted, changed, unchanged.
    """
    landed = tracked_documents(DailyRefresh(spark, warehouse, landing_dir).landed())
    syncs = sorted(row[0] for row in landed.select("sync_id").distinct().collect())
    reports = []
    for run_id in _runs(DailyRefresh(spark, warehouse, landing_dir), syncs):
        run = DailyRefresh(spark, warehouse, landing_dir, seed_dir, run_id=run_id, teams_by_sync=True)
        if not run.step_done(CHANGES):
            run.run(stop_after=LOAD_STEPS[-1])
            _write_changes(run)
        reports.append(run.read(CHANGES))
    if not reports:
        return spark.createDataFrame([], loading.SYNC_CHANGES)
    return reduce(DataFrame.unionByName, reports)


def _runs(warehouse: DailyRefresh, syncs: list[int]) -> list[int]:
    """The runs that loaded or will load the syncs: those complete so far, and one for all later syncs."""
    loaded = [run for run in warehouse.complete_runs(LOAD_STEPS) if syncs and run >= syncs[0]]
    return loaded + [sync for sync in syncs[-1:] if not loaded or sync > loaded[-1]]


def _write_changes(run: DailyRefresh) -> None:
    """Report what the run's syncs did to the tables, from the tables as they were before it."""
    documents = run.new_documents()
    load = loading.prepare_load(documents, run.input_table("teams"), None, persist=True)
    loading.use_teams_by_sync(load, run.input_table("teams"))
    stored = {name: run.input_table(name) for name in ("competitions", "teams", "matches")}
    syncs = load.documents.select("sync_id").distinct()
    added = run.added_standings(run.read("standings").join(F.broadcast(syncs), "sync_id", "left_semi"))
    run.write_step(CHANGES, loading.sync_changes(load, stored, added))
    load.documents.unpersist()
