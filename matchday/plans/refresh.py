"""The daily refresh: landed documents -> merged tables -> team tables -> gate.

One Spark application replaces the scheduler's three tasks (load, transform,
validate).  Every step writes its output table for the run and then a
completion marker; a rerun of the same run skips finished steps and reads
their outputs, so a run interrupted midway finishes with the same tables as
one clean run.  A run gives the keyed tables (competitions, teams, matches) a new
version that rewrites only the buckets with changed rows
(:mod:`matchday.sources.keyed`); readers take the newest complete run.  The team
tables follow from the matches that have changed
(:mod:`matchday.operators.records`).  Standings are append-only: one partition
per sync, written with dynamic partition overwrite so a retried sync replaces
its own rows.

Warehouse layout::

    <warehouse>/<table>/run=<run_id>/...        derived tables
    <warehouse>/<table>/versions/...            keyed tables and team records
    <warehouse>/standings/sync_id=<n>/...       append-only standings
    <warehouse>/_runs/run=<run_id>/step=<name>  completion markers
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import loading, merge, quality, records
from matchday.operators.iterative import StepStore
from matchday.operators.matches import distinct_by_id
from matchday.session import hadoop_path, scratch_path
from matchday.sources.keyed import KeyedTable
from matchday.sources.payloads import read_landed_documents
from matchday.sources.tables import conform, ensure_tables, read_table, table_path

LOAD_STEPS = ["competitions", "teams", "matches", "standings", "payload_rejects"]
STEPS = [*LOAD_STEPS, "team_records", "team_stats_agg", "team_form", "quality_gate"]

#: Tables with one row per key, and the version they have before the first run.
KEYED_TABLES = {"competitions": ("id", schemas.COMPETITIONS), "teams": ("id", schemas.TEAMS),
                "matches": ("id", schemas.MATCHES), "team_records": ("team_id", records.RECORDS)}
SEED = -1

GATE = "recent_matches bigint, teams_computed bigint"


@dataclass
class DailyRefresh:
    """A refresh of ``warehouse`` from documents landed in ``landing_dir``.

    The documents are the ``api_payloads`` table there or, without one, files
    as :func:`~matchday.sources.payloads.read_landed_documents` expects them.
    Sync ids grow from day to day: a run reads the syncs after those of the last
    run that loaded its documents, up to its own id, so its work does not grow
    with the landed history.

    ``seed_dir`` holds the stored tables used before the first run (empty
    tables are created when there is none).  The run
    id defaults to the newest landed sync; ``load_time`` to the newest fetch
    time; ``as_of`` (the gate's reference time) to ``load_time``.

    A match is accepted if its teams are known after the load or, with
    ``teams_by_sync``, if they were stored or accepted up to its own sync.
    """
    spark: SparkSession
    warehouse: str
    landing_dir: str
    seed_dir: str | None = None
    run_id: int | None = None
    load_time: object = None
    as_of: object = None
    bucket_rows: int = 500_000
    teams_by_sync: bool = False
    log: list[tuple] = field(default_factory=list)

    # -- storage helpers -------------------------------------------------
    def keyed(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.warehouse}/{name}", *KEYED_TABLES[name], self.bucket_rows)

    def _exists(self, path: str) -> bool:
        p, fs = hadoop_path(self.spark, path)
        return fs.exists(p)

    def _table_path(self, name: str, run_id: int) -> str:
        return f"{self.warehouse}/{name}/run={run_id}"

    def _marker(self, step: str, run_id: int) -> str:
        return f"{self.warehouse}/_runs/run={run_id}/step={step}"

    def step_done(self, step: str, run_id: int | None = None) -> bool:
        return self._exists(self._marker(step, self.run_id if run_id is None else run_id))

    def complete_runs(self, steps: list[str] = STEPS) -> list[int]:
        p, fs = hadoop_path(self.spark, f"{self.warehouse}/_runs")
        if not fs.exists(p):
            return []
        runs = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
                if s.getPath().getName().startswith("run=")]
        return sorted(r for r in runs if all(self.step_done(s, r) for s in steps))

    def _previous_run(self) -> int | None:
        earlier = [r for r in self.complete_runs(LOAD_STEPS) if r < self.run_id]
        return earlier[-1] if earlier else None

    def read(self, name: str, run_id: int | None = None) -> DataFrame:
        """A table as this run sees it (its own output, or its input)."""
        if name == "standings":
            path = f"{self.warehouse}/standings"
            if self._exists(path):
                return conform(self.spark.read.schema(schemas.STANDINGS).parquet(path), schemas.STANDINGS)
            return read_table(self.spark, self.seed_dir, "standings")
        run = self.run_id if run_id is None else run_id
        if name in KEYED_TABLES:
            return self.keyed(name).read(run) if self.keyed(name).has(run) else read_table(self.spark, self.seed_dir, name)
        if run is not None and self._exists(self._table_path(name, run) + "/_SUCCESS"):
            return self.spark.read.parquet(self._table_path(name, run))
        return read_table(self.spark, self.seed_dir, name)

    def input_table(self, name: str) -> DataFrame:
        """A keyed table as it was before this run."""
        previous = self._previous_run()
        table = self.keyed(name)
        if previous is None:
            return table.read(SEED) if table.has(SEED) else distinct_by_id(read_table(self.spark, self.seed_dir, name))
        return table.read(previous)

    def merge_step(self, name: str, load) -> None:
        """Write this run's version of a keyed table unless an interrupted attempt has done so."""
        table, previous = self.keyed(name), self._previous_run()
        if previous is None and not table.has(SEED):
            table.create(self.input_table(name), SEED)
        if not table.has(self.run_id):
            sent = StepStore(self.spark, "sightings").put(loading.sightings(load, name), pin=True)
            changes = merge.changed_rows(self.input_table(name), sent, name)
            table.apply(changes, SEED if previous is None else previous, self.run_id)
        self._finish(name, table.contents(self.run_id)["rows"])

    def records_step(self) -> None:
        """Bring the team records up to date from the changed matches, or make them if there are none."""
        table, previous = self.keyed("team_records"), self._previous_run()
        if not table.has(self.run_id):
            matches = self.read("matches")
            if previous is not None and table.has(previous):
                changed = self.keyed("matches").changes(self.run_id)
                table.apply(records.record_changes(table.read(previous), changed, matches), previous, self.run_id)
            else:
                table.create(records.team_records(matches), self.run_id)
        self._finish("team_records", table.contents(self.run_id)["rows"])

    def _finish(self, step: str, rows: int) -> None:
        """Mark a step complete: a small file written after the step's output."""
        p, fs = hadoop_path(self.spark, self._marker(step, self.run_id))
        out = fs.create(p, True)
        out.write(bytearray(f"{step}\t{rows}\n".encode()))
        out.close()
        self.log.append((self.run_id, step, rows, "done", None))

    def write_step(self, step: str, df: DataFrame) -> None:
        path = self._table_path(step, self.run_id)
        df.write.mode("overwrite").parquet(path)
        self._finish(step, self.spark.read.parquet(path).count())

    # -- the run -----------------------------------------------------------
    def landed(self) -> DataFrame:
        if self._exists(table_path(self.landing_dir, "api_payloads")):
            return read_table(self.spark, self.landing_dir, "api_payloads")
        return read_landed_documents(self.spark, self.landing_dir)

    def new_documents(self, landed: DataFrame | None = None) -> DataFrame:
        """The landed documents of the syncs that this run loads."""
        landed, previous = self.landed() if landed is None else landed, self._previous_run()
        mine = F.col("sync_id") <= self.run_id
        return landed.where(mine if previous is None else mine & (F.col("sync_id") > previous))

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the missing steps (all, or up to ``stop_after``); return the step log."""
        payloads = self.landed()
        if self.seed_dir is None:
            # First load into an empty warehouse: start from empty, typed tables.
            self.seed_dir = f"{self.warehouse}/_empty"
            ensure_tables(self.spark, self.seed_dir,
                          ["competitions", "teams", "matches", "standings"])
        if self.run_id is None:
            self.run_id = payloads.agg(F.max("sync_id")).first()[0] or 0
        if self.load_time is None:
            self.load_time = payloads.where(F.col("sync_id") <= self.run_id).agg(F.max("fetched_at")).first()[0]
        if self.as_of is None:
            self.as_of = self.load_time
        payloads = self.new_documents(payloads)
        self._seed_standings()
        load = None
        for step in STEPS:
            started = time.perf_counter()
            if self.step_done(step):
                self.log.append((self.run_id, step, None, "skipped: already done", 0.0))
            else:
                if load is None and step in LOAD_STEPS:
                    load = loading.prepare_load(payloads, self.input_table("teams"),
                                                F.lit(self.load_time).cast("timestamp_ntz"),
                                                persist=True)
                    self._check_teams(load)
                self._run_step(step, load)
                run_id, name, rows, status = self.log[-1][:4]
                self.log[-1] = (run_id, name, rows, status,
                                round(time.perf_counter() - started, 3))
            if step == stop_after:
                break
        if load is not None:
            load.documents.unpersist()
        return self.spark.createDataFrame(
            self.log, "run_id bigint, step string, rows bigint, status string, seconds double")

    def _seed_standings(self) -> None:
        # Spark writes _SUCCESS last, so a seed that was cut off is written again.
        path = f"{self.warehouse}/standings"
        if not self._exists(f"{path}/_SUCCESS") and self.seed_dir is not None:
            seed = read_table(self.spark, self.seed_dir, "standings")
            seed.write.mode("overwrite").partitionBy("sync_id").parquet(path)

    def _check_teams(self, load) -> None:
        if self.teams_by_sync:
            loading.use_teams_by_sync(load, self.input_table("teams"))
        elif self.step_done("teams"):
            loading.use_merged_teams(load, self.read("teams"))

    def added_standings(self, standings: DataFrame) -> DataFrame:
        """Those rows whose sync is not in the first tables, which keep their rows and times."""
        seeded = read_table(self.spark, self.seed_dir, "standings").select("sync_id").distinct()
        return standings.join(seeded, "sync_id", "left_anti")

    def _run_step(self, step: str, load) -> None:
        if step in ("competitions", "teams", "matches"):
            self.merge_step(step, load)
            self._check_teams(load)
        elif step == "standings":
            # Syncs without a completion marker may be there in part, so they are written again.
            new_rows = self.added_standings(loading.new_standings(load))
            (new_rows.write.mode("overwrite").partitionBy("sync_id")
             .option("partitionOverwriteMode", "dynamic")
             .parquet(f"{self.warehouse}/standings"))
            self._finish(step, new_rows.count())
        elif step == "payload_rejects":
            self.write_step(step, loading.payload_rejects(load))
        elif step == "team_records":
            self.records_step()
        elif step == "team_stats_agg":
            self.write_step(step, records.stats_of(self.read("team_records")))
        elif step == "team_form":
            self.write_step(step, records.form_of(self.read("team_records")))
        elif step == "quality_gate":
            gate = quality.quality_gate(self.read("matches"), self.read("team_stats_agg"),
                                        F.lit(self.as_of).cast("timestamp_ntz"))
            row = gate.first()
            quality.enforce_gate(row)
            self.write_step(step, self.spark.createDataFrame(
                [(row["recent_matches"], row["teams_computed"])], GATE))


def daily_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                  stop_after: str | None = None) -> DataFrame:
    """Run the daily refresh over a folder's landed documents and stored tables.

    Without a warehouse the run writes below the shared checkpoint folder.
    Returns the step log (run, step, rows written, status, seconds).
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    refresh = DailyRefresh(spark, warehouse, landing_dir=tables_dir, seed_dir=tables_dir)
    return refresh.run(stop_after=stop_after)


def current_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The newest complete version of a refreshed table.

    Tables that the refresh does not write are read as ``<table>.parquet``.
    """
    refresh = DailyRefresh(spark, warehouse, landing_dir="", seed_dir=warehouse)
    runs = refresh.complete_runs()
    if not runs:
        raise FileNotFoundError(f"no complete refresh run in {warehouse}")
    return refresh.read(name, runs[-1])


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Whether a refresh has written to this folder."""
    return DailyRefresh(spark, folder, landing_dir="")._exists(f"{folder}/_runs")
